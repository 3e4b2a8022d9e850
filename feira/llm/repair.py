"""Finds damaged turns in conversations and repairs them with the fewest, cheapest edits.

A sound conversation has an optional system turn and then user and assistant turns
that alternate, ending with an answer. The edits are Keep, Rerole, Delete and
Insert; their initials in order are the audit of a repair. The repair is found by a
depth-first branch and bound: each branch adds one edit, and is given up when a
lower bound for the turns still to come shows that it cannot beat the best repair
so far, or when the same place was reached before by a prefix that is no worse.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
#: Which role initials may follow a role initial; "" is the start.
FOLLOWS = {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

SPACES = " \t\n\v\f\r"
RESULT = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "cost bigint, audit string, repaired array<struct<role:string,text:string>>"
)


class Turn(NamedTuple):
    role: str
    text: str
    fault: str


def with_faults(turns: list[tuple[str, str]]) -> list[Turn]:
    """Each (role, text) with its first fault: blank, duplicate (of any earlier turn), truncated, or none."""
    seen, found = set(), []
    for role, text in turns:
        ink = text.rstrip(SPACES)
        fault = "blank" if not ink else "duplicate" if (role, text) in seen else "" if ink[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append(Turn(role, text, fault))
    return found


def edits(turns: list[Turn], at: int, last: str) -> Iterator[tuple[str, int, int, str]]:
    """(initial, cost, next place, role initial it ends on) of every edit possible at a place."""
    for role in FOLLOWS[last]:
        if role in ROLES:
            yield "I", INSERT, at, role
    if at == len(turns):
        return
    turn = turns[at]
    yield "D", DELETE, at + 1, last
    if turn.fault in ("", "truncated"):
        more = UNFINISHED if turn.fault else 0
        for role in FOLLOWS[last]:
            if turn.role[:1] == role:
                yield "K", more, at + 1, role
            if role in ROLES:
                yield "R", REROLE + more, at + 1, role


def lower_bounds(turns: list[Turn]) -> list[dict[str, int]]:
    """For every place and role initial before it, the least that the turns from there on can cost."""
    bounds = [dict.fromkeys(FOLLOWS, 1 << 60) for _ in range(len(turns) + 1)]
    bounds[-1] |= dict.fromkeys(ENDS, 0)
    for at in range(len(turns), -1, -1):
        for _ in FOLLOWS:  # inserts stay at the same place, so their costs settle after a few passes
            for last in FOLLOWS:
                costs = (cost + bounds[to][role] for _, cost, to, role in edits(turns, at, last))
                bounds[at][last] = min(bounds[at][last], *costs)
    return bounds


def cheapest_repair(turns: list[Turn]) -> tuple[int, str]:
    """(cost, audit) of the cheapest repair; of several, the one whose audit sorts first."""
    bounds = lower_bounds(turns)
    best: tuple[int, str] | None = None
    reached: dict[tuple[int, str], tuple[int, str]] = {}
    stack = [(0, "", 0, "")]
    while stack:
        cost, audit, at, last = stack.pop()
        if best and (cost + bounds[at][last], audit) > (best[0], best[1][: len(audit)]):
            continue
        if (at, last) in reached and reached[at, last] <= (cost, audit):
            continue
        reached[at, last] = (cost, audit)
        if at == len(turns) and last in ENDS:
            best = min(best or (cost, audit), (cost, audit))
            continue
        branches = [(cost + c, audit + initial, to, role) for initial, c, to, role in edits(turns, at, last)]
        # The most promising branch goes on top.
        stack += sorted(branches, key=lambda b: (b[0] + bounds[b[2]][b[3]], b[1]), reverse=True)
    return best


def repaired(turns: list[Turn], audit: str) -> list[dict[str, str]]:
    """The turns after the edits of an audit. A new or changed role is the one that must come next."""
    rest, result = iter(turns), []
    for edit in audit:
        turn = Turn("", "", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        after_user = result and result[-1]["role"][:1] == "u"
        role = turn.role if edit == "K" else ROLES["a" if after_user else "u"]
        result.append({"role": role, "text": turn.text})
    return result


def examine(rows: list[dict]) -> dict:
    """Counts of faults and the cheapest repair of one conversation."""
    numbers = [r["turn"] for r in rows if r["turn"] is not None]
    turns = with_faults([(r["role"], r["text"]) for r in rows])
    cost, audit = cheapest_repair(turns)
    initials = [t.role[:1] for t in turns]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        **{fault: sum(t.fault == fault for t in turns) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": repaired(turns, audit),
    }


def repair_conversations(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults, the cost and audit of its repair, and the repaired turns.

    `turns` has the columns turn, role and text besides the id; others are ignored.
    Turns are sorted by turn, nulls first, then by role and text. A null role or
    text counts as empty, turns with a null id form one conversation, and of
    repeated rows all but the first are duplicates. gaps counts the numbers missing
    between the first and the last turn; illegal counts neighbours whose roles may
    not follow each other. A conversation becomes one row, so it must fit in one.
    """
    turn = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    sorted_turns = turns.groupBy(id_column).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    id_type = turns.select(id_column).schema[0].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([examine(rows) for rows in batch["turns"].to_pylist()], result_type)
            yield pa.RecordBatch.from_arrays([batch[0], *found.flatten()], names)

    turn_type = pa.struct([("role", pa.string()), ("text", pa.string())])
    counts = [(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    result_type = pa.struct([*counts, ("audit", pa.string()), ("repaired", pa.list_(turn_type))])
    names = [id_column, *(f.name for f in result_type)]
    return sorted_turns.mapInArrow(search, f"`{id_column}` {id_type}, {RESULT}")


def repair_report(repairs: DataFrame) -> DataFrame:
    """`repairs` with a hash of the repaired turns in their place, to compare two runs."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repairs.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
