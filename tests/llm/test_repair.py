"""Conversation repair against a search over all edits. All conversations are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re

from feira.llm import repair

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest_by_trying_all(turns):
    """Edit sequences in order of cost and audit, until one gives a sound conversation."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, audit
        for new in "ua":
            heapq.heappush(heap, (cost + 3, audit + "I", at, roles + new))
        if at == len(turns):
            continue
        heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles))
        if turns[at].fault in ("", "truncated"):
            extra = 3 if turns[at].fault else 0
            heapq.heappush(heap, (cost + extra, audit + "K", at + 1, roles + (turns[at].role[:1] or "-")))
            for new in "ua":
                heapq.heappush(heap, (cost + extra + 3, audit + "R", at + 1, roles + new))


def test_repairs_are_the_cheapest_and_sort_first():
    rng = random.Random(3)
    roles, texts = ["system", "user", "assistant", "tool", ""], ["Hi.", "ok?", "x", " \n", "yes!", "no", ".", "Well. \n"]
    for _ in range(250):
        turns = repair.with_faults([(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(5))])
        cost, audit = repair.cheapest_repair(turns)
        assert (cost, audit) == cheapest_by_trying_all(turns)
        assert SOUND.fullmatch("".join(t["role"][:1] for t in repair.repaired(turns, audit)))


def test_a_long_conversation_takes_no_long_search():
    rng = random.Random(4)
    turns = repair.with_faults([(rng.choice(["user", "assistant"]), f"{i}.") for i in range(20_000)])
    cost, audit = repair.cheapest_repair(turns)
    assert cost > 0 and len(audit) >= len(turns)


def test_odd_rows(spark):
    rows = [
        (1, 2, "assistant", "Yes.", 0),
        (1, 0, "user", "Well?", 0),
        (2, None, "user", "Hello.", 0),
        (2, 5, "user", "Hello.", 0),
        (2, 5, "user", "Hello.", 0),
        (None, 1, None, None, 0),
        (None, 3, "system", "Be brief", 0),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    got = {r.conv_id: r for r in repair.repair_conversations(turns).collect()}
    one, two, none = got[1], got[2], got[None]
    assert (one.gaps, one.cost, one.audit, one.illegal) == (1, 0, "KK", 0)
    assert (two.gaps, two.duplicate, two.illegal, two.cost, two.audit) == (0, 2, 2, 11, "KDDI")
    assert [tuple(t) for t in two.repaired] == [("user", "Hello."), ("assistant", "")]
    assert (none.gaps, none.blank, none.truncated, none.illegal, none.cost, none.audit) == (1, 1, 1, 1, 8, "DD")
    assert repair.repair_report(repair.repair_conversations(turns.limit(0))).collect() == []
