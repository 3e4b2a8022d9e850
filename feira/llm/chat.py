"""Formats conversations as training text with a loss mask, and reads them back.

A turn is written as `<|im_start|>role<|im_sep|>text<|im_end|>`. Neighbouring
turns of one role share a block, with `<|im_sep|>` between their texts. Control
strings inside roles and texts are escaped, so that nobody can forge a turn and
every conversation can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """Doubles backslashes and breaks up every `<|` with a backslash."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_conversations(
    turns: DataFrame, id_column: str = "conv_id", trained_role: str = TRAINED_ROLE
) -> DataFrame:
    """(id, formatted, loss_spans) with one row per conversation.

    `turns` has the columns turn, role and text besides the id. loss_spans holds
    the start (from 0) and length, in characters, of each text by `trained_role`;
    only these are trained on. Turns are sorted by turn, then role and text, so
    ties and repeated rows, which all stay, have a fixed order. A null role or
    text is written as empty; turns with a null id form one conversation. Other
    columns are ignored. A conversation becomes one row, so it must fit in one.
    """
    turn = F.struct(
        F.col("turn"),
        F.coalesce(F.col("role"), F.lit("")).alias("role"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )
    sorted_turns = turns.groupBy(id_column).agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def piece(t: Column, i: Column) -> Column:
        """What stands before a turn's text, and the text; a turn joins the block of the one before it."""
        before = F.try_element_at("turns", i)["role"]
        opening = F.concat(F.when(i > 0, END).otherwise(""), F.lit(START), escaped(t["role"]), F.lit(SEPARATOR))
        lead = F.when((i > 0) & (before == t["role"]), SEPARATOR).otherwise(opening)
        return F.struct(lead.alias("lead"), escaped(t["text"]).alias("text"), (t["role"] == trained_role).alias("trained"))

    def place(done: Column, p: Column) -> Column:
        """Adds up the lengths so far and notes where a trained text stands."""
        start = done["length"] + F.char_length(p["lead"])
        span = F.struct(start.alias("start"), F.char_length(p["text"]).alias("length"))
        return F.struct(
            (start + F.char_length(p["text"])).alias("length"),
            F.when(p["trained"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"),
        )

    nothing = F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    pieces = sorted_turns.select(id_column, F.transform("turns", piece).alias("pieces"))
    text = F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["lead"], p["text"])), ""), F.lit(END))
    return pieces.select(
        id_column, text.alias("formatted"), F.aggregate("pieces", nothing, place, lambda d: d["spans"]).alias("loss_spans")
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, in order."""
    blocks = F.filter(F.split(formatted, r"<\|im_(?:start|end)\|>"), lambda b: b != "")

    def turns_of(block: Column) -> Column:
        parts = F.split(block, r"<\|im_sep\|>")
        return F.transform(
            F.slice(parts, 2, F.size(parts) - 1),
            lambda text: F.struct(unescaped(parts[0]).alias("role"), unescaped(text).alias("text")),
        )

    return F.flatten(F.transform(blocks, turns_of))


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"]))), ""
    )


def conversation_digests(conversations: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Reads formatted conversations back and sums them up, to compare an export with its source."""
    lines = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = trained_text(F.col("formatted"), F.col("loss_spans"))
    return conversations.select(
        id_column,
        F.size(lines).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length(trained).cast("bigint").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
