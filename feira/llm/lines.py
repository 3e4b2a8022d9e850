"""Removes lines that a corpus repeats, exactly or with a few typing differences.

Lines within a few edits of each other are found by a segment-partition join. A
line that may have k edits is cut into k + 1 segments; of any line within k
edits, at least one segment stays whole. Each line therefore looks up its own
substrings of the right length, near the right place, among the segments of
lines that are as long or up to k characters shorter. Only pairs that share a
segment and nearly all letter pairs are compared, with Spark's edit distance,
which with a threshold computes only a narrow band.

Everything here is built-in column functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.llm.rows import with_likely_match, with_row_keys
from feira.operators.components import connected_components
from feira.sources.workspace import staged

MIN_CHARS = 20
CHARS_PER_EDIT = 30
MAX_EDITS = 2
MAX_COPIES = 6
#: Short lines are repeated if they occur this many times more often than their words suggest.
TIMES_CHANCE = 10


def edits_allowed(length: Column) -> Column:
    """One edit for each CHARS_PER_EDIT characters, MAX_EDITS at most."""
    return F.least(F.lit(MAX_EDITS), F.floor(length / CHARS_PER_EDIT)).cast("int")


def _looked_up(lines: DataFrame) -> DataFrame:
    """(segment, hash, own): hashes of the substrings of each line that can be a segment of a similar line.

    Looks at lines of the same length and of up to MAX_EDITS characters less. The
    line's own segments are marked as `own`.
    """
    places = []
    for edits in range(1, MAX_EDITS + 1):
        for shorter in range(edits + 1):
            for i in range(edits + 1):
                # i edits can lie before the segment at most, and the others after it.
                low, high = max(-i, shorter - (edits - i)), min(i, shorter + (edits - i))
                places += [F.struct(*[F.lit(x) for x in (edits, shorter, i, shift)]) for shift in range(low, high + 1)]
    rows = lines.select(
        "line",
        "hash",
        F.char_length("line").alias("length"),
        F.inline(F.array(*places)).alias("edits", "shorter", "i", "shift"),
    )
    rows = rows.withColumn("length", F.col("length") - F.col("shorter"))
    rows = rows.where(edits_allowed(F.col("length")) == F.col("edits"))
    # A line is cut into edits + 1 segments; the last ones are a character longer if it does not divide evenly.
    rows = rows.withColumn("size", F.expr("int(length div (edits + 1))")).withColumn(
        "longer", F.expr("greatest(0, i - (edits + 1 - length % (edits + 1)))")
    )
    start = F.expr("size * i + longer + shift")
    size = F.expr("size + if(i >= edits + 1 - length % (edits + 1), 1, 0)")
    rows = rows.withColumns({"start": start, "size": size}).where(
        (F.col("start") >= 0) & (F.col("start") + F.col("size") <= F.col("length") + F.col("shorter"))
    )
    segment = F.xxhash64("length", "i", F.substring("line", F.col("start") + 1, F.col("size")))
    return rows.select(segment.alias("segment"), "hash", F.expr("shorter = 0 and shift = 0").alias("own"))


def letter_pairs(line: Column) -> Column:
    """64 bits, each telling whether an odd number of the line's neighbouring letter pairs hash to it."""
    nothing = F.struct(F.lit(0).cast("bigint").alias("bits"), F.lit("").alias("before"))

    def add(done: Column, letter: Column) -> Column:
        place = F.xxhash64(done["before"], letter).bitwiseAND(F.lit(63)).cast("int")
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
        return F.struct(done["bits"].bitwiseXOR(bit).alias("bits"), letter.alias("before"))

    return F.aggregate(F.split(line, ""), nothing, add, lambda done: done["bits"])


def similar_lines(lines: DataFrame) -> DataFrame:
    """Links (a, b) between the hashes of different lines within the allowed edits.

    `lines` has hash and line; lines may repeat.
    """
    lines = lines.where(F.char_length("line") >= CHARS_PER_EDIT).select("hash", "line")

    # Most segments belong to one line alone; only the others are looked at closely.
    owner, same_segment = F.when(F.col("own"), F.col("hash")), Window.partitionBy("segment")
    lookup = _looked_up(lines).withColumns({"first": F.min(owner).over(same_segment), "last": F.max(owner).over(same_segment)})
    shared = staged(lookup.where("first <> hash or last <> hash").distinct(), "shared-segments")
    lookup = shared.select("segment", F.col("hash").alias("b")).distinct()
    # An only owner is missing from the shared segments, but is named as the first and last one of the others.
    owners = F.array("first", "last", F.when(F.col("own"), F.col("hash")))
    index = shared.select("segment", F.explode(F.array_compact(owners)).alias("a")).distinct()
    close = staged(index.select(F.col("a").alias("hash")).union(lookup.select("b")).distinct(), "close-hashes")
    # Lines that no other resembles go before the shuffle, so that few texts are moved.
    texts = with_likely_match(lines, "hash", close).where("likely").select("hash", "line").distinct()
    texts = texts.join(close, "hash", "left_semi").withColumns({"length": F.char_length("line"), "pairs": letter_pairs(F.col("line"))})
    close = staged(texts, "close-lines")

    index = index.join(close.select(F.col("hash").alias("a"), F.col("pairs").alias("pairs_a")), "a")
    lookup = lookup.join(close.select(F.col("hash").alias("b"), F.col("pairs").alias("pairs_b")), "b")
    # An edit removes two letter pairs at most and adds two.
    similar = F.bit_count(F.col("pairs_a").bitwiseXOR(F.col("pairs_b"))) <= 4 * MAX_EDITS
    pairs = lookup.join(index, (lookup["segment"] == index["segment"]) & (F.col("a") != F.col("b")) & similar)
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    texts = close.select("hash", "line", "length")
    compared = pairs.join(texts.withColumnsRenamed({"hash": "a", "line": "line_a", "length": "length_a"}), "a")
    compared = compared.join(texts.withColumnsRenamed({"hash": "b", "line": "line_b", "length": "length_b"}), "b")
    allowed = edits_allowed(F.least("length_a", "length_b"))
    distance = F.lit(-1)
    for edits in range(1, MAX_EDITS + 1):
        distance = F.when(allowed == edits, F.levenshtein("line_a", "line_b", edits)).otherwise(distance)
    return compared.where(distance >= 0).select("a", "b")


def repeated_short_lines(lines: DataFrame) -> DataFrame:
    """(hash, often): the lines of `lines` (hash, line) that occur far more often than by chance.

    By chance, a line occurs as often as independent draws of its words would give
    it. Words are counted once for each different line, so that a line does not
    make its own words look common. Lines without words are layout and never count.
    """
    words = F.array_compact(F.regexp_extract_all(F.lower("line"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    counted = lines.groupBy("hash", "line").agg(F.count(F.lit(1)).alias("n"))
    counted = staged(counted.select("hash", "n", words.alias("words")), "short-lines")
    used = counted.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("used"))
    totals = counted.agg(F.sum("n").alias("all_lines"), F.sum(F.size("words")).alias("all_words"))
    often = counted.where(F.col("n") > TIMES_CHANCE).select("hash", "n", F.explode("words").alias("word"))
    often = often.join(used, "word").crossJoin(F.broadcast(totals))
    chance = F.first("all_lines") * F.exp(F.sum(F.ln(F.col("used") / F.col("all_words"))))
    often = often.groupBy("hash", "n").agg(chance.alias("chance")).where(F.col("n") > TIMES_CHANCE * (1 + F.col("chance")))
    return often.select("hash", F.lit(True).alias("often"))


def remove_repeated_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_copies: int = MAX_COPIES,
    key_column: str | None = None,
) -> DataFrame:
    """All rows and columns of `docs`, with repeated lines cut from the text, and removed_lines.

    Lines that are equal or linked by a few edits form a group. A group with more
    than `max_copies` lines in the corpus is boilerplate: only its first line, by
    id and line number, stays. With 1, every copy after the first goes. Lines of
    fewer than MIN_CHARS characters repeat by chance, so they also have to occur
    far more often than their words suggest.

    removed_lines holds the numbers, from 0, of the removed lines, or is null; an
    existing column of that name is replaced. A null text stays null. Repeated
    rows are copies like any other; rows with a null id come last.

    `key_column` names a column that tells all rows apart, in order of their ids,
    and is the same whenever `docs` is read. Without one, `docs` is written out
    with such keys first.
    """
    keyed, key = docs.drop("removed_lines"), key_column
    if key is None:
        keyed, key = with_row_keys(keyed, id_column)
    lines = keyed.select(F.col(key).alias("key"), F.posexplode(F.split(text_column, "\n")).alias("line_no", "line"))
    lines = lines.where((F.char_length("line") >= MIN_CHARS) | (F.trim("line") != ""))
    lines = lines.withColumns({"hash": F.xxhash64("line"), "short": F.char_length("line") < MIN_CHARS})
    places = lines.select("hash", "short", F.struct("key", "line_no").alias("place"))
    often = staged(repeated_short_lines(lines.where("short").select("hash", "line")), "often-short")

    links = staged(similar_lines(lines.select("hash", "line")), "line-links")
    groups = staged(connected_components(links).withColumnRenamed("node", "hash"), "line-groups")
    counted = places.groupBy("hash", "short").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    counted = counted.join(often, "hash", "left").where("not short or often").join(groups, "hash", "left")
    # A line that occurs once and resembles no other can never be a copy.
    counted = counted.where("n > 1 or component is not null").withColumn("component", F.coalesce("component", "hash"))
    counted = staged(counted.select("hash", "component", "n", "first"), "line-counts")
    boilerplate = counted.groupBy("component").agg(F.sum("n").alias("n"), F.min("first").alias("first"))
    boilerplate = boilerplate.where(F.col("n") > max_copies).select("component", "first")
    # Written out, so that the next join can split a line shared by very many documents.
    repeated = staged(counted.select("hash", "component").join(boilerplate, "component").select("hash", "first"), "lines")
    removed = (
        with_likely_match(places, "hash", repeated).where("likely").join(repeated, "hash")
        .where(F.col("place") != F.col("first"))
        .groupBy(F.col("place.key").alias(key))
        .agg(F.collect_set("place.line_no").alias("removed_lines"))
    )
    # Written out, so that Spark knows its size before it decides whether to shuffle the texts.
    removed = staged(removed, "removed-lines")
    rows = with_likely_match(keyed, key, removed)
    # Documents that keep all lines stay where they are; only the others meet their line numbers.
    whole = rows.where("not likely").withColumn("removed_lines", F.lit(None).cast("array<int>"))
    cut = rows.where("likely").join(removed, key, "left").unionByName(whole)

    def without_removed(parts: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("removed_lines"))
        return F.array_join(F.transform(kept, lambda i: parts[i]), "\n")

    # An array of one, so that the text is split once and not again for every line.
    text = F.transform(F.array(F.split(text_column, "\n")), without_removed)[0]
    text = F.when(F.col("removed_lines").isNull(), F.col(text_column)).otherwise(text)
    return cut.withColumn(text_column, text).select(*[c for c in keyed.columns if c != key or key_column], "removed_lines")
