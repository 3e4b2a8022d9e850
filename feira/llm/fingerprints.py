"""SimHash near-duplicate detection, searched with vantage points.

A document's fingerprint has 64 bits; a bit is set if it is set in over half of
the hashes of the document's word shingles. Two documents are linked when their
fingerprints differ in at most `max_bits` bits, and a group is everything
reachable over such links.

The search never compares all pairs. Equal fingerprints are merged first, so
copies cost nothing. Two fingerprints within 3 bits of each other are within 1
bit on one of their 32-bit halves; each half is therefore searched on its own,
where the triangle inequality prunes far better than on all 64 bits:

* vantage points deal the fingerprints to shards: one bit of the shard number
  says whether the fingerprint lies beyond the median distance to that point;
* a fingerprint just beyond the boundary also visits the shard inside it, so
  every pair meets in a shard;
* inside a shard a vantage-point tree with the same rule narrows the search to
  small leaves, where the full 64-bit distances decide.

A shard returns links to one member of each group it finds, not all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feira.operators.components import connected_components
from feira.sources.workspace import staged

SHINGLE_SEED = 42
SHARD_FINGERPRINTS = 16_384
LEAF_FINGERPRINTS = 256
HALVES = (0, 32)


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of a text as a signed 64-bit number; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    votes = np.zeros(64, np.int64)
    for begin in range(0, len(ends), 65_536):
        spans = zip(starts[begin : begin + 65_536], ends[begin : begin + 65_536], strict=False)
        hashes = np.array([xxh64_intdigest(joined[a:b], SHINGLE_SEED) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(votes * 2 > len(ends), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text column, A-Z lower-cased, as a bigint."""

    @F.arrow_udf("bigint")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle_words) for t in texts.to_pylist()], pa.int64())

    return of_texts(text.cast("binary"))


def _roots(points: np.ndarray, max_bits: int) -> np.ndarray:
    """For each point, the position of the first point of its group; compares all pairs, block by block."""
    roots = np.arange(len(points))
    while True:
        before = roots.copy()
        for i in range(0, len(points), 1024):
            near = np.bitwise_count(points[i : i + 1024, None] ^ points[None, :]) <= max_bits
            roots[i : i + 1024] = np.where(near, roots[None, :], len(points)).min(1)
        roots = roots[roots]
        if (roots == before).all():
            return roots


def tree_links(points: np.ndarray, shift: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect every group of points within `max_bits`, given that pairs are close on one half.

    `points` are distinct unsigned fingerprints, `shift` the first bit of the half.
    """
    reach = max_bits // len(HALVES)
    half = np.uint64(0xFFFFFFFF << shift)
    waiting = [points]
    while waiting:
        part = waiting.pop()
        if len(part) > LEAF_FINGERPRINTS:
            for metric, slack in ((half, reach), (np.uint64(2**64 - 1), max_bits)):
                distance = np.bitwise_count((part ^ part[len(part) // 2]) & metric).astype(np.int64)
                radius = np.sort(distance)[len(part) // 2] - 1
                inside, outside = part[distance <= radius + slack], part[distance > radius]
                if max(len(inside), len(outside)) <= 0.9 * len(part):
                    break
            else:
                inside = outside = None
            if inside is not None:
                waiting += [inside, outside]
                continue
        roots = _roots(part, max_bits)
        linked = roots != np.arange(len(part))
        yield part[linked], part[roots[linked]]


def shard_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between the distinct values of column `fp`, enough to connect every group."""
    count = fingerprints.count()
    levels = max(0, math.ceil(math.log2(max(count, 1) / SHARD_FINGERPRINTS)))
    points = [xxh64_intdigest(str(level).encode()) & 0xFFFFFFFF for level in range(levels)]
    reach = max_bits // len(HALVES)
    visits = []
    for shift in HALVES:
        half = F.shiftrightunsigned("fp", shift).bitwiseAND(F.lit(0xFFFFFFFF))
        far = [F.bit_count(half.bitwiseXOR(F.lit(p))) for p in points]
        radii = (
            fingerprints.agg(*[F.percentile(d, F.lit(0.5)).cast("int") for d in far]).first() if far and count else []
        )
        home = sum((F.when(d > r, 1 << i).otherwise(0) for i, (d, r) in enumerate(zip(far, radii, strict=True))), F.lit(0))
        edge = F.array(
            *[F.when(d.between(r + 1, r + reach), F.lit(1 << i)) for i, (d, r) in enumerate(zip(far, radii, strict=True))]
        ).cast("array<int>")
        shards = F.aggregate(
            F.array_compact(edge), F.array(home), lambda seen, bit: F.concat(seen, F.transform(seen, lambda s: s - bit))
        )
        visits.append(fingerprints.select(F.lit(shift).alias("shift"), F.explode(shards).alias("shard"), "fp"))

    def link(key: tuple, shard: pa.Table) -> pa.Table:
        values = shard["fp"].to_numpy().view(np.uint64)
        found = list(tree_links(values, key[0].as_py(), max_bits))
        a, b = (np.concatenate([values[:0], *ends]).view(np.int64) for ends in zip(*found, strict=True)) if found else (
            np.zeros(0, np.int64),
            np.zeros(0, np.int64),
        )
        return pa.table({"a": a, "b": b})

    both = visits[0].unionByName(visits[1])
    return both.groupBy("shift", "shard").applyInArrow(link, "a bigint, b bigint").distinct()


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of `docs`.

    component_id is the smallest id among the documents reachable over links of
    at most `max_bits` differing bits, the document itself included. A null or
    empty text, or one without words, has fingerprint 0 and is linked like any
    other. Repeated rows each get a row. Rows with a null id take part in the
    links; a group without any id has a null component_id. Other columns of
    `docs` are ignored.
    """
    if max_bits >= 2 * len(HALVES):
        raise ValueError(f"max_bits must be below {2 * len(HALVES)}")
    spark = docs.sparkSession
    prints = staged(
        docs.select(F.col(id_column).alias("id"), fingerprint(F.col(text_column), shingle_words).alias("fp")),
        "fingerprints",
    )
    distinct = staged(prints.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    links = staged(shard_links(distinct.select("fp"), max_bits), "fingerprint-links")
    groups = connected_components(links)
    grouped = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # Written out, so that the last join can split a fingerprint shared by very many documents.
    placed = staged(grouped.join(smallest, "component").select("fp", "component_id"), "fingerprint-groups")
    return prints.join(placed, "fp").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
