"""Finds benchmark passages in training documents with spaced seeds.

A seed is a mask over consecutive words: the words under a 1 are hashed, those
under a 0 may differ. A passage in which some words were replaced still shares
a seed with its source, as long as the replacements fall on the gaps of at least
one mask. Each seed carries hashes of the words around it, so that the join of
documents and benchmark on their seeds can verify every hit: enough words near it
must be equal. Items shorter than every mask are looked up by all their words.

Documents only send seeds that pass a bit filter of the benchmark's seeds. The
filter has a fixed size; a benchmark that fills it costs more traffic, no results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.llm.rows import with_row_keys
from feira.llm.words import word_hashes
from feira.sources.workspace import staged

MASKS = ("11111111", "1101100111", "1110010111", "11011010011")
#: Words looked at on either side of a seed.
CONTEXT = 24
FILTER_BITS = 26
CHUNK_BITS = 1 << 15
#: An odd factor for each place in a mask: powers of the golden ratio's 64-bit fraction.
FACTORS = [np.uint64(pow(0x9E3779B97F4A7C15, i + 1, 1 << 64)) for i in range(64)]


def _ones(mask: str) -> list[int]:
    return [i for i, m in enumerate(mask) if m == "1"]


def seed_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the words under the mask, for every position where the mask fits."""
    count = len(hashes) - len(mask) + 1
    if count <= 0:
        return hashes[:0]
    seeds = np.full(count, int(mask, 2), np.uint64)
    for i in _ones(mask):
        seeds += hashes[i : i + count] * FACTORS[i]
    return seeds


def contexts(hashes: np.ndarray, places: np.ndarray, width: int, outside: int) -> np.ndarray:
    """31 bits of the hash of every word from CONTEXT before each place to CONTEXT after the seed."""
    near = places[:, None] + np.arange(-CONTEXT, width + CONTEXT)
    known = (hashes[near.clip(0, max(0, len(hashes) - 1))] >> np.uint64(33)).astype(np.int32)
    return np.where((near >= 0) & (near < len(hashes)), known, np.int32(outside))


def find_seeds(text: bytes | None, masks: tuple[str, ...], outside: int, wanted: np.ndarray | None = None):
    """(seeds, places, contexts, number of words) of a text; of seeds in equal surroundings only the first.

    With a filter, `wanted`, only seeds that pass it are returned. Without one the
    text is a benchmark item, and masks as short as a whole item fit only such items.
    """
    hashes = word_hashes((text or b"").lower().split())
    shortest = min(map(len, MASKS))
    seeds, places, around = [], [], []
    for mask in masks:
        whole = len(mask) < shortest
        if whole and wanted is None and len(hashes) != len(mask):
            continue
        found = seed_hashes(hashes, mask)
        at = np.arange(len(found))
        if wanted is not None:
            bit = (found >> np.uint64(64 - FILTER_BITS)).view(np.int64)
            near = wanted.take(bit >> 3)
            at = np.flatnonzero(near)
            at = at[near[at] >> (bit[at] & 7) & 1 == 1]
        if not len(at):
            continue
        if whole:
            at = at[np.unique(found[at], return_index=True)[1]]
        near = contexts(hashes, at, max(map(len, MASKS)), outside)
        rows = np.ascontiguousarray(near).view(np.dtype((np.void, near.dtype.itemsize * near.shape[1]))).ravel()
        first = np.sort(np.unique(rows, return_index=True)[1])
        seeds.append(found[at[first]])
        places.append(at[first])
        around.append(near[first])
    if not seeds:
        return hashes[:0], np.zeros(0, np.int64), np.zeros((0, 1), np.int32), len(hashes)
    return np.concatenate(seeds), np.concatenate(places), np.concatenate(around), len(hashes)


def seed_rows(texts: DataFrame, masks: tuple[str, ...], outside: int, wanted: bytes | None = None) -> DataFrame:
    """(row, id, seed, place, context, words) for the seeds of every text in `texts` (row, id, text)."""
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if shared.value is None else np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            for i, text in enumerate(batch["text"]):
                seeds, places, around, words = find_seeds(text.as_py(), masks, outside, bits)
                if not len(seeds):
                    continue
                owner = pa.array(np.full(len(seeds), i))
                offsets = pa.array(np.arange(len(seeds) + 1) * around.shape[1], pa.int32())
                yield pa.RecordBatch.from_pydict(
                    {
                        "row": batch["row"].take(owner),
                        "id": batch["id"].take(owner),
                        "seed": seeds.view(np.int64),
                        "place": places,
                        "context": pa.ListArray.from_arrays(offsets, pa.array(around.ravel())),
                        "words": np.full(len(seeds), words),
                    }
                )

    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"row bigint, id {id_type}, seed bigint, place bigint, context array<int>, words bigint"
    return texts.mapInArrow(search, schema)


def seed_filter(seeds: DataFrame) -> bytes:
    """One bit for every value of the first FILTER_BITS bits of a seed: 8 MB, whatever the benchmark's size."""
    bit = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    chunks = seeds.groupBy(F.floor(bit / CHUNK_BITS).alias("chunk")).agg(F.bitmap_construct_agg(bit % CHUNK_BITS).alias("bits"))
    bits = bytearray((1 << FILTER_BITS) // 8)
    for chunk in chunks.toLocalIterator():
        bits[chunk["chunk"] * CHUNK_BITS // 8 : (chunk["chunk"] + 1) * CHUNK_BITS // 8] = chunk["bits"]
    return bytes(bits)


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    masks: tuple[str, ...] = MASKS,
    min_words: int = 13,
    min_share: float = 0.6,
) -> DataFrame:
    """(id, item id, start_word, equal_words, item_words) for every item found in a row of `docs`.

    An item is found where `min_words` of its words, or `min_share` of them if it
    is short, stand in the text at the same distances within CONTEXT words of a
    common seed, A-Z compared without case. An item shorter than every mask is
    found where all its words stand. equal_words counts the equal words near the
    best seed. Null or empty texts match nothing; repeated documents and repeated
    items each give their own rows, and ids may be null. Other columns of both
    tables are ignored.
    """
    row = F.monotonically_increasing_id().alias("row")
    passages = benchmark.select(row, F.col(item_column).alias("id"), F.col("text").cast("binary").alias("text"))
    texts = docs.select(row, F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    whole = tuple("1" * n for n in range(1, min(map(len, masks))))
    items = staged(seed_rows(passages, (*masks, *whole), outside=-1), "benchmark-seeds")
    short = items.where(F.col("words") <= len(whole)).select("words").distinct().collect()
    used = (*masks, *["1" * r.words for r in short])

    found = seed_rows(texts, used, outside=-2, wanted=seed_filter(items)).drop("words")
    items = items.select("seed", *[F.col(c).alias(f"item_{c}") for c in ("row", "id", "place", "context", "words")])
    same = F.zip_with("context", "item_context", lambda a, b: (a == b).cast("int"))
    hits = found.join(items, "seed").withColumn("equal", F.aggregate(same, F.lit(0), lambda n, e: n + e).cast("bigint"))
    enough = F.least(F.lit(float(min_words)), F.col("item_words") * min_share)
    start = F.greatest(F.lit(0), F.col("place") - F.col("item_place"))
    best = F.max(F.struct("equal", (-start).alias("before")))
    places = hits.where(F.col("equal") >= enough).groupBy("row", "id", "item_row", "item_id", "item_words").agg(best.alias("best"))
    return places.select(
        F.col("id").alias(id_column),
        F.col("item_id").alias(item_column),
        (-F.col("best.before")).alias("start_word"),
        F.col("best.equal").alias("equal_words"),
        "item_words",
    )


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` in which no item of `benchmark` is found, with all their columns."""
    keyed, key = with_row_keys(docs)
    leaks = benchmark_overlaps(keyed, benchmark, id_column=key).select(key).distinct()
    return keyed.join(leaks, key, "left_anti").drop(key)
