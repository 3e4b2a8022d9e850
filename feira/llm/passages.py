"""Removes word passages that occur more than once in a corpus.

A word goes if it lies in a window of `window_words` consecutive words that also
starts anywhere else, in the same document or another one. Windows are found
level by level. Each level looks at windows about twice as long as the level
before, and only where the shorter ones were repeated:

* On a short level, a full window is represented by the one short window inside
  it with the smallest hash. Equal full windows have equal representatives, so
  a representative that occurs once rules out every full window it stands for,
  and only a few per cent of all short windows are ever counted.
* On the last level the representative is the full window itself.

Only the windows that a level rules out travel back to their document. Copies
inside one batch are merged before the shuffle, so a passage found in a third of
all documents sends one row per batch.

Windows are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.llm.words import covered, window_hashes, word_hashes

FIRST_LEVEL_WORDS = 10
CANDIDATE = "hash bigint, copies bigint, doc_key bigint, start int, windows int"


def level_lengths(window_words: int) -> list[int]:
    """Window lengths of the levels, each about twice the one before, ending with the full length."""
    lengths = [window_words]
    while lengths[0] > FIRST_LEVEL_WORDS:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def open_windows(n_words: int, window_words: int, ruled_out: list | None) -> np.ndarray:
    """For each full window of a document, whether no level has ruled it out."""
    count = max(0, n_words - window_words + 1)
    edges = np.zeros(count + 1, np.int64)
    for start, windows in ruled_out or []:
        edges[start] += 1
        edges[start + windows] -= 1
    return np.cumsum(edges[:count]) == 0


def smallest_inside(hashes: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of every `width` neighbouring hashes, the first one on a tie."""
    position = np.arange(len(hashes))
    reached = 1
    while reached < width:
        step = min(reached, width - reached)
        left, right = position[:-step], position[step:]
        position = np.where(hashes[right] < hashes[left], right, left)
        reached += step
    return position


def representatives(words: list[bytes], alive: np.ndarray, window_words: int, length: int):
    """(hash, first window, number of windows) of each run of open windows with one representative."""
    hashes = window_hashes(word_hashes(words), length)
    position = smallest_inside(hashes, window_words - length + 1)
    starts = np.flatnonzero(alive)
    position = position[starts]
    new_run = np.ones(len(starts), bool)
    new_run[1:] = (position[1:] != position[:-1]) | (np.diff(starts) != 1)
    first = np.flatnonzero(new_run)
    return hashes[position[first]], starts[first], np.diff(np.append(first, len(starts)))


def _candidates(window_words: int, length: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            keys = batch["doc_key"].to_numpy()
            ruled_out = batch["ruled_out"] if "ruled_out" in batch.schema.names else None
            for row, text in enumerate(batch["text"]):
                words = (text.as_py() or b"").split()
                if len(words) < window_words:
                    continue
                gone = ruled_out[row].as_py() if ruled_out is not None else None
                alive = open_windows(len(words), window_words, [tuple(g.values()) for g in gone or []])
                if alive.any():
                    hashes, starts, windows = representatives(words, alive, window_words, length)
                    found.append((hashes, np.full(len(hashes), keys[row]), starts, windows))
            if not found:
                continue
            hashes, doc_keys, starts, windows = (np.concatenate(column) for column in zip(*found, strict=True))
            distinct, first, copies = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.record_batch(
                [
                    pa.array(distinct.view(np.int64)),
                    pa.array(copies.astype(np.int64)),
                    pa.array(doc_keys[first]),
                    pa.array(starts[first].astype(np.int32)),
                    pa.array(windows[first].astype(np.int32)),
                ],
                names=["hash", "copies", "doc_key", "start", "windows"],
            )

    return of_batches


def _with_ruled_out(texts: DataFrame, ruled_out: DataFrame | None) -> DataFrame:
    """Adds each document's ruled-out windows. All callers keep all columns, so Spark shuffles the texts once."""
    if ruled_out is None:
        return texts
    by_document = ruled_out.groupBy("doc_key").agg(F.collect_list(F.struct("start", "windows")).alias("ruled_out"))
    return texts.join(by_document, "doc_key", "left")


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window_words: int = 35
) -> DataFrame:
    """(id, n_words, n_removed, kept_text, kept_sha256) for every row of `docs`.

    kept_text is the words that stay, joined by one space, with their SHA-256 in
    kept_sha256. A null or empty text has no words. Repeated rows are copies of
    each other like any two documents. Rows with a null id are treated alike.
    Other columns of `docs` are ignored.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    texts = source.withColumn("doc_key", F.xxhash64("id", "text"))
    ruled_out = None
    for length in level_lengths(window_words):
        candidates = _with_ruled_out(texts, ruled_out).mapInArrow(_candidates(window_words, length), CANDIDATE)
        single = (
            candidates.groupBy("hash")
            .agg(
                F.sum("copies").alias("copies"),
                F.min("doc_key").alias("doc_key"),
                F.min("start").alias("start"),
                F.min("windows").alias("windows"),
            )
            .where(F.col("copies") == 1)
            .select("doc_key", "start", "windows")
        )
        ruled_out = single if ruled_out is None else ruled_out.unionByName(single)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, gone in zip(batch["text"], batch["ruled_out"], strict=True):
                words = (text.as_py() or b"").split()
                alive = open_windows(len(words), window_words, [tuple(g.values()) for g in gone.as_py() or []])
                removed = covered(np.flatnonzero(alive), window_words, len(words))
                kept = b" ".join([w for w, r in zip(words, removed.tolist(), strict=True) if not r])
                rows.append((len(words), int(removed.sum()), kept, hashlib.sha256(kept).hexdigest()))
            n_words, n_removed, kept, digest = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.record_batch(
                [
                    batch["id"],
                    pa.array(n_words, pa.int64()),
                    pa.array(n_removed, pa.int64()),
                    pa.array(kept, pa.binary()),
                    pa.array(digest, pa.string()),
                ],
                names=["id", "n_words", "n_removed", "kept", "kept_sha256"],
            )

    id_type = source.schema["id"].dataType.simpleString()
    result = _with_ruled_out(texts, ruled_out).mapInArrow(
        cut, f"id {id_type}, n_words bigint, n_removed bigint, kept binary, kept_sha256 string"
    )
    return result.select(
        F.col("id").alias(id_column), "n_words", "n_removed", F.col("kept").cast("string").alias("kept_text"), "kept_sha256"
    )
