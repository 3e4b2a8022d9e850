"""Encodes texts as token ids with a byte-pair vocabulary, and decodes them.

The vocabulary is a file of the `tokenizers` library of the kind that lower-cases,
drops white space and marks word ends. Ids are those the library gives.

Each distinct word of a batch is encoded once. The symbols of all these words lie
in one flat array; in every round each word merges its lowest-ranked pair, found
by binary search over the sorted pairs of the vocabulary, until no word has one.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from unicodedata import category, normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Texts are encoded together up to this many characters, which bounds the memory of a worker.
BATCH_CHARS = 4_000_000
NO_RANK = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The character that stands for each byte in a vocabulary: itself if visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class Vocabulary:
    """Tokens, merge rules and word pattern, from the text of a vocabulary file."""

    def __init__(self, definition: str):
        self.definition = definition
        parts = json.loads(definition)
        ids, end = parts["model"]["vocab"], parts["model"]["end_of_word_suffix"]
        self.added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.pattern = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.added_pattern = regex.compile(f"({'|'.join(map(regex.escape, self.added))})" if self.added else r"(?!)()")
        tokens = {i: t for t, i in (ids | self.added).items()}
        self.tokens = pa.array([tokens.get(i, "") for i in range(max(tokens) + 1)])
        self.inner = np.array([ids[c] for c in byte_characters()])
        self.last = np.array([ids[c + end] for c in byte_characters()])
        rules = np.array([(ids[a] << 32 | ids[b], ids[a + b]) for a, b in parts["model"]["merges"]])
        self.rank = np.argsort(rules[:, 0])
        self.pairs, self.merged = rules[self.rank, 0], rules[:, 1]

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    def words(self, text: str) -> list[str]:
        """The words of a text without added tokens."""
        if any(category(c) == "Cn" for c in set(text)):
            # Characters newer than Python's tables: only the library knows whether they are letters.
            text = self.library.normalizer.normalize_str(text)
            return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]
        # Taken letter by letter, a capital sigma has one lower case only.
        return self.pattern.findall(normalize("NFC", text).replace("Σ", "σ").lower())

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens and their words, from single-byte symbols and the words (ascending) that they belong to."""
        done = []
        while len(symbols):
            pairs = symbols << 32
            pairs[:-1] |= symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            inside = np.append(word[1:] == word[:-1], False)
            rank = np.where(inside & (self.pairs[at] == pairs), self.rank[at], NO_RANK)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            open_ = lowest < NO_RANK
            done.append((symbols[~open_], word[~open_]))
            symbols, word, hit = symbols[open_], word[open_], np.flatnonzero((rank == lowest)[open_])
            # Where a pair overlaps the one before it, as in "aaa", only every other one is merged.
            order = np.arange(len(hit))
            first = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) != 1, order, 0))
            hit = hit[(order - first) % 2 == 0]
            symbols[hit] = self.merged[rank[open_][hit]]
            symbols, word = np.delete(symbols, hit + 1), np.delete(word, hit + 1)
        symbols, word = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (symbols, word)
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The token ids of each text; null counts as empty."""
        # With a capturing group, every second piece is an added token.
        split = [self.added_pattern.split(t or "") for t in texts]
        pieces = list(chain.from_iterable(split))
        added = np.array([self.added.get(p, -1) for p in pieces])
        words = [[] if a >= 0 else self.words(p) for p, a in zip(pieces, added, strict=True)]
        found = pa.array(chain.from_iterable(words), pa.string()).dictionary_encode()

        letters = [w.encode() for w in found.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, letters), np.int64, len(letters))
        raw = np.frombuffer(b"".join(letters), np.uint8)
        symbols = self.inner[raw]
        symbols[np.cumsum(sizes) - 1] = self.last[raw[np.cumsum(sizes) - 1]]
        tokens, word = self.merge(symbols, np.repeat(np.arange(len(sizes)), sizes))

        # Put the tokens of each distinct word wherever it occurs.
        counts = np.bincount(word, minlength=len(sizes))
        codes = found.indices.to_numpy()
        ends = np.append(0, np.cumsum(counts[codes]))
        places = np.repeat((np.cumsum(counts) - counts)[codes] - ends[:-1], counts[codes]) + np.arange(ends[-1])
        piece_ends = ends[np.cumsum([len(w) for w in words], dtype=np.int64)]
        ids = np.insert(tokens[places], piece_ends[added >= 0], added[added >= 0])
        piece_ends = piece_ends + np.cumsum(added >= 0)
        offsets = np.append(0, piece_ends[np.cumsum([len(s) for s in split], dtype=np.int64) - 1])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The tokens of each list, joined by spaces; a null list counts as empty."""
        tokens = pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values))
        return pc.binary_join(tokens, " ")


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Cuts a column into runs of at most BATCH_CHARS characters; a longer text is a run of its own."""
    start = size = 0
    for i, length in enumerate(pc.fill_null(pc.utf8_length(texts), 0).to_pylist()):
        if size + length > BATCH_CHARS and i > start:
            yield texts[start:i]
            start, size = i, 0
        size += length
    yield texts[start:]


def encode_texts(docs: DataFrame, vocabulary_file: str, text_column: str = "text") -> DataFrame:
    """`docs` with `token_ids` (array of int) in place of the text.

    A null or empty text gives an empty array. Every row gives one row, repeated
    rows and null ids included; other columns stay as they are, but one that is
    named token_ids is replaced. `vocabulary_file` is read on the driver.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = docs.drop("token_ids")
    names = kept.drop(text_column).columns
    schema = kept.drop(text_column).selectExpr("*", "cast(null as array<int>) token_ids").schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(definition.value)
        for batch in batches:
            start = 0
            for texts in slices(batch[text_column]):
                part = batch.slice(start, len(texts))
                start += len(texts)
                columns = {name: part[name] for name in names}
                yield pa.RecordBatch.from_pydict(columns | {"token_ids": vocabulary.encode(texts.to_pylist())})

    return kept.mapInArrow(encode, schema)


def decode_tokens(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """`encoded` with `decoded`, the text that its `token_ids` stand for; null ids give an empty text."""
    with open(vocabulary_file, encoding="utf-8") as file:
        definition = encoded.sparkSession.sparkContext.broadcast(file.read())
    given = encoded.drop("decoded")
    given = given.withColumn("token_ids", F.coalesce("token_ids", F.array().cast("array<int>")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(definition.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, vocabulary.decode(batch["token_ids"])], [*batch.schema.names, "decoded"]
            )

    return given.mapInArrow(decode, given.selectExpr("*", "'' decoded").schema)


def token_digests(docs: DataFrame, vocabulary_file: str, id_column: str = "doc_id") -> DataFrame:
    """Encodes and decodes every text and sums both up, to compare two runs or vocabularies."""
    encoded = encode_texts(docs.select(id_column, "text"), vocabulary_file)
    return decode_tokens(encoded, vocabulary_file).select(
        id_column,
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
