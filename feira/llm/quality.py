"""Quality rules for documents, with a comparison to what is usual in their language.

Fixed rules reject texts that are too short or repeat themselves. For the rest,
two histograms of the document are compared with those of all documents in the
same language: the classes of its characters, and its use of the language's most
common words. The Jensen-Shannon distance is 0 for equal histograms and 1 for
histograms with nothing in common. A document far from its language is junk such
as symbol runs, shouting or word lists. Short texts have unreliable histograms,
so they are judged by the fixed rules alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.llm.words import covered, window_hashes, word_hashes
from feira.sources.workspace import staged

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
MIN_JUDGED_WORDS = 50
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.6
#: Short texts differ from their language by chance; the limit is higher by this over the root of their words.
WORD_DISTANCE_NOISE = 1.5
COMMON_WORDS = 40

#: Character classes by byte: lower case and every byte of a non-ASCII letter, upper case, digit, white space,
#: punctuation of prose, and other marks.
CLASSES = np.full(256, 5, np.uint8)
CLASSES[[*range(97, 123), *range(128, 256)]] = 0
CLASSES[65:91] = 1
CLASSES[48:58] = 2
CLASSES[[9, 10, 11, 12, 13, 32]] = 3
CLASSES[list(b".,;:!?'\"()-")] = 4
N_CLASSES = 6

FACTS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "character_distance double, word_distance double"
)


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words that lie in a window of `window` words found twice or more in the text."""
    hashes = window_hashes(word_hashes(words), window)
    if len(hashes) < 2:
        return 0
    _, place, copies = np.unique(hashes, return_inverse=True, return_counts=True)
    return int(covered(np.flatnonzero(copies[place] > 1), window, len(words)).sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms, with logarithms to base 2; an empty one has nothing in common."""
    if not p.sum() or not q.sum():
        return float(bool(p.sum() or q.sum()))
    p, q = p / p.sum(), q / q.sum()
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log2(x / middle), 0).sum() for x in (p, q)]
    return float(np.sqrt(max(0.0, sum(parts) / 2)))


def character_classes(text: bytes) -> np.ndarray:
    return np.bincount(CLASSES[np.frombuffer(text, np.uint8)], minlength=N_CLASSES)


def language_references(docs: DataFrame, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """(lang, classes, words, counts), a row for every language of `docs`.

    classes is its histogram of character classes; words are its most common words,
    which occur counts times. Counts every word of every document. Words and classes
    of a null language count as language ''.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals: Counter = Counter()
            by_language: dict[str, Counter] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                text = text.as_py() or b""
                by_language.setdefault(lang, Counter()).update(text.lower().split())
                totals.update({(lang, f"{i}"): n for i, n in enumerate(character_classes(text).tolist())})
            rows = [(lang, None, int(c), n) for (lang, c), n in totals.items()]
            rows += [(lang, word, None, n) for lang, words in by_language.items() for word, n in words.items()]
            if rows:
                lang, word, kind, n = zip(*rows, strict=True)
                yield pa.record_batch(
                    [pa.array(lang, pa.string()), pa.array(word, pa.binary()), pa.array(kind, pa.int32()), pa.array(n, pa.int64())],
                    names=["lang", "word", "class", "n"],
                )

    source = docs.select(
        F.coalesce(F.col(lang_column).cast("string"), F.lit("")).alias("lang"), F.col(text_column).cast("binary").alias("text")
    )
    counts = source.mapInArrow(count, "lang string, word binary, class int, n bigint")
    counts = counts.groupBy("lang", "word", "class").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang", F.col("class").isNull()).orderBy(F.desc("n"), "word", "class")
    top = counts.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= max(COMMON_WORDS, N_CLASSES))
    of_class = F.array_sort(F.collect_list(F.when(F.col("class").isNotNull(), F.struct("class", "n"))))
    of_word = F.array_sort(F.collect_list(F.when((F.col("_rank") <= COMMON_WORDS) & F.col("word").isNotNull(), F.struct("_rank", "word", "n"))))
    top = top.groupBy("lang").agg(of_class.alias("classes"), of_word.alias("words"))
    # Written out, so that Spark knows its size before it decides whether to shuffle the texts.
    return staged(top.select("lang", "classes.n", "words.word", "words.n").toDF("lang", "classes", "words", "counts"), "language-references")


def quality_facts(docs: DataFrame, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """`docs` with a struct column `quality` of the counts and distances that the rules use.

    A null text has no words. The distances are null where they are not judged:
    in texts of fewer than MIN_JUDGED_WORDS words. A column named `quality` is
    replaced.
    """

    def facts(text: bytes, reference: tuple) -> tuple:
        words = text.split()
        symbols = len(text) - len(text.translate(None, SYMBOLS))
        counts = (len(words), len(b"".join(words).decode("utf-8", "replace")), symbols, repeated_lines(text), repeated_words(words))
        if len(words) < MIN_JUDGED_WORDS:
            return *counts, None, None
        classes, common, often = reference
        used = Counter(text.lower().split())
        own = np.array([used[w] for w in common], float)
        return *counts, distance(character_classes(text), classes), distance(own, often)

    names = [field.split()[0] for field in FACTS.split(", ")]
    kind = pa.struct([(n, pa.float64() if n.endswith("distance") else pa.int64()) for n in names])

    @F.arrow_udf(f"struct<{', '.join(field.replace(' ', ': ') for field in FACTS.split(', '))}>")
    def of_texts(texts: pa.Array, langs: pa.Array, classes: pa.Array, words: pa.Array, counts: pa.Array) -> pa.Array:
        rows, references = [], {}
        for i, (text, lang) in enumerate(zip(texts.to_pylist(), langs.to_pylist(), strict=True)):
            if lang not in references:
                references[lang] = np.array(classes[i].as_py(), float), words[i].as_py(), np.array(counts[i].as_py(), float)
            rows.append(dict(zip(names, facts(text or b"", references[lang]), strict=True)))
        return pa.array(rows, kind)

    # The document's own columns travel in a struct, so that no name can clash with those of the references.
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("doc"), F.coalesce(F.col(lang_column).cast("string"), F.lit("")).alias("lang"))
    rows = rows.join(language_references(docs, lang_column, text_column), "lang")
    found = of_texts(F.col("doc")[text_column].cast("binary"), "lang", "classes", "words", "counts")
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() != "quality"]
    return rows.select(*kept, found.alias("quality"))


def judged(facts: DataFrame) -> DataFrame:
    """Adds base_failed (the fixed rules) and kept (all rules) to rows with a `quality` struct."""
    q = F.col("quality")
    base_failed = (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEATED_PERCENT * q["n_words"])
    unusual = (F.coalesce(q["character_distance"], F.lit(0.0)) > MAX_CHARACTER_DISTANCE) | (
        F.coalesce(q["word_distance"], F.lit(0.0)) > MAX_WORD_DISTANCE + WORD_DISTANCE_NOISE / F.sqrt(q["n_words"])
    )
    return facts.withColumns({"base_failed": base_failed, "kept": ~base_failed & ~unusual})
