"""Finds secrets such as access tokens in texts, with a random forest against false alarms.

A pattern finds every string that could be a secret. Most are not: checksums,
identifiers, paths, long words. A random forest, trained on findings that people
have labelled, tells them apart by length, by how often the kind of character
changes, by how much of the string is made of dictionary words, by whether it is
part of a path, and by the words around it.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.sources.workspace import staged

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.-]*+")
#: The place after a word such as password, and the value there, which may be short.
NAMED = re.compile(
    r"""(?:token|secret|password|passwd|key|credential|auth|bearer)s?+["']?+(?=[\s:=])\s*+(?:[:=]++\s*+|is\s++)?+["']?+(?=([^\s"']++))""",
    re.IGNORECASE,
)
MIN_CHARS = 16
CONTEXT_CHARS = 40
TRAINING_FINDINGS = 50_000

#: Words near real secrets, and words near strings that only look like them.
SECRET_WORDS = ("token", "secret", "password", "passwd", "key", "credential", "auth", "bearer")
HARMLESS_WORDS = ("commit", "sha", "checksum", "digest", "hash", "uuid", "revision", "etag", "build")
#: Frequent parts of English words, for the share of a string that reads as language.
WORD_PARTS = re.compile("tion|ing|the|and|ent|ion|her|for|tha|est|ers|ati|hat|ate|all|ver|his|con|res|com|pro|ter|file|name|path|data")
FEATURES = ("length", "transitions", "digits", "upper", "distinct", "dictionary", "path", "assigned", "secret_words", "harmless_words")
FOUND = f"start: int, end: int, preview: string, sha256: string, {', '.join(f'{f}: double' for f in FEATURES)}"


def _kind(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def finding(text: str, start: int, end: int) -> dict:
    """Place, digest and features of the candidate at text[start:end]; the secret itself is not kept."""
    value, n = text[start:end], end - start
    kinds = [_kind(c) for c in value]
    around = (text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]).lower()
    return {
        "start": start,
        "end": end,
        "preview": value[: min(4, n // 4)] + "...",
        "sha256": hashlib.sha256(value.encode("utf-8", "replace")).hexdigest(),
        "length": float(n),
        "transitions": sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / n,
        "digits": kinds.count(2) / n,
        "upper": kinds.count(1) / n,
        "distinct": len(set(value)) / min(n, 64),
        "dictionary": sum(map(len, WORD_PARTS.findall(value.lower()))) / n,
        "path": float(value.count("/") + value.count(".") + (text[max(0, start - 3) : start] == "://")),
        "assigned": float(any(c in ":=" for c in text[max(0, start - 3) : start])),
        "secret_words": float(sum(w in around for w in SECRET_WORDS)),
        "harmless_words": float(sum(w in around for w in HARMLESS_WORDS)),
    }


def findings(text: str | None) -> list[dict]:
    """Every whole run of MIN_CHARS or more key characters, and values of any length after a word such as password."""
    text = text or ""
    spans = [m.span() for m in CANDIDATE.finditer(text) if m.end() - m.start() >= MIN_CHARS]
    starts, named = [a for a, _ in spans], set()
    for m in NAMED.finditer(text):
        start, end = m.start(1), m.start(1) + len(m[1].rstrip(".,;)"))
        before = bisect_left(starts, end) - 1
        if start < end and (before < 0 or spans[before][1] <= start):
            named.add((start, end))
    return [finding(text, a, b) for a, b in sorted(named.union(spans))]


def candidates(text: Column) -> Column:
    """The possible secrets of a text column with their features."""
    number = {"start": pa.int32(), "end": pa.int32(), "preview": pa.string(), "sha256": pa.string()}
    kind = pa.list_(pa.struct([(name, number.get(name, pa.float64())) for name in (*number, *FEATURES)]))

    @F.arrow_udf(f"array<struct<{FOUND}>>")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([findings(t) for t in texts.to_pylist()], kind)

    return of_texts(text)


def train_filter(labelled: DataFrame, seed: int = 7) -> PipelineModel:
    """A random forest from labelled findings (text, is_secret), one finding to a text.

    Trains on at most TRAINING_FINDINGS of them, picked by a hash of the text. Rows
    with a null, without a candidate, or with several, are left out.
    """
    labelled = labelled.where("is_secret is not null").select("text", "is_secret", F.xxhash64("text").alias("hash"))
    # Only a few more than needed are sorted, however many there are; written out, as training reads them many times.
    share = min(1.0, 1.2 * TRAINING_FINDINGS / max(1, labelled.count()))
    few = labelled.where(F.col("hash") <= min(2**63 - 1, int(share * 2**64) - 2**63))
    picked = staged(few.orderBy("hash").limit(TRAINING_FINDINGS), "training-findings")
    rows = picked.select(F.col("is_secret").cast("double").alias("label"), candidates(F.col("text")).alias("found"))
    rows = rows.where(F.size("found") == 1).select("label", F.inline("found"))
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=seed, featuresCol="features", labelCol="label")
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(rows)


def find_secrets(docs: DataFrame, model: PipelineModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, start, end, preview, sha256, probability, is_secret) for every candidate in `docs`.

    Places are in characters from 0, end exclusive. Null and empty texts have no
    candidates; repeated rows each give their own. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), candidates(F.col(text_column)).alias("found"))
    scored = model.transform(rows.select("id", F.inline("found")))
    return scored.select(
        F.col("id").alias(id_column),
        "start",
        "end",
        "preview",
        "sha256",
        vector_to_array("probability")[1].alias("probability"),
        (F.col("prediction") == 1).alias("is_secret"),
    )
