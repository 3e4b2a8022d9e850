"""The operators applied to a folder of tables: each function takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feira.llm import benchmarks, bpe, disclosure, fingerprints, lines, mixing, passages, quality, urls
from feira.llm.rows import with_file_row_keys
from feira.sources.tables import table_path

#: (verdict, host, path)
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash and its group of near copies."""
    return fingerprints.near_duplicate_groups(_read(spark, data_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once passages found elsewhere are cut out."""
    return passages.remove_repeated_passages(_read(spark, data_dir, "documents")).drop("kept_text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts, distances and verdict of every document."""
    documents = _read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return quality.judged(quality.quality_facts(documents)).select("doc_id", "quality.*", "base_failed", "kept")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in an order that mixes their sources by tempered weights."""
    documents = _read(spark, data_dir, "documents")
    return mixing.mix_sources(documents, mixing.tempered_weights(documents))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the url rules on every page."""
    pages = _read(spark, data_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, URL_RULES).drop("url")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return benchmarks.benchmark_overlaps(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that the corpus has already had."""
    documents, key = with_file_row_keys(_read(spark, data_dir, "documents").select("doc_id", "text"))
    return lines.remove_repeated_lines(documents, max_copies=1, key_column=key).drop(key)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data, and of terms that disclose it, in every document."""
    return disclosure.span_report(disclosure.find_personal_data(_read(spark, data_dir, "documents")))


def token_round_trip(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token ids of every document, and the text they decode to, as counts and hashes."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.token_digests(_read(spark, data_dir, "documents"), path)
