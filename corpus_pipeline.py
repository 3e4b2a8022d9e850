"""Prepares a corpus for training: quality rules, dedup of lines and documents, decontamination, mixing.

STAGES lists the stages in order. Each takes (spark, docs, data_dir) and returns
the documents that stay, with the columns of `documents`; the last one adds the
order in which to read them. `run` applies all of them, writing each stage's
result to the shared work area before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.llm import benchmarks, fingerprints, lines, mixing, quality
from feira.llm.rows import with_file_row_keys, with_row_keys
from feira.sources.tables import table_path
from feira.sources.workspace import staged


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.judged(quality.quality_facts(docs)).where("kept").select(*docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without boilerplate lines; those with nothing else go. n_chars follows the text.

    Lines with few copies stay: cutting them would leave scraps of near copies, which
    the next stage could no longer recognise and drop whole. `docs` must come straight
    from Parquet files.
    """
    keyed, key = with_file_row_keys(docs)
    cut = lines.remove_repeated_lines(keyed, max_copies=lines.MAX_COPIES, key_column=key)
    changed = F.col("removed_lines").isNotNull()
    return (
        cut.where(~changed | (F.trim("text") != ""))
        .withColumn("n_chars", F.when(changed, F.char_length("text").cast("bigint")).otherwise(F.col("n_chars")))
        .select(*docs.columns)
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, however often it repeats."""
    keyed, key = with_row_keys(docs)
    groups = fingerprints.near_duplicate_groups(keyed, id_column=key)
    return keyed.join(groups.where(F.col(key) != F.col("component_id")), key, "left_anti").select(*docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return benchmarks.decontaminated(docs, benchmark)


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents in an order that mixes their sources by target weights."""
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents in `data_dir`."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
