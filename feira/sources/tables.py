"""Readers for the datasets the jobs consume, each with its explicit schema.

A dataset is a Parquet file or folder named after the table inside a data
folder (`<data_dir>/<name>.parquet`). Reading with the declared schema avoids
schema inference on large folders and keeps column types stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feira.schemas import CURATED_COLUMNS, CURATED_SALES, TABLE_SCHEMAS
from feira.sources.published import published_state, read_state


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_sales")


def read_curated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "curated_sales")


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")


def read_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_runs")


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(source_file, line_no, line) for every line of the files in a folder and its subfolders.

    line_no grows within a file, but does not count its lines: large files are read
    in pieces by many tasks.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    return lines.select(
        F.col("_metadata.file_path").alias("source_file"),
        (F.col("_metadata.file_block_start") * (1 << 20) + F.monotonically_increasing_id() % (1 << 33)).alias("line_no"),
        F.col("value").alias("line"),
    )


def read_partitioned(spark: SparkSession, path: str, schema: StructType = CURATED_SALES) -> DataFrame:
    """Read a table written partitioned by `ano`, `mes`, in its declared column order.

    Partition columns come back at the end of a Parquet read and the NULL
    partition comes back as NULL; the final select restores the declared order.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_curated_history(spark: SparkSession, path: str) -> DataFrame:
    """The latest published state of a curated history."""
    return read_state(spark, path, published_state(spark, path), CURATED_SALES).select(*CURATED_COLUMNS)
