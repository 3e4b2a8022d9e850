"""Make tables and gold views queryable by name for SQL users.

Tables are registered as external tables over their files, with the schema
and partitions Spark discovers; a partitioned table gets its partitions
recovered right after registration, or it would show no rows. Gold views are
temporary views: they stay lazy and are recomputed from the curated rows on
every query, so they never go stale.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.operators import gold
from feira.operators.variants import VARIANT_COLUMNS, restate_names
from feira.plans.curation import classified_sales
from feira.schemas import CURATED_COLUMNS
from feira.sources.sinks import write_partitioned
from feira.sources.tables import read_curated_sales, read_partitioned, read_raw_sales, table_path
from feira.sources.workspace import job_output, staged

PROJECT_TABLES = ["raw_sales", "curated_sales", "export_lines", "load_runs"]
GOLD_VIEWS = [
    "gold_sales_summary",
    "gold_product_summary",
    "gold_channel_client_summary",
    "gold_supplier_loss_summary",
    "gold_dq_summary",
]


def qualified(name: str, database: str = "default") -> str:
    """Catalog-qualified name, which a temporary view of the same name cannot shadow."""
    return f"spark_catalog.{database}.{name}"


def register_table(spark: SparkSession, name: str, path: str, database: str = "default") -> str:
    """(Re)register `name` as an external Parquet table over `path`; returns its qualified name.

    Dropping an external table removes only its catalog entry, never its files. A
    managed table of that name would lose its files, so it is an error.
    """
    full = qualified(name, database)
    if spark.catalog.tableExists(full) and spark.catalog.getTable(full).tableType == "MANAGED":
        raise ValueError(f"{full} is a managed table; register under another name or drop it yourself")
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.catalog.createTable(full, path=path, source="parquet")
    if any(c.isPartition for c in spark.catalog.listColumns(full)):
        spark.catalog.recoverPartitions(full)
    return full


def register_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw, curated, upload and load-log tables; one row per table with its size."""
    registered = {name: register_table(spark, name, table_path(data_dir, name)) for name in PROJECT_TABLES}
    rows = [
        spark.table(full).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(spark.table(full).columns)).cast("int").alias("column_count"),
        )
        for name, full in registered.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def gold_views(curated: DataFrame, raw: DataFrame) -> dict[str, DataFrame]:
    """The five gold views: four over the curated history, one over the rejected raw sales."""
    rejected = classified_sales(raw).where(F.col("classe") == "rejected")
    return {
        "gold_sales_summary": gold.sales_summary(curated),
        "gold_product_summary": gold.product_summary(curated),
        "gold_channel_client_summary": gold.channel_client_summary(curated),
        "gold_supplier_loss_summary": gold.supplier_loss_summary(curated),
        "gold_dq_summary": gold.dq_summary(rejected),
    }


def register_gold_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the five gold views; one row per view with its row count."""
    views = gold_views(read_curated_sales(spark, data_dir), read_raw_sales(spark, data_dir))
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    rows = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view_name"), "row_count")
        for name in GOLD_VIEWS
    ]
    return reduce(DataFrame.unionByName, rows)


CANONICAL_COLUMNS = [
    "sale_id",
    "data_venda",
    "ano",
    "mes",
    *VARIANT_COLUMNS,
    "receita_total",
    "run_id",
    "trocas",
]


def canonical_sales_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the sales history with one spelling per label, and serve the gold sales views from it.

    The table is partitioned by period and replaces the last one. Its views are named
    like the gold views, with `canonical_` before. Returns every sale with the number
    of its labels that changed.
    """
    path = output_dir or f"{job_output(spark, 'canonical_sales_history')}/table"
    restated = staged(restate_names(read_curated_sales(spark, data_dir)), "restated-sales")
    write_partitioned(restated.select(*CURATED_COLUMNS), path)
    history = read_partitioned(spark, path)
    for view in (gold.sales_summary, gold.product_summary, gold.channel_client_summary, gold.supplier_loss_summary):
        view(history).createOrReplaceTempView(f"canonical_gold_{view.__name__}")
    return restated.select(*CANONICAL_COLUMNS)
