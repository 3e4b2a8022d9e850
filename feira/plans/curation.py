"""The curation job: raw sale rows to clean, flagged and rejected tables.

Stages: standardise, keep the latest version of each sale, recompute the money
columns, apply the quality rules, route and write. Each public function whose
first two arguments are (spark, data_dir) is a job over the tables in that
folder; the DataFrame-level building blocks live in `feira.operators`.

The full job (`curate`) stages the classified sales once as Parquet in the
shared work folder. The dedup shuffle then runs once, the three routes and the
report read the staged table, and the lineage is cut, so a lost executor costs
a re-read of committed files rather than a rerun of the shuffle.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.operators.dedup import DEDUP_COLUMNS, keep_latest
from feira.operators.metrics import METRIC_COLUMNS, recompute_metrics
from feira.operators.quality import class_counts, dq_report as dq_report_of
from feira.operators.rules import RunStamp, classify, route_clean, route_flagged, route_rejected
from feira.operators.standardize import (
    clean_text_columns as clean_text_of,
    dedup_keys,
    parse_sale_values as parse_values_of,
    standardize_rest,
    standardize_sales as standardize_of,
)
from feira.schemas import ALERT_FLAGS, CURATED_SALES, DQ_REPORT, FLAGGED_SALES, RAW_LINEAGE_COLUMNS, REJECTED_SALES
from feira.sources.sinks import write_partitioned, write_table
from feira.sources.tables import read_partitioned, read_raw_sales
from feira.sources.workspace import job_output, new_scratch, remove_own_folder

# Run time used when the caller injects none. It is pinned, not "now", so that a
# rerun over the same input writes the same content.
DEFAULT_RUN_AT = datetime(2025, 1, 1, tzinfo=timezone.utc)

CLASSIFY_COLUMNS = ["sale_id", "classe", "motivo_rejeicao", *ALERT_FLAGS]

# Columns the routes and the report read from the staged classification.
STAGED_COLUMNS = list(
    dict.fromkeys(
        [c for c in CURATED_SALES.fieldNames() if c not in ("processed_at", "run_id")]
        + ALERT_FLAGS
        + [c for c in REJECTED_SALES.fieldNames() if c not in ("processed_at", "run_id")]
        + ["classe"]
    )
)


def classified_sales(raw: DataFrame, with_landing: bool = True, order: list[Column] | None = None) -> DataFrame:
    """Latest version of each sale, standardised, recomputed and classified."""
    survivors = keep_latest(dedup_keys(raw), with_landing, order)
    return classify(recompute_metrics(standardize_rest(survivors)))


def sales_of_class(raw: DataFrame, classe: str, columns: list[str]) -> DataFrame:
    """The rows of `classified_sales` in one class, with those of `columns` that classification gives.

    Every version is classified before the dedup. Versions of other classes still compete for
    the latest one, but do not carry their columns through its shuffle.
    """
    versions = classify(recompute_metrics(standardize_of(raw)))
    keys = {"sale_id": "_sale_id", "data_venda": "_data_venda"}
    carried = F.struct(*[c for c in columns if c in versions.columns and c not in (*keys, "classe")])
    keyed = versions.select(
        *[F.col(c).alias(key) for c, key in keys.items()],
        F.col("receita_total_in").alias("_receita_total_in"),
        *RAW_LINEAGE_COLUMNS,
        F.when(F.col("classe") == classe, carried).alias("_carried"),
    )
    latest = keep_latest(keyed).where(F.col("_carried").isNotNull())
    return latest.select(*[F.col(key).alias(c) for c, key in keys.items()], "_carried.*", F.lit(classe).alias("classe"))


# Jobs over a data folder -------------------------------------------------------


def standardize_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised, typed working row for every raw sale row."""
    return standardize_of(read_raw_sales(spark, data_dir))


def clean_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text columns of every raw sale row."""
    return clean_text_of(read_raw_sales(spark, data_dir))


def parse_sale_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed date, period, promotion flag and numbers of every raw sale row."""
    return parse_values_of(read_raw_sales(spark, data_dir))


def dedup_latest_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """One standardised row per sale id: its latest version."""
    survivors = keep_latest(dedup_keys(read_raw_sales(spark, data_dir)))
    return standardize_rest(survivors).select(*DEDUP_COLUMNS)


def recompute_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed loss, revenue, cost, profit and margin of each surviving sale."""
    survivors = keep_latest(dedup_keys(read_raw_sales(spark, data_dir)))
    return recompute_metrics(standardize_rest(survivors)).select("sale_id", *METRIC_COLUMNS)


def classify_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class, rejection reason and alert flags of each surviving sale."""
    return classified_sales(read_raw_sales(spark, data_dir)).select(*CLASSIFY_COLUMNS)


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surviving sales per rejection reason ('ok' for accepted) with their share."""
    return dq_report_of(classified_sales(read_raw_sales(spark, data_dir)))


def gold_dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected sales per rejection reason, largest first."""
    rejected = classified_sales(read_raw_sales(spark, data_dir)).where(F.col("classe") == "rejected")
    return (
        rejected.groupBy("motivo_rejeicao")
        .agg(F.count(F.lit(1)).alias("qtd"))
        .orderBy(F.col("qtd").desc(), F.col("motivo_rejeicao"))
    )


def _route_job(spark, data_dir, route, classe, schema, partitioned, name, run_at, output_dir):
    stamp = RunStamp(run_at)
    path = output_dir or f"{job_output(spark, name)}/table"
    rows = route(sales_of_class(read_raw_sales(spark, data_dir), classe, schema.fieldNames()), stamp)
    if partitioned:
        write_partitioned(rows, path)
        return read_partitioned(spark, path, schema)
    write_table(rows, path)
    return spark.read.schema(schema).parquet(path)


def route_clean_sales(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_AT, output_dir: str | None = None
) -> DataFrame:
    """Write the clean table (partitioned by period, replacing the old one) and read it back."""
    return _route_job(
        spark, data_dir, route_clean, "clean", CURATED_SALES, True, "route_clean_sales", run_at, output_dir
    )


def route_flagged_sales(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_AT, output_dir: str | None = None
) -> DataFrame:
    """Write the flagged table (partitioned by period, replacing the old one) and read it back."""
    return _route_job(
        spark, data_dir, route_flagged, "flagged", FLAGGED_SALES, True, "route_flagged_sales", run_at, output_dir
    )


def route_rejected_sales(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_AT, output_dir: str | None = None
) -> DataFrame:
    """Write the unpartitioned quarantine table (replacing the old one) and read it back."""
    return _route_job(
        spark, data_dir, route_rejected, "rejected", REJECTED_SALES, False, "route_rejected_sales", run_at, output_dir
    )


# The whole job ------------------------------------------------------------------


def output_tables(output_dir: str) -> dict[str, str]:
    """Paths of the four tables a curation run writes under `output_dir`."""
    root = output_dir.rstrip("/")
    return {name: f"{root}/{name}" for name in ("clean", "flagged", "rejected", "dq_report")}


def curate(
    raw: DataFrame,
    output_dir: str,
    run_at: datetime = DEFAULT_RUN_AT,
    with_landing: bool = True,
    keep_source_file: bool = False,
) -> dict:
    """Curate raw sale rows and write the clean, flagged, rejected and report tables.

    All four tables carry one shared run time and run id; `keep_source_file`
    adds the landing file of each kept row as a last column. Returns the run id
    and the class counts of the surviving sales.
    """
    extra = ("source_file",) if keep_source_file else ()
    spark = raw.sparkSession
    stamp = RunStamp(run_at)
    staging = new_scratch(spark, "classified")
    try:
        classified_sales(raw, with_landing).select(*STAGED_COLUMNS, *extra).write.parquet(staging)
        staged = spark.read.parquet(staging)
        write_outputs(staged, output_dir, stamp, extra)
        counts = class_counts(staged).first().asDict()
    finally:
        remove_own_folder(spark, staging)
    return {"run_id": stamp.run_id, **counts}


def write_outputs(classified: DataFrame, output_dir: str, stamp: RunStamp, extra: tuple[str, ...] = ()) -> None:
    """Write the clean, flagged, rejected and report tables of sales that were classified and staged."""
    paths = output_tables(output_dir)
    write_partitioned(route_clean(classified, stamp, extra), paths["clean"])
    write_partitioned(route_flagged(classified, stamp, extra), paths["flagged"])
    write_table(route_rejected(classified, stamp, extra), paths["rejected"])
    write_table(dq_report_of(classified), paths["dq_report"])


def read_outputs(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """The four tables of a curation run, in their declared column order."""
    paths = output_tables(output_dir)
    return {
        "clean": read_partitioned(spark, paths["clean"], CURATED_SALES),
        "flagged": read_partitioned(spark, paths["flagged"], FLAGGED_SALES),
        "rejected": spark.read.schema(REJECTED_SALES).parquet(paths["rejected"]),
        "dq_report": spark.read.schema(DQ_REPORT).parquet(paths["dq_report"]),
    }


SUMMARY_SCHEMA = "run_id string, total bigint, clean bigint, flagged bigint, rejected bigint"


def curate_sales_batch(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_AT, output_dir: str | None = None
) -> DataFrame:
    """Run the whole curation over the raw sales of `data_dir`; one summary row."""
    out = output_dir or job_output(spark, "curate_sales_batch")
    s = curate(read_raw_sales(spark, data_dir), out, run_at)
    return spark.createDataFrame(
        [(s["run_id"], s["total"], s["clean"], s["flagged"], s["rejected"])], SUMMARY_SCHEMA
    )
