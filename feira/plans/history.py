"""Maintaining the curated history: merges, month reloads, period scans, resumed loads and the daily refresh.

The history is a published period table (`feira.sources.published`): a change
rewrites only the months it touches, and all of them become visible together.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feira.operators import gold
from feira.operators.loads import attempt_log, pending_files, utc_now
from feira.operators.rules import RunStamp, route_clean
from feira.plans.curation import DEFAULT_RUN_AT, curate, sales_of_class
from feira.schemas import CURATED_COLUMNS, CURATED_SALES, LOAD_RUNS, SALES_SUMMARY
from feira.sources.published import (
    State,
    matching,
    months_of,
    move_into_place,
    publish_months,
    published_state,
    read_state,
)
from feira.sources.sinks import PERIOD_KEYS, append_table, write_table
from feira.sources.tables import read_curated_sales, read_partitioned, read_raw_sales
from feira.sources.workspace import staged

# Business columns compared when previewing a merge, in ascending name order.
BUSINESS_COLUMNS = sorted(c for c in CURATED_COLUMNS if c not in ("sale_id", "processed_at", "run_id"))

# Run time of a correction batch loaded on top of the history.
CORRECTION_RUN_AT = datetime(2026, 1, 2, 3, 0, tzinfo=timezone.utc)


def clean_batch(raw: DataFrame, run_at: datetime = DEFAULT_RUN_AT) -> DataFrame:
    """The clean rows a curation run of `raw` would write, stamped with `run_at`."""
    return route_clean(sales_of_class(raw, "clean", CURATED_COLUMNS), RunStamp(run_at))


def upsert_curated(spark: SparkSession, batch: DataFrame, history_path: str, name: str = "") -> None:
    """Merge `batch` into the history by exact sale id; the batch row wins.

    Touched months are those of the batch rows and those of the history rows they
    replace (a correction may move a sale to another month). Each is rewritten as
    its kept history rows plus its batch rows; rerunning the same batch gives the
    same rows. The batch is staged first, since it feeds several branches.
    """
    batch = staged(batch.select(*CURATED_COLUMNS), "batch")
    before = published_state(spark, history_path)
    history = read_state(spark, history_path, before, CURATED_SALES)
    replaced = history.select("sale_id", *PERIOD_KEYS).join(batch.select("sale_id"), "sale_id", "left_semi")
    # Written out, so that Spark knows how few they are and need not shuffle the history to leave them out.
    replaced = staged(replaced, "replaced")
    touched = months_of(batch) | months_of(replaced)
    old = read_state(spark, history_path, before, CURATED_SALES, touched)
    kept = old.join(replaced.select("sale_id"), "sale_id", "left_anti")
    publish_months(history_path, before, kept.unionByName(batch), touched, name)


def replace_period_partitions_of(spark: SparkSession, batch: DataFrame, history_path: str) -> None:
    """Replace every (ano, mes) partition present in `batch` with the batch's rows."""
    batch = staged(batch.select(*CURATED_COLUMNS), "batch")
    publish_months(history_path, published_state(spark, history_path), batch, months_of(batch))


def change_preview(batch: DataFrame, curated: DataFrame) -> DataFrame:
    """For each sale in both, the business columns whose batch value differs (NULL-safe)."""
    b, t = batch.alias("b"), curated.alias("t")
    joined = b.join(t, F.col("b.sale_id") == F.col("t.sale_id"))
    diffs = F.array(
        *[F.when(~F.col(f"b.{c}").eqNullSafe(F.col(f"t.{c}")), F.lit(c)) for c in BUSINESS_COLUMNS]
    )
    changed = F.filter(diffs, lambda x: x.isNotNull())
    return joined.select(
        F.col("b.sale_id").alias("sale_id"),
        changed.alias("changed_columns"),
        F.size(changed).alias("n_changed"),
    )


def curated_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which curated sales the clean rows of the raw sales would change, and how."""
    batch = clean_batch(read_raw_sales(spark, data_dir))
    return change_preview(batch, read_curated_sales(spark, data_dir))


def scan_period(curated: DataFrame, ano: int, mes: int) -> DataFrame:
    """Rows filed under one year and month by their period keys (partition pruning applies)."""
    return curated.where((F.col("ano") == F.lit(ano)) & (F.col("mes") == F.lit(mes)))


SCAN_COLUMNS = ["sale_id", "data_venda", "ano", "mes", "loja", "produto", "receita_total", "run_id"]


def scan_curated_period(spark: SparkSession, data_dir: str, ano: int = 2025, mes: int = 3) -> DataFrame:
    """The curated sales filed under `ano`/`mes` (March 2025 unless given)."""
    return scan_period(read_curated_sales(spark, data_dir), ano, mes).select(*SCAN_COLUMNS)


def published_loads(spark: SparkSession, output_dir: str) -> list[str]:
    """Folders of the finished loads, oldest first."""
    return matching(spark, f"{output_dir.rstrip('/')}/run_id=*")


def _complete_log(spark: SparkSession, log_path: str, output_dir: str) -> None:
    """Log the success of files whose load was published just before a stop."""
    loads = published_loads(spark, output_dir)
    if not loads:
        return
    succeeded = spark.read.schema(LOAD_RUNS).parquet(log_path).where("status = 'succeeded'")
    loaded = spark.read.schema(LOAD_RUNS).parquet(*[f"{load}/files" for load in loads])
    missing = staged(loaded.join(succeeded, "source_file", "left_anti").select(*LOAD_RUNS.fieldNames()), "unlogged")
    if not missing.isEmpty():
        append_table(missing, log_path)


def resume_load(
    spark: SparkSession,
    raw: DataFrame,
    log_path: str,
    output_dir: str,
    run_at: datetime | None = None,
) -> str | None:
    """Load exactly the landed files with no successful load, once, logging each attempt.

    Steps: complete the log from what was published; fix the list of pending files;
    append a 'running' attempt per file; curate only those files' rows into a
    private folder, with the log entries of their success; publish the folder under
    its run id with one rename, so readers never see a partial load; append the
    entries to the log (or 'failed' with the error). After a stop at any point the
    next run loads what was not published and only logs what was. Returns the
    published folder, or None when nothing was pending. `run_at` names the load and
    defaults to now; a load never replaces one that was published under the same name.
    """
    run_at = run_at or utc_now()
    stamp = RunStamp(run_at)
    _complete_log(spark, log_path, output_dir)
    log = spark.read.schema(LOAD_RUNS).parquet(log_path)
    pending = pending_files(raw, log).select("source_file", (F.col("attempts") + 1).alias("attempt"))
    pending = staged(pending, "pending")
    if pending.isEmpty():
        return None
    started = utc_now()
    append_table(attempt_log(pending, stamp.run_id, "start", "running", started), log_path)
    subset = raw.join(pending.select("source_file"), "source_file", "left_semi")
    private = f"{output_dir.rstrip('/')}/_incomplete_{stamp.run_id}"
    published = f"{output_dir.rstrip('/')}/run_id={stamp.run_id}"
    try:
        curate(subset, private, run_at, keep_source_file=True)
        write_table(attempt_log(pending, stamp.run_id, "end", "succeeded", started, utc_now()), f"{private}/files")
        move_into_place(spark, private, published)
    except Exception as error:
        append_table(attempt_log(pending, stamp.run_id, "end", "failed", started, utc_now(), str(error)), log_path)
        raise
    append_table(spark.read.schema(LOAD_RUNS).parquet(f"{published}/files"), log_path)
    return published


def refresh_sales_summary(spark: SparkSession, history_path: str, summary_path: str) -> DataFrame:
    """Bring the monthly sales summary of a history up to date and return it.

    The summary is a published table that remembers which state of the history it
    shows. Only months that changed since are computed again, from all their sales,
    because means and distinct counts cannot be adjusted by differences.
    """
    history, summary = published_state(spark, history_path), published_state(spark, summary_path)
    shown = published_state(spark, history_path, int(summary.includes[-1])) if summary.includes else State()
    changed = history.changed_since(shown)
    if changed:
        months = gold.sales_summary(read_state(spark, history_path, history, CURATED_SALES, changed))
        summary = publish_months(summary_path, summary, months, changed, str(history.number))
    return read_state(spark, summary_path, summary, SALES_SUMMARY)


def refresh_daily(
    spark: SparkSession,
    raw: DataFrame,
    log_path: str,
    loads_dir: str,
    history_path: str,
    summary_path: str,
    run_at: datetime | None = None,
) -> DataFrame:
    """The daily run: load newly landed files, merge their clean sales, refresh the summary.

    The history remembers which loads it includes. After a stop the next run takes
    up the work where it ended; a run without new files changes nothing.
    """
    resume_load(spark, raw, log_path, loads_dir, run_at)
    for load in published_loads(spark, loads_dir):
        name = load.rsplit("=", 1)[1]
        if name not in published_state(spark, history_path).includes:
            upsert_curated(spark, read_partitioned(spark, f"{load}/clean"), history_path, name)
    return refresh_sales_summary(spark, history_path, summary_path)


RESUME_COLUMNS = ["sale_id", "source_file", "data_venda", "ano", "mes", "receita_total", "lucro_total", "run_id"]


def read_resumed_clean(spark: SparkSession, published: str) -> DataFrame:
    """Clean rows of a published resumed load, with the source file of each kept row."""
    schema = StructType(CURATED_SALES.fields + [StructField("source_file", StringType())])
    return spark.read.schema(schema).parquet(f"{published}/clean").select(*RESUME_COLUMNS)
