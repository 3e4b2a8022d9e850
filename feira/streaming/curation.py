"""Curate landed export files continuously with Structured Streaming.

A file stream over the landing folder feeds `foreachBatch`. Each micro-batch only
adds: it classifies its own rows and writes one decision per sale to a folder named
after the batch. Nothing earlier is looked up or rewritten, so a batch costs what
it brings, and a batch that runs again after a stop replaces its own folder with
the same rows.

The decision that counts for a sale is the greatest in the dedup order over all
batches. From time to time the decisions are merged into one table with one row
per sale, partitioned by class and lateness: a sale sits in exactly one of clean,
flagged and rejected, and late clean sales lie apart. Readers take the last merged
table and whatever batches came after it.

A folder counts once Spark has marked its write as successful. Merged batches are
not read again and can be deleted. Which files were read is the stream's own
checkpoint; all folders must be on shared storage.
"""

from __future__ import annotations

from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feira.functions.numeric import money_sum
from feira.operators.audits import utc_date
from feira.operators.dedup import keep_latest
from feira.operators.metrics import recompute_metrics
from feira.operators.rules import classify, critical_rules
from feira.operators.standardize import dedup_keys, standardize_rest
from feira.schemas import RAW_SALES
from feira.sources.published import matching

LATE_AFTER_DAYS = 31
MERGE_EVERY = 50
BYTES_PER_BATCH = 256 << 20

# A decision row; its first five columns are the dedup order of a version.
DECISIONS = (
    "data_venda date, landed_at timestamp, receita_total_in double, source_file string, line_no bigint, "
    "sale_id string, motivo_rejeicao string, receita_total double, lucro_total double, "
    "loja string, mes_venda date, classe string, atrasada boolean"
)
COUNTS = ["linhas", "sem_id", "data_invalida", "quantidade_invalida", "custo_invalido", "preco_invalido"]
QUALITY = "source_file string, landed_at timestamp, " + ", ".join(f"{c} bigint" for c in COUNTS)
DECISION_COLUMNS = [c.split()[0] for c in DECISIONS.split(", ")]


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one continuous curation, all on shared storage."""

    state: str
    checkpoint: str

    def folder(self, kind: str, number: int, table: str) -> str:
        """Where batch `number`, or the merge of all batches up to it, keeps a table."""
        return f"{self.state.rstrip('/')}/{kind}/{number:012d}/{table}"


def decide(rows: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """One classified decision per sale among some landed rows."""
    classified = classify(recompute_metrics(standardize_rest(keep_latest(dedup_keys(rows)))))
    late = F.date_diff(utc_date(F.col("landed_at")), F.col("data_venda")) > late_after_days
    month, late = F.trunc("data_venda", "month"), F.coalesce(late, F.lit(False))
    return classified.withColumns({"mes_venda": month, "atrasada": late}).select(*DECISION_COLUMNS)


def latest_decisions(decisions: DataFrame) -> DataFrame:
    """The decision that counts for every sale; sales without an id count as one."""
    # Nulls are smallest in a struct, as they come last in the dedup order.
    best = decisions.groupBy("sale_id").agg(F.max(F.struct(*DECISION_COLUMNS)).alias("best"))
    return best.select("best.*")


def file_quality_counts(rows: DataFrame) -> DataFrame:
    """Per landed file: lines and lines failing each critical rule, every row counted."""
    std = standardize_rest(dedup_keys(rows))
    names = {"sale_id_vazio": "sem_id"}
    return std.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("linhas"),
        *[F.count_if(cond).alias(names.get(name, name)) for name, cond in critical_rules()],
    )


def _added_up(quality: DataFrame) -> DataFrame:
    """Counts of files over every landing of them."""
    sums = [F.sum(c).cast("bigint").alias(c) for c in COUNTS]
    return quality.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"), *sums)


def _finished(spark: SparkSession, paths: StreamPaths, kind: str, table: str) -> dict[int, str]:
    """Number and folder of every finished write."""
    marks = matching(spark, f"{paths.state.rstrip('/')}/{kind}/*/{table}/_SUCCESS")
    return {int(m.split("/")[-3]): m.rsplit("/", 1)[0] for m in marks}


def _read(spark: SparkSession, paths: StreamPaths, table: str, schema: str) -> tuple[DataFrame, DataFrame | None]:
    """The last merged table, and the rows of later batches if there are any."""
    merged = _finished(spark, paths, "merged", table)
    last = max(merged, default=-1)
    later = [folder for number, folder in _finished(spark, paths, "batches", table).items() if number > last]
    base = spark.read.schema(schema).parquet(merged[last]) if merged else spark.createDataFrame([], schema)
    return base, spark.read.schema(schema).parquet(*later) if later else None


def merge_batches(spark: SparkSession, paths: StreamPaths) -> None:
    """Merge all finished batches into one table each of decisions and file counts."""
    batches = _finished(spark, paths, "batches", "decisions").keys()
    if batches != _finished(spark, paths, "batches", "quality").keys():
        return  # A batch stopped after one of its tables. It runs again, and can be merged then.
    last = max(batches, default=None)
    if last is None or last in _finished(spark, paths, "merged", "decisions"):
        return
    file_quality(spark, paths).write.mode("overwrite").parquet(paths.folder("merged", last, "quality"))
    decisions = read_decisions(spark, paths).hint("rebalance", "classe", "atrasada")
    decisions.write.mode("overwrite").partitionBy("classe", "atrasada").parquet(paths.folder("merged", last, "decisions"))


class CurationBatch:
    """Adds one micro-batch of landed rows to the curation tables."""

    def __init__(self, paths: StreamPaths, late_after_days: int = LATE_AFTER_DAYS, merge_every: int = MERGE_EVERY):
        self.paths = paths
        self.late_after_days = late_after_days
        self.merge_every = merge_every

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        tables = {"quality": file_quality_counts(rows), "decisions": decide(rows, self.late_after_days)}

        def write(name: str) -> None:
            tables[name].write.mode("overwrite").parquet(self.paths.folder("batches", batch_id, name))

        # Both at once, so that one uses the cores that the other leaves idle.
        with ThreadPool(len(tables)) as pool:
            pool.map(inheritable_thread_target(rows.sparkSession)(write), tables)
        if (batch_id + 1) % self.merge_every == 0:
            merge_batches(rows.sparkSession, self.paths)


def start_curation_stream(
    spark: SparkSession,
    landing: str,
    paths: StreamPaths,
    files_per_batch: int | None = None,
    available_now: bool = True,
    late_after_days: int = LATE_AFTER_DAYS,
    merge_every: int = MERGE_EVERY,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> StreamingQuery:
    """Start curating the export files under `landing` into the tables under `paths.state`.

    Each landed export file must arrive as one Parquet file (its lines arrive
    together), anywhere below `landing` (for example in year/month folders);
    a micro-batch takes about `bytes_per_batch` of files, so that many small files do
    not cost a batch each, or `files_per_batch` files if that is given. `merge_every`
    says after how many batches the decisions are merged. With `available_now` the
    query processes every file present, then stops; a later call with the same paths
    resumes after the last file it committed.

    Spark lists every folder, and every file of a batch, in a task of its own. With
    many small files, set `spark.sql.sources.parallelPartitionDiscovery.parallelism`
    to a few times the number of cores for as long as the stream runs.
    """
    limit = ("maxBytesPerTrigger", bytes_per_batch) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    stream = (
        spark.readStream.schema(RAW_SALES)
        .option(*limit)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
        .select(*RAW_SALES.fieldNames())
    )
    writer = (
        stream.writeStream.foreachBatch(CurationBatch(paths, late_after_days, merge_every))
        .option("checkpointLocation", paths.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# -- readers of the maintained tables ------------------------------------------------


def read_decisions(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The current decision of every sale."""
    merged, later = _read(spark, paths, "decisions", DECISIONS)
    return merged if later is None else latest_decisions(merged.unionByName(later))


def read_class(spark: SparkSession, paths: StreamPaths, classe: str) -> DataFrame:
    """The clean, flagged or rejected slice of the current decisions."""
    return read_decisions(spark, paths).where(F.col("classe") == classe)


def current_classification(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """One row per sale: kept file, class, reason, revenue and profit."""
    return read_decisions(spark, paths).select(
        "sale_id", "source_file", "classe", "motivo_rejeicao", "receita_total", "lucro_total"
    )


def store_month_revenue(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Clean, on-time revenue per standardised store and sale month."""
    counted = read_class(spark, paths, "clean").where(~F.col("atrasada"))
    return counted.groupBy("loja", "mes_venda").agg(
        money_sum("receita_total").alias("receita_total"), F.count(F.lit(1)).alias("qtd_vendas")
    )


def late_sales(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Clean sales held out of the totals because their kept row arrived late."""
    late = read_class(spark, paths, "clean").where("atrasada")
    return late.select("sale_id", "source_file", "data_venda", "landed_at")


def file_quality(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Per landed file: lines and critical-rule failures over every landing of it."""
    merged, later = _read(spark, paths, "quality", QUALITY)
    return merged if later is None else _added_up(merged.unionByName(later))
