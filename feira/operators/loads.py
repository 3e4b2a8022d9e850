"""Load-log bookkeeping: which landed files still need loading, and logging attempts.

The load log holds one row per attempt per file. It is append-only: a new
attempt adds a 'running' row before any work and a 'succeeded' or 'failed' row
with the finish time after, so the log itself never needs an in-place update.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def file_history(load_log: DataFrame) -> DataFrame:
    """Per file: rows logged, the latest status, and whether any attempt succeeded.

    The latest status is that of the highest attempt number, then of the latest
    start; of the two rows of one attempt, the finished one counts.
    """
    latest = F.struct("attempt", "started_at", F.col("finished_at").isNotNull())
    return load_log.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", latest).alias("last_status"),
        F.bool_or(F.col("status") == "succeeded").alias("_loaded"),
    )


def pending_files(raw: DataFrame, load_log: DataFrame) -> DataFrame:
    """Landed files with no successful load, with their line count and attempt history."""
    landed = raw.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("lines")
    )
    history = file_history(load_log)
    joined = landed.join(history, "source_file", "left")
    return joined.where(~F.coalesce(F.col("_loaded"), F.lit(False))).select(
        "source_file",
        "landed_at",
        "lines",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        "last_status",
    )


def attempt_log(
    files: DataFrame,
    run_id: str,
    event: str,
    status: str,
    started_at: datetime,
    finished_at: datetime | None = None,
    error: str | None = None,
) -> DataFrame:
    """Load-log rows for one event of an attempt on each file of `files` (source_file, attempt).

    Built on the executors from the file list, so no file list passes through
    the driver. Each row's run id is the run id, a digest of the file name and
    the event, which keeps run ids unique across files and events.
    """
    return files.select(
        F.concat_ws("_", F.lit(run_id), F.sha2(F.col("source_file"), 256), F.lit(event)).alias(
            "run_id"
        ),
        "source_file",
        _ts(started_at).alias("started_at"),
        _ts(finished_at).alias("finished_at"),
        F.lit(status).alias("status"),
        F.lit(error).cast("string").alias("error_message"),
        F.col("attempt").cast("int").alias("attempt"),
    )


def _ts(t: datetime | None):
    return F.lit(None).cast("timestamp") if t is None else F.timestamp_micros(F.lit(_micros(t)))


def _micros(t: datetime) -> int:
    delta = t.astimezone(timezone.utc) - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def utc_now() -> datetime:
    return datetime.now(timezone.utc)
