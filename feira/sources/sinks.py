"""Parquet sinks of the curation job.

Period tables are partitioned by `ano`, `mes`. Before writing, a `rebalance`
hint on the partition keys lets adaptive execution split a large month into
several right-sized tasks, so no single task writes a whole month and no task
writes a tiny file for every month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

PERIOD_KEYS = ("ano", "mes")


def write_partitioned(df: DataFrame, path: str, keys: Sequence[str] = PERIOD_KEYS) -> None:
    """Replace the whole table at `path` with `df`, partitioned by `keys`.

    Static overwrite removes every old partition, so a rerun on smaller input
    leaves nothing behind. A NULL key is written to its own default partition.
    """
    (
        df.hint("rebalance", *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*keys)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str) -> None:
    """Replace the unpartitioned table at `path` with `df`."""
    df.write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Add the rows of `df` to the table at `path`."""
    df.write.mode("append").parquet(path)
