"""Whole-table ranks and running totals without a single-task window.

`Window.orderBy(...)` with no partition moves every row into one task. These
helpers instead range-partition the rows on the ranking key (equal keys always
land in the same partition), number rows inside each sorted partition, and add
the row counts (and running totals) of all earlier partitions. The only data
that crosses partitions is one row per partition, broadcast with a size bound
equal to the partition count. The numbered rows are checkpointed once, so both
uses see the same partitioning. The window that gives tied rows one rank is
partitioned by the ranking key, which the range partitioning already satisfies,
so it adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_order(name: str, descending: bool) -> Column:
    """Sort order on a column with NULLs last in either direction."""
    return F.col(name).desc_nulls_last() if descending else F.col(name).asc_nulls_last()


def global_positions(
    df: DataFrame,
    rank_by: list[tuple[str, bool]],
    tie_breakers: list[Column] | None = None,
    running: Column | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add `_row`, `_rank` and optionally `_running` over the whole frame.

    `rank_by` lists (column, descending) pairs. `_row` is the 1-based position in
    the order `rank_by` then `tie_breakers`; `_rank` is 1 + the number of rows
    strictly ahead on `rank_by` (tied rows share it); `_running` is the inclusive
    running sum of `running` in row order.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = [sort_order(c, d) for c, d in rank_by]
    order = keys + (tie_breakers or [])
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*order)
    tagged = ranged.withColumns(
        {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    ).withColumn("_local", F.col("_id") - F.shiftleft(F.col("_part").cast("long"), 33) + 1)
    if running is not None:
        tagged = tagged.withColumn("_value", running)
    # Materialise the tagged rows once in the checkpoint folder: the partition
    # counts and the rows must come from the same range partitioning, which a
    # second evaluation (with freshly sampled bounds) would not guarantee.
    tagged = tagged.checkpoint()
    sums = [F.sum("_value").alias("_part_sum")] if running is not None else []
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), *sums)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"),
        *(
            [F.coalesce(F.sum("_part_sum").over(before), F.lit(0)).alias("_sum_before")]
            if running is not None
            else []
        ),
    )
    placed = tagged.join(F.broadcast(offsets), "_part").withColumn("_row", F.col("_rows_before") + F.col("_local"))
    placed = placed.withColumn("_rank", F.min("_row").over(Window.partitionBy(*[c for c, _ in rank_by])))
    if running is not None:
        within = Window.partitionBy("_part").orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
        placed = placed.withColumn("_running", F.col("_sum_before") + F.sum("_value").over(within))
    return placed.drop("_id", "_local", "_rows_before", "_part", "_value", "_sum_before")
