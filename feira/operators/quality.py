"""Data-quality summaries of a curation run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from feira.functions.numeric import COUNT


def dq_report(classified: DataFrame) -> DataFrame:
    """Sales per rejection reason, accepted sales as 'ok', with their share of all survivors.

    The share is exact: counts are divided as decimals and rounded half-up to
    2 places on a 0-100 scale. The grand total is a window over at most six
    aggregated rows, never over sales.
    """
    status = F.coalesce(F.col("motivo_rejeicao"), F.lit("ok")).alias("status")
    counts = classified.groupBy(status).agg(F.count(F.lit(1)).alias("qtd"))
    total = F.sum("qtd").over(Window.partitionBy())
    share = F.try_divide((F.col("qtd") * 100).cast(COUNT), total.cast(COUNT)).cast(DecimalType(18, 2))
    return counts.select("status", "qtd", share.cast("double").alias("percentual")).orderBy(
        F.col("qtd").desc(), F.col("status")
    )


def class_counts(classified: DataFrame) -> DataFrame:
    """One row: total survivors and how many are clean, flagged and rejected."""
    return classified.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("classe") == "clean").alias("clean"),
        F.count_if(F.col("classe") == "flagged").alias("flagged"),
        F.count_if(F.col("classe") == "rejected").alias("rejected"),
    )
