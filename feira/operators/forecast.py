"""Forecasts the quantity sold of each product from its sales so far.

A product's daily quantity is a weighted mean of the past, in which a sale counts
half as much after each half-life. The half-life is not set by hand: it is the one
that would have forecast the last periods before the cutoff best. An endless one,
the plain mean, is among the choices.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.functions.numeric import volume_sum

HALF_LIVES = (float("inf"), 720.0, 360.0, 180.0, 90.0, 45.0)
#: Periods before the cutoff on which the half-lives are compared.
TRIALS = 6


def _expected(first: date, cutoff: date, days: int, half_life: float) -> Column:
    """Quantity expected in the `days` from a cutoff, from the rows before it."""
    age = F.date_diff(F.lit(cutoff), "data_venda") - 1
    weights = sum(0.5 ** (d / half_life) for d in range((cutoff - first).days))
    weighted = F.when(F.col("data_venda") < F.lit(cutoff), F.col("quantidade") * F.pow(F.lit(0.5), age / F.lit(half_life)))
    return F.coalesce(F.sum(weighted), F.lit(0.0)) * days / weights


def _sold(start: date, days: int) -> Column:
    inside = (F.col("data_venda") >= F.lit(start)) & (F.col("data_venda") < F.lit(start + timedelta(days)))
    quantity = F.when(inside, F.col("quantidade"))
    return F.coalesce(volume_sum(quantity).cast("double"), F.sum(quantity), F.lit(0.0))


def product_demand(sales: DataFrame, days: int = 28) -> DataFrame:
    """(produto, quantidade_prevista, quantidade_real) for the last `days` days of the history.

    Forecasts use only sales before these days, so they can be judged by what was
    sold. A null product is a product; one without earlier sales has no forecast.
    """
    first, last = sales.agg(F.min("data_venda"), F.max("data_venda")).first()
    if first is None or (last - first).days < days:
        return sales.select("produto", *[F.lit(0.0).alias(c) for c in ("quantidade_prevista", "quantidade_real")]).limit(0)
    cutoff = last - timedelta(days - 1)
    starts = [cutoff - timedelta(days * (i + 1)) for i in range(TRIALS)]
    starts = [s for s in starts if (s - first).days >= days]
    before = sales.where(F.col("data_venda") < F.lit(cutoff))

    best = HALF_LIVES[0]
    if starts:
        trials = before.groupBy("produto").agg(
            *[_sold(s, days).alias(f"sold_{i}") for i, s in enumerate(starts)],
            *[_expected(first, s, days, h).alias(f"expected_{i}_{k}") for i, s in enumerate(starts) for k, h in enumerate(HALF_LIVES)],
        )
        errors = [
            F.sum(sum(F.abs(F.col(f"expected_{i}_{k}") - F.col(f"sold_{i}")) for i in range(len(starts))))
            for k in range(len(HALF_LIVES))
        ]
        found = trials.agg(*errors).first()
        best = min(zip(found, HALF_LIVES, strict=True), key=lambda e: (round(e[0], 6), -e[1]))[1]
    forecast = sales.groupBy("produto").agg(
        _expected(first, cutoff, days, best).alias("quantidade_prevista"),
        _sold(cutoff, days).alias("quantidade_real"),
        F.min("data_venda").alias("first"),
    )
    known = forecast.where(F.col("first") < F.lit(cutoff))
    return known.select("produto", F.greatest(F.lit(0.0), F.round("quantidade_prevista", 3)).alias("quantidade_prevista"), "quantidade_real")
