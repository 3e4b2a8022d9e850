"""Demand forecasts, products bought together, and sums over mistyped quantities. Small inputs are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from feira.functions.numeric import volume_sum
from feira.operators import purchases
from feira.operators.forecast import product_demand
from feira.sources.tables import read_curated_sales

SALES = "produto string, data_venda date, quantidade double"


def error(rows, forecast):
    return sum(abs(forecast(r) - r.quantidade_real) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_is_about_as_good_as_the_plain_mean_or_better(spark, data_root, scale):
    sales = read_curated_sales(spark, f"{data_root}/{scale}")
    rows = product_demand(sales).collect()
    first, last = sales.agg(F.min("data_venda"), F.max("data_venda")).first()
    cutoff = last - timedelta(27)
    past = sales.where(F.col("data_venda") < F.lit(cutoff)).groupBy("produto").agg(F.sum("quantidade").alias("q"))
    plain = {r.produto: r.q * 28 / (cutoff - first).days for r in past.collect()}
    assert {r.produto for r in rows} == plain.keys()
    assert error(rows, lambda r: r.quantidade_prevista) <= 1.1 * error(rows, lambda r: plain[r.produto])


def test_forecast_follows_a_trend_and_ignores_later_rows(spark):
    start = date(2024, 1, 1)
    rows = [("up", start + timedelta(d), 1.0 + d // 60) for d in range(400)] + [(None, start, 2.0), ("new", start + timedelta(390), 9.0)]
    changed = [(p, d, 1000.0 if d >= start + timedelta(372) else q) for p, d, q in rows]
    got, other = ({r.produto: r for r in product_demand(spark.createDataFrame(x, SALES)).collect()} for x in (rows, changed))
    assert got.keys() == {"up", None}
    assert got["up"].quantidade_prevista == other["up"].quantidade_prevista
    assert abs(got["up"].quantidade_prevista - got["up"].quantidade_real) < 0.2 * got["up"].quantidade_real
    assert got[None].quantidade_real == 0
    assert product_demand(spark.createDataFrame([], SALES)).collect() == []


def test_pairs_in_large_baskets_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(purchases, "PAIRING_CHUNK", 7)
    rng = random.Random(5)
    baskets = {i: [rng.choice([None, *map(str, range(60))]) for _ in range(n)] for i, n in enumerate([50, 40, 1, 3, 8, 8, 30])}
    lines = spark.createDataFrame([(i, p) for i, b in baskets.items() for p in b], "receipt_id long, produto string")
    sets = [set(b) - {None} for b in baskets.values()]
    pairs = Counter(p for s in sets for p in combinations(sorted(s), 2))
    single = Counter(p for s in sets for p in s)
    total = sum(map(bool, sets))
    got = {(r.produto_a, r.produto_b): tuple(r)[2:] for r in purchases.products_bought_together(lines).collect()}
    assert got == {
        (a, b): (single[a], single[b], n, n / single[a], n / single[b], n * total / (single[a] * single[b]))
        for (a, b), n in pairs.items()
    }


def test_one_mistyped_quantity_stops_no_report(spark):
    rows = spark.createDataFrame([("a", 1.5), ("a", None), ("b", 1e30), ("b", 1.0), ("c", 1e15)], "k string, q double")
    sums = {r.k: r.s for r in rows.groupBy("k").agg(volume_sum("q").alias("s")).collect()}
    assert (float(sums["a"]), sums["b"]) == (1.5, None)
