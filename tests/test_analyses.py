"""Queries without reference SQL, checked against brute-force computations on small data."""

from __future__ import annotations

import collections
import math
import random
import re
import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from feira.operators import gold
from feira.operators.ranking import global_positions
from feira.operators.variants import VARIANT_COLUMNS, resolve_name_variants, restate_names
from feira.plans import catalog, reports
from feira.plans.curation import classified_sales
from feira.sources.tables import read_curated_sales, read_partitioned


def test_global_positions_match_pandas_ranks_with_ties(spark):
    rng = random.Random(5)
    rows = [(f"p{i:04d}", rng.choice([None, 1.0, 2.0, 2.0, 3.5, 7.0, 7.0, 7.0]) if i % 7 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "name string, v double")
    got = global_positions(df, [("v", True)], [F.col("name").asc_nulls_last()], running=F.coalesce(F.col("v"), F.lit(0.0)),
                           partitions=6).collect()
    pdf = pd.DataFrame(rows, columns=["name", "v"])
    pdf = pdf.sort_values(["v", "name"], ascending=[False, True], na_position="last").reset_index(drop=True)
    pdf["row"] = range(1, len(pdf) + 1)
    pdf["running"] = pdf["v"].fillna(0).cumsum()
    rank = {}
    for _, r in pdf.iterrows():
        key = "null" if pd.isna(r.v) else r.v
        rank.setdefault(key, r.row)
    by_name = {r.name: r for r in got}
    for _, r in pdf.iterrows():
        g = by_name[r["name"]]
        assert g._row == r.row
        assert g._rank == rank["null" if pd.isna(r.v) else r.v]
        assert math.isclose(g._running, r.running)


def test_approx_distinct_within_five_percent(spark, small):
    curated = pd.read_parquet(f"{small}/curated_sales.parquet")
    exact = curated.groupby(["loja", "ano", "mes"], dropna=False)["produto"].nunique().to_dict()
    for r in reports.approx_distinct_products_by_store_month(spark, small).collect():
        e = exact[(r.loja, r.ano, r.mes)] if (r.loja, r.ano, r.mes) in exact else None
        if e is None:
            key = next(k for k in exact if all((a == b) or (pd.isna(a) and b is None) for a, b in zip(k, (r.loja, r.ano, r.mes))))
            e = exact[key]
        assert abs(r.produtos_aprox - e) <= 0.05 * e


def test_quantiles_are_values_of_the_group_within_rank_error(spark, small):
    curated = pd.read_parquet(f"{small}/curated_sales.parquet")
    groups = collections.defaultdict(list)
    for category, revenue in zip(curated["categoria"], curated["receita_total"]):
        groups[category if isinstance(category, str) else None].append(revenue)
    groups = {k: sorted(v) for k, v in groups.items()}
    for r in reports.approx_sale_value_quantiles(spark, small).collect():
        values = groups[r.categoria]
        n = len(values)
        assert r.n_vendas == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "quantile must be a value of the group"
            target = math.ceil(q * n)
            assert min(abs(rank - target) for rank in ranks) <= 0.01 * n


def test_revenue_trend_matches_least_squares(spark, small):
    curated = pd.read_parquet(f"{small}/curated_sales.parquet")
    curated = curated[curated.ano.notna() & curated.mes.between(1, 12)]
    curated["t"] = curated.ano * 12 + curated.mes - 1
    got = {r.loja: r for r in reports.revenue_trend_by_store(spark, small).collect()}
    expected = 0
    for loja, g in curated.groupby(curated.loja.fillna("\0")):
        monthly = g.groupby("t")["receita_total"].apply(lambda s: float(sum(round(x * 100) for x in s)) / 100)
        if len(monthly) < 3:
            continue
        expected += 1
        slope, intercept = np.polyfit(monthly.index.astype(float), monthly.values, 1)
        r = got[None if loja == "\0" else loja]
        assert r.n_meses == len(monthly)
        assert math.isclose(r.inclinacao, slope, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(r.receita_prevista, intercept + slope * (monthly.index.max() + 1), rel_tol=1e-6, abs_tol=1e-4)
    assert expected == len(got)


def test_name_variants_against_pairwise_union_find(spark):
    # Made-up spellings for the test: accents, spacing, one-edit typos and a short key.
    spellings = ["Banana Prata", "BANANA  PRATA", "Banana Prãta", "Banana Parta", "Bananas Prata", "Maçã", "Maca",
                 "Mamão", "Limão Taiti", "Limao Tahiti", "Limão Taití", "Kiwi", "Kiwis", "Uva", None]
    rows = [(s,) for i, s in enumerate(spellings) for _ in range(i % 3 + 1)]
    df = spark.createDataFrame(rows, "produto string")
    got = {r.spelling: (r.canonical, r.n_rows, r.cluster_rows) for r in resolve_name_variants(df, ["produto"]).collect()}

    def key(s):
        t = unicodedata.normalize("NFD", s.upper())
        return re.sub("[^A-Z0-9]", "", "".join(c for c in t if not unicodedata.category(c).startswith("M")))

    def one_edit(a, b):
        if abs(len(a) - len(b)) > 1 or a == b:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    counts = collections.Counter(s for (s,) in rows if s is not None)
    names = sorted(counts)
    parent = {n: n for n in names}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a in names:
        for b in names:
            ka, kb = key(a), key(b)
            if ka == kb or (len(ka) >= 6 and len(kb) >= 6 and one_edit(ka, kb)):
                parent[find(a)] = find(b)
    clusters = collections.defaultdict(list)
    for n in names:
        clusters[find(n)].append(n)
    expected = {}
    for members in clusters.values():
        top = max(counts[m] for m in members)
        canonical = min(m for m in members if counts[m] == top)
        for m in members:
            expected[m] = (canonical, counts[m], sum(counts[x] for x in members))
    assert got == expected


def test_very_long_labels_are_compared_too(spark):
    rng = random.Random(11)
    label = "".join(rng.choices("ABCDEFGH", k=30_000))
    labels = [label, f"{label[:9000]}x{label[9001:]}", label[:20_000] + label[20_001:], label[::-1]]
    df = spark.createDataFrame([(x,) for x in [*labels, label]], "produto string")
    got = {r.spelling: r.canonical for r in resolve_name_variants(df, ["produto"]).collect()}
    assert got == dict.fromkeys(labels[:3], label) | {labels[3]: labels[3]}


def test_history_with_one_spelling_per_label(spark, tiny, scratch):
    sales = read_curated_sales(spark, tiny)
    rows = {r.sale_id: r for r in catalog.canonical_sales_history(spark, tiny, f"{scratch}/table").collect()}
    canonical = {(r.column_name, r.spelling): r.canonical for r in resolve_name_variants(sales).collect()}
    before = sales.collect()
    assert len(rows) == len(before)
    for sale in before:
        wanted = {c: canonical.get((c, sale[c])) for c in VARIANT_COLUMNS}
        assert {c: rows[sale.sale_id][c] for c in VARIANT_COLUMNS} == wanted
        assert rows[sale.sale_id].trocas == sum(wanted[c] != sale[c] for c in VARIANT_COLUMNS)
    again = restate_names(read_partitioned(spark, f"{scratch}/table"))
    assert again.count() == len(before) and again.where("trocas > 0").isEmpty()
    assert spark.table("canonical_gold_sales_summary").count() <= gold.sales_summary(sales).count()


def optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()
