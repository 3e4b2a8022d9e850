"""Analyses on the curated history beyond the fixed dashboards.

Store scorecards and trends, supplier loss ranking, ABC curve, channel mix,
per-category promotion impact, and approximate sketches for monitoring at
scale. All group sale rows first (map-side partial aggregation absorbs hot
stores), then work on the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.numeric import count_ratio, per_sale, ratio
from feira.operators.dashboards import MEASURES, period_index, summarize, valid_period
from feira.operators.ranking import global_positions
from feira.schemas import MONEY

# Log2 of the register count of the distinct-count sketch (DataSketches HLL): about
# 0.8% relative standard error on large groups, exact coupon lists on small ones.
DISTINCT_LG_K = 14
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_products(curated: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct products per (loja, ano, mes), with the exact sale count.

    The sketch is a fixed-size, mergeable aggregation buffer, so partial
    aggregation before the shuffle keeps a hot store as cheap as any other,
    and small groups are counted exactly.
    """
    return curated.groupBy("loja", "ano", "mes").agg(
        F.count(F.lit(1)).alias("vendas"),
        F.hll_sketch_estimate(F.hll_sketch_agg("produto", lg_k)).cast("bigint").alias("produtos_aprox"),
    )


def approx_sale_value_quantiles(curated: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, p90 and p99 of sale revenue per category."""
    q = F.percentile_approx("receita_total", [0.5, 0.9, 0.99], accuracy)
    agg = curated.groupBy("categoria").agg(F.count(F.lit(1)).alias("n_vendas"), q.alias("_q"))
    return agg.select(
        "categoria",
        "n_vendas",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def revenue_trend_by_store(curated: DataFrame, min_months: int = 3) -> DataFrame:
    """Least-squares line through each store's monthly revenue, and next month's projection.

    Missing months are not zeros: only months with sales are points.
    """
    monthly = (
        valid_period(curated)
        .groupBy("loja", period_index().alias("t"))
        .agg(MEASURES["receita_total"]().alias("y"))
        .withColumn("y", F.col("y").cast("double"))
        .withColumn("t", F.col("t").cast("double"))
    )
    fit = monthly.groupBy("loja").agg(
        F.count(F.lit(1)).alias("n_meses"),
        F.regr_slope("y", "t").alias("inclinacao"),
        F.regr_intercept("y", "t").alias("_a"),
        F.max("t").alias("_last"),
    )
    return fit.where(F.col("n_meses") >= min_months).select(
        "loja",
        "n_meses",
        "inclinacao",
        (F.col("_a") + F.col("inclinacao") * (F.col("_last") + 1)).alias("receita_prevista"),
    )


def store_monthly_scorecard(curated: DataFrame) -> DataFrame:
    """Per store and month: money, margin, sales, growth on the store's previous month, rank."""
    monthly = summarize(
        valid_period(curated), ["loja", "ano", "mes"], ["receita_total", "lucro_total", "margem_media", "qtd_vendas"]
    ).withColumn("_p", period_index())
    store_months = Window.partitionBy("loja").orderBy("_p")
    prev = F.lag(F.struct(F.col("_p").alias("p"), F.col("receita_total").alias("v"))).over(store_months)
    previous = F.when(prev["p"] == F.col("_p") - 1, prev["v"])
    month_rank = F.rank().over(Window.partitionBy("ano", "mes").orderBy(F.col("receita_total").desc()))
    return monthly.select(
        "loja",
        "ano",
        "mes",
        "receita_total",
        "lucro_total",
        "margem_media",
        "qtd_vendas",
        ratio(F.col("receita_total") - previous, previous).alias("crescimento"),
        month_rank.cast("int").alias("posicao_receita"),
    )


def supplier_loss_ranking(curated: DataFrame) -> DataFrame:
    """Suppliers by loss: ratio to revenue, share of all loss, and rank (ties share)."""
    per_supplier = summarize(curated, ["fornecedor"], ["perda_total", "receita_total"])
    all_loss = curated.select(MEASURES["perda_total"]()).scalar()
    ranked = global_positions(per_supplier, [("perda_total", True)], [F.col("fornecedor").asc_nulls_last()])
    return ranked.select(
        "fornecedor",
        "perda_total",
        "receita_total",
        ratio("perda_total", "receita_total").alias("pct_perda_sobre_receita"),
        ratio("perda_total", all_loss).alias("participacao_perda"),
        F.col("_rank").cast("int").alias("posicao"),
    )


def promo_impact_by_category(curated: DataFrame) -> DataFrame:
    """Promotion groups within each category, with their share of the category's sales."""
    agg = summarize(curated, ["categoria", "promocao"], ["total_vendas", "receita_total", "margem_media"])
    category_rows = F.sum("total_vendas").over(Window.partitionBy("categoria"))
    return agg.select(
        "categoria",
        "promocao",
        "total_vendas",
        "receita_total",
        "margem_media",
        per_sale("receita_total", "total_vendas").alias("ticket_medio"),
        count_ratio(F.col("total_vendas"), category_rows).alias("pct_vendas_categoria"),
    )


def channel_revenue_share_by_month(curated: DataFrame) -> DataFrame:
    """Each channel's share of its month's revenue."""
    agg = summarize(valid_period(curated), ["ano", "mes", "canal"], ["receita_total"])
    month_total = F.sum("receita_total").over(Window.partitionBy("ano", "mes")).cast(MONEY)
    return agg.select(
        "ano", "mes", "canal", "receita_total", ratio("receita_total", month_total).alias("participacao")
    )


def product_abc_curve(curated: DataFrame, a_limit: float = 0.80, b_limit: float = 0.95) -> DataFrame:
    """ABC classes of products by cumulative share of revenue.

    A product is 'A' while the products ahead of it hold less than `a_limit` of
    revenue, 'B' below `b_limit`, else 'C'.
    """
    per_product = summarize(curated, ["produto"], ["receita_total"])
    total = curated.select(MEASURES["receita_total"]()).scalar()
    ranked = global_positions(
        per_product,
        [("receita_total", True)],
        [F.col("produto").asc_nulls_last()],
        running=F.col("receita_total"),
    )
    running = F.col("_running").cast(MONEY)
    before = (F.col("_running") - F.col("receita_total")).cast(MONEY)
    share_before = F.try_divide(before, total.cast(MONEY))
    abc = (
        F.when(share_before < F.lit(str(a_limit)).cast("decimal(10,4)"), F.lit("A"))
        .when(share_before < F.lit(str(b_limit)).cast("decimal(10,4)"), F.lit("B"))
        .otherwise(F.lit("C"))
    )
    return ranked.select(
        "produto",
        F.col("_row").cast("int").alias("posicao"),
        "receita_total",
        ratio(running, total).alias("participacao_acumulada"),
        abc.alias("classe_abc"),
    )


def store_top_products(curated: DataFrame, k: int = 3) -> DataFrame:
    """The `k` best-selling products by revenue in each store (ties by name, NULL last)."""
    per_pair = summarize(curated, ["loja", "produto"], ["receita_total"])
    order = Window.partitionBy("loja").orderBy(F.col("receita_total").desc_nulls_last(), F.col("produto").asc_nulls_last())
    ranked = per_pair.withColumn("posicao", F.row_number().over(order)).where(F.col("posicao") <= k)
    return ranked.select("loja", F.col("posicao").cast("int"), "produto", "receita_total")


def payment_method_summary(curated: DataFrame) -> DataFrame:
    """Sales, revenue, average ticket and revenue share per payment method."""
    agg = summarize(curated, ["forma_pagamento"], ["total_vendas", "receita_total"])
    total = curated.select(MEASURES["receita_total"]()).scalar()
    return agg.select(
        "forma_pagamento",
        "total_vendas",
        "receita_total",
        per_sale("receita_total", "total_vendas").alias("ticket_medio"),
        ratio("receita_total", total).alias("participacao_receita"),
    )


def weekday_sales_profile(curated: DataFrame) -> DataFrame:
    """Per store and weekday of the sale (1 = Monday): sales, revenue, selling days and revenue per day."""
    dated = curated.where(F.col("data_venda").isNotNull()).withColumn(
        "dia_semana", ((F.dayofweek("data_venda") + 5) % 7 + 1).cast("int")
    )
    agg = dated.groupBy("loja", "dia_semana").agg(
        MEASURES["qtd_vendas"]().alias("qtd_vendas"),
        MEASURES["receita_total"]().alias("receita_total"),
        F.count_distinct("data_venda").alias("dias"),
    )
    return agg.select(
        "loja",
        "dia_semana",
        "qtd_vendas",
        "receita_total",
        "dias",
        per_sale("receita_total", "dias").alias("receita_media_dia"),
    )


def supplier_cost_trend(curated: DataFrame) -> DataFrame:
    """Quantity-weighted unit cost per supplier, product and month, with its change on the previous month.

    The change is NULL when the pair has no sales in the immediately preceding
    calendar month; the ordered window runs over one row per month of a pair.
    """
    monthly = (
        valid_period(curated)
        .groupBy("fornecedor", "produto", "ano", "mes")
        .agg(
            MEASURES["custo_total"]().alias("custo_total"),
            MEASURES["volume_total"]().alias("volume_total"),
        )
        .withColumn("_p", period_index())
    )
    unit_cost = F.try_divide(F.col("custo_total"), F.col("volume_total")).try_cast("decimal(18,4)")
    with_cost = monthly.withColumn("custo_medio", unit_cost)
    pair_months = Window.partitionBy("fornecedor", "produto").orderBy("_p")
    prev = F.lag(F.struct(F.col("_p").alias("p"), F.col("custo_medio").alias("v"))).over(pair_months)
    previous = F.when(prev["p"] == F.col("_p") - 1, prev["v"])
    change = F.try_divide(F.col("custo_medio") - previous, previous).try_cast("decimal(10,4)")
    return with_cost.select(
        "fornecedor", "produto", "ano", "mes", "custo_total", "volume_total", "custo_medio", change.alias("variacao")
    )
