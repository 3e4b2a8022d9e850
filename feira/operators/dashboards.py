"""Dashboard datasets: the table behind each chart, KPI and business question.

Each function takes a curated-shaped frame and returns one small aggregate.
Everything is computed from sale rows with the exact measures of
`feira.functions.numeric`; nothing averages or re-sums an aggregate. Whole-table
windows run only over aggregated rows with a bounded count (months, promotion
values); rankings over products and suppliers use `feira.operators.ranking`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from feira.functions.numeric import COUNT, count_ratio, mean_margin, money_sum, per_sale, ratio, volume_sum
from feira.operators.ranking import global_positions, sort_order
from feira.schemas import MONEY, RATIO


def rows() -> Column:
    return F.count(F.lit(1))


MEASURES = {
    "receita_total": lambda: money_sum("receita_total"),
    "custo_total": lambda: money_sum("custo_total"),
    "lucro_total": lambda: money_sum("lucro_total"),
    "perda_total": lambda: money_sum("perda_quebra_custo"),
    "margem_media": lambda: mean_margin(),
    "volume_total": lambda: volume_sum("quantidade"),
    "qtd_vendas": rows,
    "total_vendas": rows,
    "vendas_promocao": lambda: F.count_if(F.col("promocao") == 1),
}


def summarize(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Group by `keys` (NULL is a group of its own) and compute named measures."""
    aggs = [MEASURES[m]().alias(m) for m in measures]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def valid_period(df: DataFrame) -> DataFrame:
    """Rows whose stored period is usable on a calendar: ano set, mes 1-12."""
    return df.where(F.col("ano").isNotNull() & F.col("mes").between(1, 12))


def period_index(year: str = "ano", month: str = "mes") -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return F.col(year).cast("bigint") * 12 + F.col(month) - 1


# Executive dashboard -------------------------------------------------------------


def monthly_revenue(curated: DataFrame) -> DataFrame:
    return summarize(curated, ["ano", "mes"], ["receita_total"])


def monthly_profit(curated: DataFrame) -> DataFrame:
    return summarize(curated, ["ano", "mes"], ["lucro_total"])


def monthly_cost(curated: DataFrame) -> DataFrame:
    return summarize(curated, ["ano", "mes"], ["custo_total"])


def revenue_by_category(curated: DataFrame) -> DataFrame:
    return summarize(curated, ["categoria"], ["receita_total"])


def profit_by_channel(curated: DataFrame) -> DataFrame:
    return summarize(curated, ["canal"], ["lucro_total"])


def volume_by_category(curated: DataFrame) -> DataFrame:
    """Sales volume per category, as quantity (units mixed as stored) and as sale count."""
    return summarize(curated, ["categoria"], ["volume_total", "qtd_vendas"])


# Product dashboard ---------------------------------------------------------------


def top_products(curated: DataFrame, measure: str, descending: bool, k: int = 10) -> DataFrame:
    """The first `k` products by a measure, ties by name (NULL last), numbered from 1.

    Spark plans the ordered limit as a per-partition top-k followed by a merge
    of at most k rows per partition.
    """
    per_product = summarize(curated, ["produto"], [measure])
    top = per_product.orderBy(sort_order(measure, descending), F.col("produto").asc_nulls_last()).limit(k)
    numbered = top.withColumn(
        "posicao",
        F.row_number().over(Window.orderBy(sort_order(measure, descending), F.col("produto").asc_nulls_last())),
    )
    return numbered.select(F.col("posicao").cast("int"), "produto", measure)


def quantity_by_product(curated: DataFrame) -> DataFrame:
    return summarize(curated, ["produto"], ["volume_total", "qtd_vendas"]).orderBy(
        F.col("volume_total").desc_nulls_last(), F.col("produto").asc_nulls_last()
    )


# Channel and customer dashboard ------------------------------------------------


def channel_profit_over_time(curated: DataFrame) -> DataFrame:
    return summarize(curated, ["ano", "mes", "canal"], ["lucro_total"])


def neighborhood_profit(curated: DataFrame) -> DataFrame:
    return summarize(curated, ["bairro_entrega"], ["lucro_total"])


def neighborhood_revenue(curated: DataFrame) -> DataFrame:
    return summarize(curated, ["bairro_entrega"], ["receita_total"])


def customer_profit(curated: DataFrame, customer_keys: tuple[str, ...] = ("tipo_cliente", "bairro_entrega")) -> DataFrame:
    """Profit per customer profile; sales carry no customer id, so a profile is a key tuple."""
    return summarize(curated, list(customer_keys), ["lucro_total", "qtd_vendas"])


def channel_revenue(curated: DataFrame) -> DataFrame:
    return summarize(curated, ["canal"], ["receita_total"])


def channel_average_ticket(curated: DataFrame) -> DataFrame:
    agg = summarize(curated, ["canal"], ["total_vendas", "receita_total"])
    return agg.withColumn("ticket_medio", per_sale("receita_total", "total_vendas"))


def channel_margin(curated: DataFrame) -> DataFrame:
    """Mean of sale margins beside total profit over total revenue, per channel."""
    agg = summarize(curated, ["canal"], ["margem_media", "lucro_total", "receita_total"])
    return agg.select("canal", "margem_media", ratio("lucro_total", "receita_total").alias("margem_ponderada"))


def customer_type_profit(curated: DataFrame) -> DataFrame:
    return summarize(curated, ["tipo_cliente"], ["lucro_total"])


# Loss dashboard ------------------------------------------------------------------


def loss_by_supplier(curated: DataFrame) -> DataFrame:
    return summarize(curated, ["fornecedor"], ["perda_total"])


def loss_ratio_by_supplier(curated: DataFrame) -> DataFrame:
    agg = summarize(curated, ["fornecedor"], ["perda_total", "receita_total"])
    return agg.withColumn("pct_perda_sobre_receita", ratio("perda_total", "receita_total"))


def loss_vs_revenue_by_category(curated: DataFrame) -> DataFrame:
    agg = summarize(curated, ["categoria"], ["perda_total", "receita_total"])
    return agg.withColumn("pct_perda_sobre_receita", ratio("perda_total", "receita_total"))


def loss_by_product(curated: DataFrame) -> DataFrame:
    return summarize(curated, ["produto"], ["perda_total"])


def loss_by_category_supplier(curated: DataFrame) -> DataFrame:
    """Long form (one row per pair that occurs), as suppliers are unbounded."""
    return summarize(curated, ["categoria", "fornecedor"], ["perda_total"])


def loss_by_month(curated: DataFrame) -> DataFrame:
    return summarize(curated, ["ano", "mes"], ["perda_total"])


# KPIs and questions ------------------------------------------------------------


def kpi_overview(curated: DataFrame) -> DataFrame:
    """The headline KPI row."""
    agg = summarize(
        curated,
        [],
        ["receita_total", "lucro_total", "custo_total", "perda_total", "margem_media", "total_vendas", "vendas_promocao"],
    )
    return agg.select(
        "receita_total",
        "lucro_total",
        "custo_total",
        "perda_total",
        "margem_media",
        "total_vendas",
        per_sale("receita_total", "total_vendas").alias("ticket_medio"),
        count_ratio("vendas_promocao", "total_vendas").alias("pct_vendas_promocao"),
        ratio("perda_total", "receita_total").alias("pct_perda_sobre_receita"),
    )


def _previous_month(value: str) -> Column:
    """The value of the immediately preceding calendar month in a month-ordered window."""
    prev = F.lag(F.struct(F.col("_p").alias("p"), F.col(value).alias("v"))).over(Window.orderBy("_p"))
    return F.when(prev["p"] == F.col("_p") - 1, prev["v"])


def monthly_growth(curated: DataFrame) -> DataFrame:
    """Revenue growth against the previous calendar month; a gap month gives NULL.

    The ordered window runs over one row per month, never over sales.
    """
    months = summarize(valid_period(curated), ["ano", "mes"], ["receita_total"]).withColumn("_p", period_index())
    with_prev = months.withColumn("receita_anterior", _previous_month("receita_total"))
    growth = ratio(F.col("receita_total") - F.col("receita_anterior"), "receita_anterior")
    return with_prev.select("ano", "mes", "receita_total", "receita_anterior", growth.alias("crescimento"))


def seasonality(curated: DataFrame, column: str, mean_name: str) -> DataFrame:
    """Mean monthly total of `column` per calendar month and its index against all months.

    The index divides the two unrounded means exactly:
    (sum_m / n_m) / (sum_all / n_all) = (sum_m * n_all) / (n_m * sum_all).
    """
    monthly = (
        valid_period(curated)
        .groupBy("ano", "mes")
        .agg(money_sum(column).alias("_total"))
    )
    by_month = monthly.groupBy("mes").agg(
        F.count(F.lit(1)).alias("n_periodos"), F.sum("_total").cast(MONEY).alias("_sum")
    )
    everything = Window.partitionBy()
    n_all = F.sum("n_periodos").over(everything).cast(DecimalType(10, 0))
    sum_all = F.sum("_sum").over(everything).cast(MONEY)
    mean = F.try_divide(F.col("_sum"), F.col("n_periodos").cast(DecimalType(10, 0))).try_cast(MONEY)
    index = F.try_divide(
        F.col("_sum") * n_all, F.col("n_periodos").cast(DecimalType(10, 0)) * sum_all
    ).try_cast(RATIO)
    return by_month.select("mes", "n_periodos", mean.alias(mean_name), index.alias("indice"))


def sales_seasonality(curated: DataFrame) -> DataFrame:
    return seasonality(curated, "receita_total", "receita_media")


def loss_seasonality(curated: DataFrame) -> DataFrame:
    return seasonality(curated, "perda_quebra_custo", "perda_media")


def volume_profit_quadrant(curated: DataFrame) -> DataFrame:
    """Place products by percent rank of volume and of profit (stars, high volume low profit...)."""
    per_product = summarize(curated, ["produto"], ["volume_total", "lucro_total"])
    n = per_product.select(F.count(F.lit(1))).scalar()

    def with_percent_rank(df: DataFrame, measure: str, name: str) -> DataFrame:
        ranked = global_positions(df, [(measure, False)], [F.col("produto").asc_nulls_last()])
        pr = F.when(n <= 1, F.lit(0.0)).otherwise((F.col("_rank") - 1) / (n - 1))
        return ranked.withColumn(name, pr.cast("double")).drop("_row", "_rank")

    joined = with_percent_rank(with_percent_rank(per_product, "volume_total", "pr_volume"), "lucro_total", "pr_lucro")
    high_volume, high_profit = F.col("pr_volume") >= 0.5, F.col("pr_lucro") >= 0.5
    quadrant = (
        F.when(high_volume & high_profit, F.lit("estrela"))
        .when(high_volume, F.lit("volume_alto_lucro_baixo"))
        .when(high_profit, F.lit("lucro_alto_volume_baixo"))
        .otherwise(F.lit("baixo_baixo"))
    )
    return joined.select("produto", "volume_total", "lucro_total", "pr_volume", "pr_lucro", quadrant.alias("quadrante"))


def promo_impact(curated: DataFrame) -> DataFrame:
    """Promoted against non-promoted sales (every stored flag value is a group)."""
    agg = summarize(curated, ["promocao"], ["total_vendas", "receita_total", "margem_media"])
    all_rows = curated.select(rows()).scalar()
    return agg.select(
        "promocao",
        "total_vendas",
        "receita_total",
        F.try_divide(F.col("total_vendas").cast(COUNT), all_rows.cast(COUNT)).try_cast(RATIO).alias("pct_vendas"),
        "margem_media",
        per_sale("receita_total", "total_vendas").alias("ticket_medio"),
    )


def monthly_cost_profit_balance(curated: DataFrame) -> DataFrame:
    """Cost, loss and profit as shares of each month's revenue."""
    agg = summarize(valid_period(curated), ["ano", "mes"], ["receita_total", "custo_total", "perda_total", "lucro_total"])
    return agg.select(
        "ano",
        "mes",
        "receita_total",
        ratio("custo_total", "receita_total").alias("pct_custo"),
        ratio("perda_total", "receita_total").alias("pct_perda"),
        ratio("lucro_total", "receita_total").alias("pct_lucro"),
    )
