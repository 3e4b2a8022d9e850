"""Analyses of purchases and their lines: basket size, customer cohorts, customer scores, and gaps in a store's sales.

`purchases` has one row per till receipt, `lines` one per product on it. Lines
are summed per receipt before they meet the purchases, so the join moves one row
per receipt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.numeric import count_ratio, money_sum, per_sale
from feira.operators.ranking import global_positions
from feira.schemas import MONEY

SCORES = 5
PAIRING_CHUNK = 500


def receipt_totals(lines: DataFrame) -> DataFrame:
    """Number of lines and revenue of every receipt."""
    return lines.groupBy("receipt_id").agg(
        F.count(F.lit(1)).alias("linhas"), money_sum("receita_total").alias("receita_total")
    )


def basket_size_by_channel(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines and revenue per purchase for each channel; receipts without a purchase row count as channel NULL."""
    baskets = receipt_totals(lines).join(purchases.select("receipt_id", "canal"), "receipt_id", "left")
    totals = baskets.groupBy("canal").agg(
        F.count(F.lit(1)).alias("compras"),
        F.sum("linhas").alias("linhas"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY linhas)").cast("bigint").alias("linhas_mediana"),
        F.max("linhas").alias("maior_compra"),
        F.count_if(F.col("linhas") == 1).alias("compras_uma_linha"),
        money_sum("receita_total").alias("receita"),
    )
    return totals.select(
        "canal",
        "compras",
        "linhas",
        per_sale("linhas", "compras").alias("linhas_por_compra"),
        "linhas_mediana",
        "maior_compra",
        "compras_uma_linha",
        per_sale("receita", "compras").alias("receita_por_compra"),
    )


def _known_customers(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Purchases of known customers with their revenue, 0 for a purchase without lines."""
    known = purchases.where("customer_id IS NOT NULL").select("customer_id", "receipt_id", "data_venda")
    revenue = receipt_totals(lines).select("receipt_id", "receita_total", F.lit(True).alias("_has_lines"))
    joined = known.join(revenue, "receipt_id", "left")
    return joined.withColumn(
        "receita_total", F.when(F.col("_has_lines"), F.col("receita_total")).otherwise(F.lit(0).cast(MONEY))
    )


def customer_month_cohorts(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: returning customers, their purchases and revenue."""
    monthly = (
        _known_customers(purchases, lines)
        .groupBy("customer_id", F.trunc("data_venda", "month").alias("periodo"))
        .agg(F.count(F.lit(1)).alias("compras"), money_sum("receita_total").alias("receita_total"))
        .withColumn("coorte", F.min("periodo").over(Window.partitionBy("customer_id")))
    )
    active = monthly.groupBy("coorte", F.months_between("periodo", "coorte").cast("int").alias("meses_desde")).agg(
        F.count(F.lit(1)).alias("clientes_ativos"),
        F.sum("compras").alias("compras"),
        money_sum("receita_total").alias("receita_total"),
    )
    # Every customer of a cohort buys in its first month, the month with the most active customers.
    size = F.max("clientes_ativos").over(Window.partitionBy("coorte"))
    return active.withColumn("clientes_coorte", size).select(
        "coorte",
        "meses_desde",
        "clientes_coorte",
        "clientes_ativos",
        count_ratio("clientes_ativos", "clientes_coorte").alias("retencao"),
        "compras",
        "receita_total",
    )


def _scored(customers: DataFrame, measure: str, score: str) -> DataFrame:
    """Adds a score from 1 to SCORES by the share of customers that are strictly worse on a measure.

    Customers are counted per value first, so that any number of them may tie.
    """
    values = customers.groupBy(measure).agg(F.count(F.lit(1)).alias("_equal"))
    placed = global_positions(values, [(measure, False)], running=F.col("_equal"))
    total = customers.agg(F.count(F.lit(1)).alias("_total"))
    points = placed.crossJoin(F.broadcast(total)).select(
        F.col(measure).alias("_value"),
        (1 + F.expr(f"{SCORES} * (_running - _equal) div _total")).cast("int").alias(score),
    )
    return customers.join(points, F.col(measure).eqNullSafe(F.col("_value"))).drop("_value")


def customer_rfm_scores(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Scores every known customer by last purchase, number of purchases and revenue."""
    customers = (
        _known_customers(purchases, lines)
        .groupBy("customer_id")
        .agg(
            F.max("data_venda").alias("ultima_compra"),
            F.count(F.lit(1)).alias("compras"),
            money_sum("receita_total").alias("receita_total"),
        )
        .checkpoint()
    )
    scored = _scored(customers, "ultima_compra", "nota_recencia")
    scored = _scored(scored, "compras", "nota_frequencia")
    scored = _scored(scored, "receita_total", "nota_valor")
    latest = purchases.agg(F.max("data_venda").alias("_latest"))
    return scored.crossJoin(F.broadcast(latest)).select(
        "customer_id",
        "ultima_compra",
        F.date_diff("_latest", "ultima_compra").alias("dias_desde"),
        "compras",
        "receita_total",
        "nota_recencia",
        "nota_frequencia",
        "nota_valor",
    )


def store_sales_gaps(curated: DataFrame) -> DataFrame:
    """Runs of days without a sale between two selling days of a store, and how many of them no store sold on."""
    days = curated.where("data_venda IS NOT NULL").select("loja", "data_venda").distinct()
    # One row per calendar day with sales anywhere, numbered in order.
    calendar = days.select("data_venda").distinct().withColumn("_day", F.row_number().over(Window.orderBy("data_venda")))
    by_store = Window.partitionBy("loja").orderBy("data_venda")
    runs = days.join(calendar, "data_venda").select(
        "loja",
        F.date_add(F.lag("data_venda").over(by_store), 1).alias("inicio"),
        F.date_sub("data_venda", 1).alias("fim"),
        (F.col("_day") - F.lag("_day").over(by_store) - 1).alias("_others_sold"),
    )
    length = F.date_diff("fim", "inicio") + 1
    return runs.where(length > 0).select(
        "loja", "inicio", "fim", length.alias("dias"), (length - F.col("_others_sold")).alias("dias_sem_nenhuma_loja")
    )


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of products with a shared purchase, and how much more often they meet than by chance.

    A product counts once per purchase. Purchases of more than PAIRING_CHUNK products
    are dealt over several tasks: each takes some products and pairs them with all.
    """
    baskets = lines.where("produto IS NOT NULL").select("receipt_id", "produto").distinct()
    chunks = F.ceil(F.count(F.lit(1)) / PAIRING_CHUNK).cast("int").alias("chunks")
    sized = baskets.join(baskets.groupBy("receipt_id").agg(chunks), "receipt_id")
    left = sized.select("receipt_id", F.col("produto").alias("produto_a"), F.pmod(F.xxhash64("produto"), F.col("chunks")).alias("chunk"))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - F.lit(1).cast("bigint"))).alias("chunk")
    right = sized.select("receipt_id", F.col("produto").alias("produto_b"), every)
    together = left.join(right, ["receipt_id", "chunk"]).where("produto_a < produto_b")
    pairs = together.groupBy("produto_a", "produto_b").agg(F.count(F.lit(1)).alias("compras_juntas"))

    counts = baskets.groupBy("produto").agg(F.count(F.lit(1)).alias("compras"))
    for side in ("a", "b"):
        pairs = pairs.join(counts.withColumnsRenamed({"produto": f"produto_{side}", "compras": f"compras_{side}"}), f"produto_{side}")
    total = baskets.agg(F.count_distinct("receipt_id").alias("total"))
    a, b, both = (F.col(f"compras_{c}").cast("double") for c in ("a", "b", "juntas"))
    return pairs.crossJoin(F.broadcast(total)).select(
        "produto_a",
        "produto_b",
        "compras_a",
        "compras_b",
        "compras_juntas",
        (both / a).alias("confianca_ab"),
        (both / b).alias("confianca_ba"),
        (both * F.col("total") / (a * b)).alias("lift"),
    )
