"""The five gold views as DataFrame functions over a curated-shaped frame.

Every view groups the curated rows directly; none is rolled up from another
view, because mean margins, ratios and distinct counts cannot be re-aggregated.
A NULL grouping key is a group of its own. Money is summed exactly as 2-place
decimals (`feira.functions.numeric`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions.numeric import count_ratio, mean_margin, money_sum, per_sale, ratio, volume_sum


def _rows():
    return F.count(F.lit(1))


def sales_summary(curated: DataFrame, unique_ids: bool = False) -> DataFrame:
    """Revenue, cost, profit, mean margin, sales and distinct products per
    (ano, mes, loja, canal, categoria).

    Sales are counted by distinct id, as reloaded months can repeat one. Where ids
    are known to be unique, `unique_ids` counts rows instead, which saves Spark
    from expanding every row once per distinct column.
    """
    sales = _rows() if unique_ids else F.count_distinct("sale_id")
    return curated.groupBy("ano", "mes", "loja", "canal", "categoria").agg(
        money_sum("receita_total").alias("receita_total"),
        money_sum("custo_total").alias("custo_total"),
        money_sum("lucro_total").alias("lucro_total"),
        mean_margin().alias("margem_media"),
        sales.cast("bigint").alias("qtd_vendas"),
        F.count_distinct("produto").alias("qtd_produtos_distintos"),
    )


def product_summary(curated: DataFrame) -> DataFrame:
    """Monthly product view: money, mean margin, loss, volume and promotion split."""
    promo = F.col("promocao")
    return curated.groupBy("ano", "mes", "produto", "categoria").agg(
        money_sum("receita_total").alias("receita_total"),
        money_sum("custo_total").alias("custo_total"),
        money_sum("lucro_total").alias("lucro_total"),
        mean_margin().alias("margem_media"),
        money_sum("perda_quebra_custo").alias("perda_total"),
        volume_sum("quantidade").alias("volume_total"),
        money_sum(F.when(promo == 1, F.col("receita_total")).otherwise(F.lit(0.0))).alias("receita_promocao"),
        money_sum(F.when(promo == 0, F.col("receita_total")).otherwise(F.lit(0.0))).alias("receita_sem_promocao"),
    )


def channel_client_summary(curated: DataFrame) -> DataFrame:
    """Monthly channel, customer type and neighbourhood view with ticket and promotion share."""
    agg = curated.groupBy("ano", "mes", "canal", "tipo_cliente", "bairro_entrega").agg(
        money_sum("receita_total").alias("receita_total"),
        money_sum("lucro_total").alias("lucro_total"),
        mean_margin().alias("margem_media"),
        _rows().alias("total_vendas"),
        F.count_if(F.col("promocao") == 1).alias("vendas_promocao"),
    )
    return agg.select(
        "ano",
        "mes",
        "canal",
        "tipo_cliente",
        "bairro_entrega",
        "receita_total",
        "lucro_total",
        "margem_media",
        "total_vendas",
        per_sale("receita_total", "total_vendas").alias("ticket_medio"),
        "vendas_promocao",
        count_ratio("vendas_promocao", "total_vendas").alias("pct_vendas_promocao"),
    )


def supplier_loss_summary(curated: DataFrame) -> DataFrame:
    """Monthly supplier and category view of revenue, profit, margin and loss."""
    agg = curated.groupBy("ano", "mes", "fornecedor", "categoria").agg(
        money_sum("receita_total").alias("receita_total"),
        money_sum("lucro_total").alias("lucro_total"),
        mean_margin().alias("margem_media"),
        money_sum("perda_quebra_custo").alias("perda_total"),
    )
    return agg.withColumn("pct_perda_sobre_receita", ratio("perda_total", "receita_total"))


def dq_summary(rejected: DataFrame) -> DataFrame:
    """Rejected sales per rejection reason, largest first."""
    return (
        rejected.groupBy("motivo_rejeicao")
        .agg(_rows().alias("qtd"))
        .orderBy(F.col("qtd").desc(), F.col("motivo_rejeicao"))
    )
