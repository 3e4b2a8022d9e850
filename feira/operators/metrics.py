"""Recompute the money columns of a sale from quantity, unit cost and unit price.

The export's own totals are often wrong, so they are replaced. Arithmetic is in
double, as in the shop's system; Spark's `round` on a double is half-up on the
shortest decimal form (1.005 gives 1.01). Each step uses the already rounded
results before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRIC_COLUMNS = ["perda_quebra_custo", "receita_total", "custo_total", "lucro_total", "margem_lucro"]


def recompute_metrics(df: DataFrame) -> DataFrame:
    """Add perda_quebra_custo, receita_total, custo_total, lucro_total and margem_lucro."""
    q, c, p = F.col("quantidade"), F.col("custo_unitario"), F.col("preco_venda_unitario")
    loss = F.round(F.coalesce(F.col("perda_quebra_custo_in"), F.lit(0.0)), 2)
    revenue = F.round(q * p, 2)
    cost = F.round(q * c, 2)
    with_totals = df.withColumns({"perda_quebra_custo": loss, "receita_total": revenue, "custo_total": cost})
    profit = F.round(F.col("receita_total") - F.col("custo_total") - F.col("perda_quebra_custo"), 2)
    with_profit = with_totals.withColumn("lucro_total", profit)
    margin = F.round(F.try_divide(F.col("lucro_total"), F.nullif(F.col("receita_total"), F.lit(0.0))), 4)
    return with_profit.withColumn("margem_lucro", margin)
