"""Keep the latest version of each sale before any validation.

A sale id can be exported many times: re-exports, corrections and files landed
twice. The latest version wins even when it is invalid, so validation must run
after this step. All rows without an id form one group, and only one of them
survives.

The plan is `row_number() = 1` over a window partitioned by the cleaned id.
Catalyst turns that filter into a partial window-group limit before the shuffle
and a final one after it, so each map task sends at most one row per id. A hot
id, including the NULL id, therefore never ships more than one row per input
partition through the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.operators.standardize import dedup_keys, standardize_rest
from feira.schemas import RAW_BUSINESS_COLUMNS

# Output columns of the dedup query.
DEDUP_COLUMNS = [
    "sale_id",
    "source_file",
    "line_no",
    "landed_at",
    "data_venda",
    "ano",
    "mes",
    "quantidade",
    "custo_unitario",
    "preco_venda_unitario",
    "receita_total_in",
    "loja",
    "produto",
    "fornecedor",
]


def latest_version_order(with_landing: bool = True) -> list[Column]:
    """The priority that picks a sale's surviving version, best first."""
    order = [F.col("_data_venda").desc_nulls_last()]
    if with_landing:
        order.append(F.col("landed_at").desc_nulls_last())
    order += [
        F.col("_receita_total_in").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
        F.col("line_no").desc_nulls_last(),
    ]
    return order


def content_order() -> list[Column]:
    """A priority by content alone, for files whose names and landing times mean nothing."""
    texts = [F.col(c).asc_nulls_last() for c in RAW_BUSINESS_COLUMNS]
    return [F.col("_data_venda").desc_nulls_last(), F.col("_receita_total_in").desc_nulls_last(), *texts]


def keep_latest(keyed: DataFrame, with_landing: bool = True, order: list[Column] | None = None) -> DataFrame:
    """One row per cleaned sale id (NULL ids together) from a `dedup_keys` frame."""
    window = Window.partitionBy("_sale_id").orderBy(*(order or latest_version_order(with_landing)))
    return keyed.withColumn("_version", F.row_number().over(window)).where(F.col("_version") == 1).drop("_version")


def dedup_latest_sale(raw: DataFrame, with_landing: bool = True) -> DataFrame:
    """Surviving standardised rows of raw sales, one per sale id."""
    return standardize_rest(keep_latest(dedup_keys(raw), with_landing))
