"""Declared columns of every dataset the library reads or writes.

Column names keep the Portuguese names of the shop's ERP export, because they are
the data contract shared with the dashboards; functions and modules use English.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 22 business columns of a sales export, in file order.
RAW_BUSINESS_COLUMNS = [
    "sale_id",
    "data_venda",
    "ano",
    "mes",
    "loja",
    "bairro_entrega",
    "canal",
    "tipo_cliente",
    "categoria",
    "produto",
    "unidade",
    "quantidade",
    "custo_unitario",
    "preco_venda_unitario",
    "promocao",
    "perda_quebra_custo",
    "receita_total",
    "custo_total",
    "lucro_total",
    "margem_lucro",
    "fornecedor",
    "forma_pagamento",
]

# Landing metadata carried by every raw line.
RAW_LINEAGE_COLUMNS = ["source_file", "line_no", "landed_at"]

# Descriptive columns cleaned to title case.
TITLE_COLUMNS = [
    "loja",
    "bairro_entrega",
    "canal",
    "tipo_cliente",
    "produto",
    "fornecedor",
    "forma_pagamento",
]

# The eight locale-formatted numeric columns of the export.
NUMERIC_COLUMNS = [
    "quantidade",
    "custo_unitario",
    "preco_venda_unitario",
    "perda_quebra_custo",
    "receita_total",
    "custo_total",
    "lucro_total",
    "margem_lucro",
]

# Reported values are parsed for audit under an `_in` suffix; the first three are
# inputs of the recomputation and keep their own name.
REPORTED_COLUMNS = ["perda_quebra_custo", "receita_total", "custo_total", "lucro_total", "margem_lucro"]

# Alert rules, in the order they appear on the flagged table.
ALERT_FLAGS = [
    "flag_fornecedor_vazio",
    "flag_preco_menor_igual_custo",
    "flag_margem_fora_faixa",
    "flag_receita_diverge",
    "flag_custo_diverge",
]

# Critical rules, in the order that decides the rejection reason.
REJECTION_REASONS = [
    "sale_id_vazio",
    "data_invalida",
    "quantidade_invalida",
    "custo_invalido",
    "preco_invalido",
]

RAW_SALES = StructType(
    [StructField(c, StringType()) for c in RAW_BUSINESS_COLUMNS]
    + [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("landed_at", TimestampType()),
    ]
)

CURATED_SALES = StructType(
    [
        StructField("sale_id", StringType()),
        StructField("data_venda", DateType()),
        StructField("ano", IntegerType()),
        StructField("mes", IntegerType()),
        StructField("loja", StringType()),
        StructField("bairro_entrega", StringType()),
        StructField("canal", StringType()),
        StructField("tipo_cliente", StringType()),
        StructField("categoria", StringType()),
        StructField("produto", StringType()),
        StructField("unidade", StringType()),
        StructField("quantidade", DoubleType()),
        StructField("custo_unitario", DoubleType()),
        StructField("preco_venda_unitario", DoubleType()),
        StructField("promocao", IntegerType()),
        StructField("perda_quebra_custo", DoubleType()),
        StructField("receita_total", DoubleType()),
        StructField("custo_total", DoubleType()),
        StructField("lucro_total", DoubleType()),
        StructField("margem_lucro", DoubleType()),
        StructField("fornecedor", StringType()),
        StructField("forma_pagamento", StringType()),
        StructField("processed_at", TimestampType()),
        StructField("run_id", StringType()),
    ]
)
CURATED_COLUMNS = CURATED_SALES.fieldNames()

FLAGGED_SALES = StructType(CURATED_SALES.fields + [StructField(f, BooleanType()) for f in ALERT_FLAGS])
FLAGGED_COLUMNS = FLAGGED_SALES.fieldNames()

REJECTED_SALES = StructType(
    [
        StructField("sale_id", StringType()),
        StructField("data_venda_raw", StringType()),
        StructField("ano", IntegerType()),
        StructField("mes", IntegerType()),
        StructField("loja", StringType()),
        StructField("bairro_entrega", StringType()),
        StructField("canal", StringType()),
        StructField("tipo_cliente", StringType()),
        StructField("categoria", StringType()),
        StructField("produto", StringType()),
        StructField("unidade", StringType()),
        StructField("quantidade_raw", StringType()),
        StructField("custo_unitario_raw", StringType()),
        StructField("preco_venda_unitario_raw", StringType()),
        StructField("margem_lucro_raw", StringType()),
        StructField("fornecedor", StringType()),
        StructField("forma_pagamento", StringType()),
        StructField("motivo_rejeicao", StringType()),
        StructField("processed_at", TimestampType()),
        StructField("run_id", StringType()),
    ]
)
REJECTED_COLUMNS = REJECTED_SALES.fieldNames()

DQ_REPORT = StructType(
    [
        StructField("status", StringType()),
        StructField("qtd", LongType()),
        StructField("percentual", DoubleType()),
    ]
)

EXPORT_LINES = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

LOAD_RUNS = StructType(
    [
        StructField("run_id", StringType()),
        StructField("source_file", StringType()),
        StructField("started_at", TimestampType()),
        StructField("finished_at", TimestampType()),
        StructField("status", StringType()),
        StructField("error_message", StringType()),
        StructField("attempt", IntegerType()),
    ]
)

PURCHASES = StructType(
    [
        StructField("receipt_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("data_venda", DateType()),
        StructField("loja", StringType()),
        StructField("bairro_entrega", StringType()),
        StructField("canal", StringType()),
        StructField("tipo_cliente", StringType()),
        StructField("forma_pagamento", StringType()),
    ]
)

PURCHASE_LINES = StructType(
    [
        StructField("sale_id", StringType()),
        StructField("receipt_id", LongType()),
        StructField("produto", StringType()),
        StructField("categoria", StringType()),
        StructField("quantidade", DoubleType()),
        StructField("preco_venda_unitario", DoubleType()),
        StructField("receita_total", DoubleType()),
        StructField("lucro_total", DoubleType()),
    ]
)

MONEY = DecimalType(18, 2)
RATIO = DecimalType(10, 4)
VOLUME = DecimalType(18, 3)

SALES_SUMMARY = StructType(
    [
        StructField("ano", IntegerType()),
        StructField("mes", IntegerType()),
        StructField("loja", StringType()),
        StructField("canal", StringType()),
        StructField("categoria", StringType()),
        StructField("receita_total", MONEY),
        StructField("custo_total", MONEY),
        StructField("lucro_total", MONEY),
        StructField("margem_media", RATIO),
        StructField("qtd_vendas", LongType()),
        StructField("qtd_produtos_distintos", LongType()),
    ]
)

TABLE_SCHEMAS = {
    "raw_sales": RAW_SALES,
    "curated_sales": CURATED_SALES,
    "export_lines": EXPORT_LINES,
    "load_runs": LOAD_RUNS,
    "purchases": PURCHASES,
    "purchase_lines": PURCHASE_LINES,
}
