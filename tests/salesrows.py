"""Builders for small raw sale rows used by the tests (values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from feira.schemas import RAW_BUSINESS_COLUMNS, RAW_SALES

LANDED = dt.datetime(2025, 4, 2, 3, 0, tzinfo=dt.timezone.utc)

BASE = {
    "sale_id": "T0001",
    "data_venda": "2025-03-15",
    "ano": "2025",
    "mes": "3",
    "loja": "Loja Teste",
    "bairro_entrega": "Centro",
    "canal": "Loja física",
    "tipo_cliente": "PF",
    "categoria": "Fruta",
    "produto": "Banana",
    "unidade": "kg",
    "quantidade": "2",
    "custo_unitario": "3",
    "preco_venda_unitario": "5",
    "promocao": "0",
    "perda_quebra_custo": "1",
    "receita_total": None,
    "custo_total": None,
    "lucro_total": None,
    "margem_lucro": None,
    "fornecedor": "Sítio Teste",
    "forma_pagamento": "Pix",
}


def raw_rows(spark, *changes: dict, source_file: str = "landing/test.csv", landed_at=LANDED):
    """One raw row per dict of changes applied to the valid base row."""
    rows = []
    for i, change in enumerate(changes):
        row = {**BASE, **change}
        rows.append(
            tuple(row[c] for c in RAW_BUSINESS_COLUMNS)
            + (row.get("source_file", source_file), int(row.get("line_no", i + 2)), row.get("landed_at", landed_at))
        )
    return spark.createDataFrame(rows, RAW_SALES)
