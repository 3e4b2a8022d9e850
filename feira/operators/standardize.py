"""Standardise raw sale rows: clean text, parse typed values, keep audit text.

The work is split in two projections so that the curation job can deduplicate
on the few columns the dedup order needs (`dedup_keys`) and run the rest of the
cleaning (`standardize_rest`) only on surviving rows, after the shuffle. Both
halves are pure per-row expressions, so a row's values never depend on other
rows or on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions.parsing import (
    parse_clean_promo_flag,
    parse_clean_sale_date,
    parse_lenient_int,
    parse_locale_number,
)
from feira.functions.text import category_of_clean, clean_text, title_text, upper_text
from feira.schemas import NUMERIC_COLUMNS, RAW_BUSINESS_COLUMNS, REPORTED_COLUMNS, TITLE_COLUMNS

# Output order of the standardised working row.
STANDARD_COLUMNS = [
    "source_file",
    "line_no",
    "landed_at",
    "sale_id",
    "data_venda_raw",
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
    "perda_quebra_custo_in",
    "receita_total_in",
    "custo_total_in",
    "lucro_total_in",
    "margem_lucro_in",
    "fornecedor",
    "forma_pagamento",
] + [f"{c}_raw" for c in NUMERIC_COLUMNS]

TEXT_COLUMNS = [
    "source_file",
    "line_no",
    "sale_id",
    "data_venda_raw",
    "loja",
    "bairro_entrega",
    "canal",
    "tipo_cliente",
    "categoria",
    "produto",
    "unidade",
    "fornecedor",
    "forma_pagamento",
]

PARSED_COLUMNS = [
    "source_file",
    "line_no",
    "data_venda",
    "ano",
    "mes",
    "promocao",
    "quantidade",
    "custo_unitario",
    "preco_venda_unitario",
    "perda_quebra_custo_in",
    "receita_total_in",
    "custo_total_in",
    "lucro_total_in",
    "margem_lucro_in",
]


# The reported revenue is parsed on its own, for the dedup order.
PARSED_NUMBERS = [c for c in NUMERIC_COLUMNS if c != "receita_total"]


def _require_columns(raw: DataFrame) -> None:
    missing = [c for c in RAW_BUSINESS_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"raw sales are missing columns: {missing}")


def dedup_keys(raw: DataFrame) -> DataFrame:
    """Add the cleaned sale id, parsed sale date and parsed reported revenue.

    These are the values the latest-version order needs. The raw columns are
    kept untouched for the rest of the standardisation.
    """
    _require_columns(raw)
    staged = raw.withColumns({"_sale_id": clean_text(F.col("sale_id")), "_date_text": clean_text(F.col("data_venda"))})
    return staged.withColumns(
        {
            "_data_venda": parse_clean_sale_date(F.col("_date_text")),
            "_receita_total_in": parse_locale_number(F.col("receita_total")),
        }
    )


def standardize_rest(keyed: DataFrame, keep_lineage: bool = True) -> DataFrame:
    """Finish the standardised row from the output of `dedup_keys`.

    The clean category and promotion flag are staged once, so the rules built on
    them do not repeat the whitespace clean-up.
    """
    # Through an array of one: beside a higher-order function Spark gives every parser a method of
    # its own. One method for all of them is too long for the JVM to compile.
    number = {c: F.transform(F.array(c), parse_locale_number)[0] for c in PARSED_NUMBERS}
    keyed = keyed.withColumns({f"_t_{c}": clean_text(F.col(c)) for c in ("categoria", "promocao")})
    numbers = {c: n for c, n in number.items() if c not in REPORTED_COLUMNS}
    reported = {f"{c}_in": n for c, n in number.items() if c in REPORTED_COLUMNS}
    originals = {f"{c}_raw": F.col(c) for c in NUMERIC_COLUMNS}
    exprs = {
        "sale_id": F.col("_sale_id"),
        "data_venda_raw": F.col("_date_text"),
        "data_venda": F.col("_data_venda"),
        "ano": parse_lenient_int(F.col("ano")),
        "mes": parse_lenient_int(F.col("mes")),
        **{c: title_text(F.col(c)) for c in TITLE_COLUMNS},
        "categoria": category_of_clean(F.col("_t_categoria")),
        "unidade": upper_text(F.col("unidade")),
        **numbers,
        "promocao": parse_clean_promo_flag(F.col("_t_promocao")),
        "receita_total_in": F.col("_receita_total_in"),
        **reported,
    }
    cols = [c for c in STANDARD_COLUMNS if keep_lineage or c not in ("source_file", "line_no", "landed_at")]
    projected = []
    for c in cols:
        if c in exprs:
            projected.append(exprs[c].alias(c))
        elif c in originals:
            projected.append(originals[c].alias(c))
        elif c in keyed.columns:
            projected.append(F.col(c))
        elif c == "landed_at":
            projected.append(F.lit(None).cast("timestamp").alias(c))
        else:
            raise ValueError(f"raw sales are missing column {c}")
    return keyed.select(*projected)


def standardize_sales(raw: DataFrame) -> DataFrame:
    """The standardised, typed working row for every raw row, repeats kept."""
    return standardize_rest(dedup_keys(raw))


def clean_text_columns(raw: DataFrame) -> DataFrame:
    """Only the cleaned text columns of every raw row."""
    return standardize_sales(raw).select(*TEXT_COLUMNS)


def parse_sale_values(raw: DataFrame) -> DataFrame:
    """Only the parsed date, period, promotion flag and numbers of every raw row."""
    return standardize_sales(raw).select(*PARSED_COLUMNS)
