"""Reference SQL for DuckDB that states what each query returns, used to test the Spark jobs.

Each statement runs over the project tables registered as views under their own
names (raw_sales, curated_sales, purchases, ...). It is written
independently of the Spark plans and only follows the documented semantics:

* doubles are rounded half-up on their shortest decimal text, as Spark does;
* money sums go through 2-place decimals, and every ratio is rounded half-up
  with integer arithmetic, because DuckDB's decimal division returns a double;
* title case, whitespace collapse and accent folding are spelled out, since
  DuckDB has no `initcap` and its `trim` also strips other spaces.
"""

from __future__ import annotations

# --- text and parsing expressions ------------------------------------------------

_WS = r"[ \t\n\x0B\f\r]+"


def _clean(x: str) -> str:
    return f"regexp_replace(nullif(trim({x}, ' '), ''), '{_WS}', ' ', 'g')"


def _title(x: str) -> str:
    return (
        f"array_to_string(list_transform(string_split(lower({_clean(x)}), ' '), "
        "lambda w: concat(upper(w[1]), w[2:])), ' ')"
    )


def _fold(x: str) -> str:
    return f"translate({x}, 'ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇ', 'AAAAAEEEEIIIIOOOOOUUUUC')"


def _category(x: str) -> str:
    key = _fold(f"upper({_clean(x)})")
    return (
        f"CASE WHEN starts_with({key}, 'FRUT') THEN 'Fruta' WHEN starts_with({key}, 'LEGUM') THEN 'Legume' "
        f"WHEN starts_with({key}, 'VERD') THEN 'Verdura' ELSE {_title(x)} END"
    )


def _num(x: str) -> str:
    return f"TRY_CAST(regexp_replace(replace({x}, ',', '.'), '[^0-9.\\-]', '', 'g') AS DOUBLE)"


def _int(x: str) -> str:
    return f"TRY_CAST(nullif(regexp_extract(trim({x}, ' '), '^([+-]?[0-9]+)(\\.[0-9]+)?$', 1), '') AS INTEGER)"


_LOOSE = "^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2})([T ].*)?)?)?$"


def _date(x: str) -> str:
    t = _clean(x)
    y = f"regexp_extract({t}, '{_LOOSE}', 1)"
    m = f"lpad(coalesce(nullif(regexp_extract({t}, '{_LOOSE}', 3), ''), '1'), 2, '0')"
    d = f"lpad(coalesce(nullif(regexp_extract({t}, '{_LOOSE}', 5), ''), '1'), 2, '0')"
    return (
        "coalesce("
        f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END, "
        f"CASE WHEN regexp_matches({t}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') "
        f"THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) END, "
        f"CASE WHEN regexp_matches({t}, '{_LOOSE}') "
        f"THEN CAST(try_strptime({y} || '-' || {m} || '-' || {d}, '%Y-%m-%d') AS DATE) END)"
    )


def _promo(x: str) -> str:
    key = _fold(f"upper({_clean(x)})")
    return (
        f"CASE WHEN {key} IS NULL THEN 0 WHEN {key} IN ('1','TRUE','SIM','S','YES','Y') THEN 1 "
        f"WHEN {key} IN ('0','FALSE','NAO','N') THEN 0 ELSE {_int(_clean(x))} END"
    )


def _round(x: str, n: int) -> str:
    """Half-up rounding of a double on its shortest decimal text, back to double."""
    return f"CAST(round(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), {n}) AS DOUBLE)"


# --- exact aggregate arithmetic --------------------------------------------------


def _dec(x: str, scale: int = 2) -> str:
    return f"CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,{scale}))"


def _money(x: str) -> str:
    return f"CAST(sum({_dec(x)}) AS DECIMAL(18,2))"


def _volume(x: str = "quantidade") -> str:
    return f"CAST(sum({_dec(x, 6)}) AS DECIMAL(18,3))"


def _half_up_div(a: str, b: str, scale: int) -> str:
    """round(a / b, scale) half away from zero for integers a, b; NULL when b is 0."""
    f = 10**scale
    return (
        f"CASE WHEN ({b}) = 0 OR ({b}) IS NULL OR ({a}) IS NULL THEN NULL ELSE "
        f"CAST(sign({a}) * sign({b}) * ((2 * abs(CAST({a} AS HUGEINT)) * {f} + abs({b})) // (2 * abs(CAST({b} AS HUGEINT))))"
        f" AS DECIMAL(38,0)) / {f} END"
    )


def _ratio(num: str, den: str) -> str:
    """Ratio of two 2-place money values, half-up to 4 places."""
    a = f"CAST(({num}) * 100 AS HUGEINT)"
    b = f"CAST(({den}) * 100 AS HUGEINT)"
    return f"CAST({_half_up_div(a, b, 4)} AS DECIMAL(10,4))"


def _mean_margin(x: str = "margem_lucro") -> str:
    a = f"CAST(sum({_dec(x, 4)}) * 10000 AS HUGEINT)"
    return f"CAST({_half_up_div(a, f'count({x}) * 10000', 4)} AS DECIMAL(10,4))"


def _per_sale(amount: str, n: str) -> str:
    a = f"CAST(({amount}) * 100 AS HUGEINT)"
    return f"CAST({_half_up_div(a, f'({n}) * 100', 2)} AS DECIMAL(18,2))"


def _count_ratio(a: str, b: str) -> str:
    return f"CAST({_half_up_div(a, b, 4)} AS DECIMAL(10,4))"


# --- the curation pipeline as CTEs -----------------------------------------------

_TITLE_COLUMNS = ["loja", "bairro_entrega", "canal", "tipo_cliente", "produto", "fornecedor", "forma_pagamento"]
_NUMERIC = [
    "quantidade",
    "custo_unitario",
    "preco_venda_unitario",
    "perda_quebra_custo",
    "receita_total",
    "custo_total",
    "lucro_total",
    "margem_lucro",
]

STANDARDIZED_SALES_CTE = (
    "std AS (SELECT source_file, line_no, landed_at, "
    f"{_clean('sale_id')} AS sale_id, {_clean('data_venda')} AS data_venda_raw, {_date('data_venda')} AS data_venda, "
    f"{_int('ano')} AS ano, {_int('mes')} AS mes, "
    + ", ".join(f"{_title(c)} AS {c}" for c in _TITLE_COLUMNS[:4])
    + f", {_category('categoria')} AS categoria, {_title('produto')} AS produto, upper({_clean('unidade')}) AS unidade, "
    f"{_num('quantidade')} AS quantidade, {_num('custo_unitario')} AS custo_unitario, "
    f"{_num('preco_venda_unitario')} AS preco_venda_unitario, {_promo('promocao')} AS promocao, "
    + ", ".join(f"{_num(c)} AS {c}_in" for c in _NUMERIC[3:])
    + f", {_title('fornecedor')} AS fornecedor, {_title('forma_pagamento')} AS forma_pagamento, "
    + ", ".join(f"{c} AS {c}_raw" for c in _NUMERIC)
    + " FROM raw_sales)"
)

LATEST_SALES_CTE = (
    "latest AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY "
    "data_venda DESC NULLS LAST, landed_at DESC NULLS LAST, receita_total_in DESC NULLS LAST, "
    "source_file DESC NULLS LAST, line_no DESC NULLS LAST) AS _rn FROM std) WHERE _rn = 1)"
)

METRICS_CTE = (
    "m1 AS (SELECT *, "
    f"{_round('coalesce(perda_quebra_custo_in, 0)', 2)} AS perda_quebra_custo, "
    f"{_round('quantidade * preco_venda_unitario', 2)} AS receita_total, "
    f"{_round('quantidade * custo_unitario', 2)} AS custo_total FROM latest), "
    f"m2 AS (SELECT *, {_round('receita_total - custo_total - perda_quebra_custo', 2)} AS lucro_total FROM m1), "
    f"metrics AS (SELECT *, {_round('lucro_total / nullif(receita_total, 0)', 4)} AS margem_lucro FROM m2)"
)

CLASSIFIED_CTE = (
    "flags AS (SELECT *, "
    "CASE WHEN sale_id IS NULL THEN 'sale_id_vazio' WHEN data_venda IS NULL THEN 'data_invalida' "
    "WHEN coalesce(quantidade <= 0, true) THEN 'quantidade_invalida' "
    "WHEN coalesce(custo_unitario <= 0, true) THEN 'custo_invalido' "
    "WHEN coalesce(preco_venda_unitario <= 0, true) THEN 'preco_invalido' END AS motivo_rejeicao, "
    "fornecedor IS NULL AS flag_fornecedor_vazio, "
    "coalesce(preco_venda_unitario <= custo_unitario, false) AS flag_preco_menor_igual_custo, "
    "coalesce(margem_lucro < 0 OR margem_lucro > 1, false) AS flag_margem_fora_faixa, "
    "CASE WHEN receita_total_in IS NULL THEN false ELSE abs(receita_total_in - receita_total) > 0.01 END "
    "AS flag_receita_diverge, "
    "CASE WHEN custo_total_in IS NULL THEN false ELSE abs(custo_total_in - custo_total) > 0.01 END "
    "AS flag_custo_diverge FROM metrics), "
    "classified AS (SELECT *, CASE WHEN motivo_rejeicao IS NOT NULL THEN 'rejected' "
    "WHEN coalesce(flag_fornecedor_vazio, false) OR coalesce(flag_preco_menor_igual_custo, false) "
    "OR coalesce(flag_margem_fora_faixa, false) OR coalesce(flag_receita_diverge, false) "
    "OR coalesce(flag_custo_diverge, false) THEN 'flagged' ELSE 'clean' END AS classe FROM flags)"
)

_PIPELINE = f"WITH {STANDARDIZED_SALES_CTE}, {LATEST_SALES_CTE}, {METRICS_CTE}, {CLASSIFIED_CTE} "

_FLAGS = (
    "flag_fornecedor_vazio, flag_preco_menor_igual_custo, flag_margem_fora_faixa, "
    "flag_receita_diverge, flag_custo_diverge"
)
_CURATED = (
    "sale_id, data_venda, ano, mes, loja, bairro_entrega, canal, tipo_cliente, categoria, produto, unidade, "
    "quantidade, custo_unitario, preco_venda_unitario, promocao, perda_quebra_custo, receita_total, custo_total, "
    "lucro_total, margem_lucro, fornecedor, forma_pagamento"
)
_RUN = "TIMESTAMP '2025-01-01 00:00:00' AS processed_at, '20250101_000000' AS run_id"

STANDARDIZED_SALES_SQL = f"WITH {STANDARDIZED_SALES_CTE} SELECT * FROM std"
CLEAN_TEXT_COLUMNS_SQL = (
    f"WITH {STANDARDIZED_SALES_CTE} SELECT source_file, line_no, sale_id, data_venda_raw, loja, bairro_entrega, "
    "canal, tipo_cliente, categoria, produto, unidade, fornecedor, forma_pagamento FROM std"
)
PARSED_SALE_VALUES_SQL = (
    f"WITH {STANDARDIZED_SALES_CTE} SELECT source_file, line_no, data_venda, ano, mes, promocao, quantidade, "
    "custo_unitario, preco_venda_unitario, perda_quebra_custo_in, receita_total_in, custo_total_in, "
    "lucro_total_in, margem_lucro_in FROM std"
)
LATEST_SALE_VERSIONS_SQL = (
    f"WITH {STANDARDIZED_SALES_CTE}, {LATEST_SALES_CTE} SELECT sale_id, source_file, line_no, landed_at, "
    "data_venda, ano, mes, quantidade, custo_unitario, preco_venda_unitario, receita_total_in, loja, produto, "
    "fornecedor FROM latest"
)
RECOMPUTED_METRICS_SQL = (
    f"WITH {STANDARDIZED_SALES_CTE}, {LATEST_SALES_CTE}, {METRICS_CTE} SELECT sale_id, perda_quebra_custo, "
    "receita_total, custo_total, lucro_total, margem_lucro FROM metrics"
)
CLASSIFIED_SALES_SQL = _PIPELINE + f"SELECT sale_id, classe, motivo_rejeicao, {_FLAGS} FROM classified"
CLEAN_SALES_SQL = _PIPELINE + f"SELECT {_CURATED}, {_RUN} FROM classified WHERE classe = 'clean'"
FLAGGED_SALES_SQL = _PIPELINE + f"SELECT {_CURATED}, {_RUN}, {_FLAGS} FROM classified WHERE classe = 'flagged'"
REJECTED_SALES_SQL = _PIPELINE + (
    "SELECT sale_id, data_venda_raw, ano, mes, loja, bairro_entrega, canal, tipo_cliente, categoria, produto, "
    "unidade, quantidade_raw, custo_unitario_raw, preco_venda_unitario_raw, margem_lucro_raw, fornecedor, "
    f"forma_pagamento, motivo_rejeicao, {_RUN} FROM classified WHERE classe = 'rejected'"
)
QUALITY_REPORT_SQL = _PIPELINE + (
    "SELECT coalesce(motivo_rejeicao, 'ok') AS status, CAST(count(*) AS BIGINT) AS qtd, "
    f"CAST({_half_up_div('count(*) * 100', 'sum(count(*)) OVER ()', 2)} AS DOUBLE) AS percentual "
    "FROM classified GROUP BY 1"
)
REJECTIONS_BY_REASON_SQL = _PIPELINE + (
    "SELECT motivo_rejeicao, CAST(count(*) AS BIGINT) AS qtd FROM classified WHERE classe = 'rejected' GROUP BY 1"
)
CURATION_RUN_SUMMARY_SQL = _PIPELINE + (
    "SELECT '20250101_000000' AS run_id, CAST(count(*) AS BIGINT) AS total, "
    "CAST(count(*) FILTER (WHERE classe = 'clean') AS BIGINT) AS clean, "
    "CAST(count(*) FILTER (WHERE classe = 'flagged') AS BIGINT) AS flagged, "
    "CAST(count(*) FILTER (WHERE classe = 'rejected') AS BIGINT) AS rejected FROM classified"
)
_REJECTED_COUNT = "count(*) FILTER (WHERE classe = 'rejected')"
LANDING_MONTH_QUALITY_SQL = _PIPELINE + (
    "SELECT CAST(date_trunc('month', CAST(timezone('UTC', landed_at) AS DATE)) AS DATE) AS mes_chegada, "
    "CAST(count(*) AS BIGINT) AS vendas, "
    "CAST(count(*) FILTER (WHERE classe = 'clean') AS BIGINT) AS limpas, "
    "CAST(count(*) FILTER (WHERE classe = 'flagged') AS BIGINT) AS sinalizadas, "
    "CAST(count(*) FILTER (WHERE classe = 'rejected') AS BIGINT) AS rejeitadas, "
    f"{_count_ratio(_REJECTED_COUNT, 'count(*)')} AS pct_rejeitadas "
    "FROM classified GROUP BY 1"
)
REVENUE_RECONCILIATION_SQL = _PIPELINE + (
    "SELECT ano, mes, CAST(count(*) AS BIGINT) AS vendas, CAST(count(receita_total_in) AS BIGINT) AS vendas_informadas, "
    "CAST(coalesce(sum(round(TRY_CAST(CAST(receita_total_in AS VARCHAR) AS DECIMAL(38,18)), 2)), 0) AS DECIMAL(18,2)) "
    "AS receita_informada, "
    "CAST(coalesce(sum(CASE WHEN receita_total_in IS NOT NULL THEN CAST(CAST(receita_total AS VARCHAR) AS DECIMAL(38,2)) END), 0) "
    "AS DECIMAL(18,2)) AS receita_recalculada, "
    "CAST(coalesce(sum(round(TRY_CAST(CAST(receita_total_in AS VARCHAR) AS DECIMAL(38,18)), 2)), 0) - "
    "coalesce(sum(CASE WHEN receita_total_in IS NOT NULL THEN CAST(CAST(receita_total AS VARCHAR) AS DECIMAL(38,2)) END), 0) "
    "AS DECIMAL(18,2)) AS diferenca, "
    "CAST(count(*) FILTER (WHERE flag_receita_diverge) AS BIGINT) AS vendas_divergentes "
    "FROM classified WHERE classe IN ('clean', 'flagged') GROUP BY ano, mes"
)

# --- reports over curated_sales ----------------------------------------------------


def _group(keys: str, measures: str, where: str = "") -> str:
    return f"SELECT {keys}, {measures} FROM curated_sales {where} GROUP BY {keys}"


_REVENUE = f"{_money('receita_total')} AS receita_total"
_COST = f"{_money('custo_total')} AS custo_total"
_PROFIT = f"{_money('lucro_total')} AS lucro_total"
_LOSS = f"{_money('perda_quebra_custo')} AS perda_total"
_MARGIN = f"{_mean_margin()} AS margem_media"
_ROWS = "CAST(count(*) AS BIGINT)"
_VALID = "WHERE ano IS NOT NULL AND mes BETWEEN 1 AND 12"

SALES_SUMMARY_SQL = _group(
    "ano, mes, loja, canal, categoria",
    f"{_REVENUE}, {_COST}, {_PROFIT}, {_MARGIN}, CAST(count(DISTINCT sale_id) AS BIGINT) AS qtd_vendas, "
    "CAST(count(DISTINCT produto) AS BIGINT) AS qtd_produtos_distintos",
)
PRODUCT_SUMMARY_SQL = _group(
    "ano, mes, produto, categoria",
    f"{_REVENUE}, {_COST}, {_PROFIT}, {_MARGIN}, {_LOSS}, {_volume()} AS volume_total, "
    "CAST(coalesce(sum(CASE WHEN promocao = 1 THEN CAST(CAST(receita_total AS VARCHAR) AS DECIMAL(38,2)) END), 0) "
    "AS DECIMAL(18,2)) AS receita_promocao, "
    "CAST(coalesce(sum(CASE WHEN promocao = 0 THEN CAST(CAST(receita_total AS VARCHAR) AS DECIMAL(38,2)) END), 0) "
    "AS DECIMAL(18,2)) AS receita_sem_promocao",
)
CHANNEL_CLIENT_SUMMARY_SQL = (
    "SELECT ano, mes, canal, tipo_cliente, bairro_entrega, receita_total, lucro_total, margem_media, total_vendas, "
    f"{_per_sale('receita_total', 'total_vendas')} AS ticket_medio, vendas_promocao, "
    f"{_count_ratio('vendas_promocao', 'total_vendas')} AS pct_vendas_promocao FROM ("
    + _group(
        "ano, mes, canal, tipo_cliente, bairro_entrega",
        f"{_REVENUE}, {_PROFIT}, {_MARGIN}, {_ROWS} AS total_vendas, "
        "CAST(count(*) FILTER (WHERE promocao = 1) AS BIGINT) AS vendas_promocao",
    )
    + ")"
)
SUPPLIER_LOSS_SUMMARY_SQL = (
    f"SELECT *, {_ratio('perda_total', 'receita_total')} AS pct_perda_sobre_receita FROM ("
    + _group("ano, mes, fornecedor, categoria", f"{_REVENUE}, {_PROFIT}, {_MARGIN}, {_LOSS}")
    + ")"
)


def _top(measure_sql: str, name: str, descending: bool) -> str:
    direction = "DESC NULLS LAST" if descending else "ASC NULLS LAST"
    return (
        f"SELECT CAST(row_number() OVER (ORDER BY {name} {direction}, produto ASC NULLS LAST) AS INTEGER) AS posicao, "
        f"produto, {name} FROM ({_group('produto', f'{measure_sql} AS {name}')}) "
        f"ORDER BY {name} {direction}, produto ASC NULLS LAST LIMIT 10"
    )


def _with_previous(base: str, keys: str = "") -> str:
    part = f"PARTITION BY {keys} " if keys else ""
    return (
        f"SELECT *, CASE WHEN lag(p) OVER ({part}ORDER BY p) = p - 1 "
        f"THEN lag(receita_total) OVER ({part}ORDER BY p) END AS receita_anterior FROM ({base})"
    )


MONTHLY_GROWTH_SQL = (
    "SELECT ano, mes, receita_total, receita_anterior, "
    f"{_ratio('receita_total - receita_anterior', 'receita_anterior')} AS crescimento FROM ("
    + _with_previous(f"SELECT ano, mes, ano * 12 + mes - 1 AS p, {_REVENUE} FROM curated_sales {_VALID} GROUP BY ano, mes")
    + ")"
)

STORE_SCORECARD_SQL = (
    "SELECT loja, ano, mes, receita_total, lucro_total, margem_media, qtd_vendas, "
    f"{_ratio('receita_total - receita_anterior', 'receita_anterior')} AS crescimento, "
    "CAST(rank() OVER (PARTITION BY ano, mes ORDER BY receita_total DESC) AS INTEGER) AS posicao_receita FROM ("
    + _with_previous(
        f"SELECT loja, ano, mes, ano * 12 + mes - 1 AS p, {_REVENUE}, {_PROFIT}, {_MARGIN}, {_ROWS} AS qtd_vendas "
        f"FROM curated_sales {_VALID} GROUP BY loja, ano, mes",
        "loja",
    )
    + ")"
)

QUERIES = {
    "standardize_sales": STANDARDIZED_SALES_SQL,
    "clean_text_columns": CLEAN_TEXT_COLUMNS_SQL,
    "parse_sale_values": PARSED_SALE_VALUES_SQL,
    "dedup_latest_sale": LATEST_SALE_VERSIONS_SQL,
    "recompute_metrics": RECOMPUTED_METRICS_SQL,
    "classify_sales": CLASSIFIED_SALES_SQL,
    "route_clean_sales": CLEAN_SALES_SQL,
    "route_flagged_sales": FLAGGED_SALES_SQL,
    "route_rejected_sales": REJECTED_SALES_SQL,
    "dq_report": QUALITY_REPORT_SQL,
    "gold_dq_summary": REJECTIONS_BY_REASON_SQL,
    "curate_sales_batch": CURATION_RUN_SUMMARY_SQL,
    "gold_sales_summary": SALES_SUMMARY_SQL,
    "gold_product_summary": PRODUCT_SUMMARY_SQL,
    "gold_channel_client_summary": CHANNEL_CLIENT_SUMMARY_SQL,
    "gold_supplier_loss_summary": SUPPLIER_LOSS_SUMMARY_SQL,
    "exec_monthly_revenue": _group("ano, mes", _REVENUE),
    "exec_monthly_profit": _group("ano, mes", _PROFIT),
    "exec_monthly_cost": _group("ano, mes", _COST),
    "exec_revenue_by_category": _group("categoria", _REVENUE),
    "exec_profit_by_channel": _group("canal", _PROFIT),
    "exec_volume_by_category": _group("categoria", f"{_volume()} AS volume_total, {_ROWS} AS qtd_vendas"),
    "product_top_profit": _top(_money("lucro_total"), "lucro_total", True),
    "product_bottom_profit": _top(_money("lucro_total"), "lucro_total", False),
    "product_top_margin": _top(_mean_margin(), "margem_media", True),
    "product_bottom_margin": _top(_mean_margin(), "margem_media", False),
    "product_quantity_sold": _group("produto", f"{_volume()} AS volume_total, {_ROWS} AS qtd_vendas"),
    "channel_profit_over_time": _group("ano, mes, canal", _PROFIT),
    "neighborhood_profit": _group("bairro_entrega", _PROFIT),
    "neighborhood_revenue": _group("bairro_entrega", _REVENUE),
    "customer_profit": _group("tipo_cliente, bairro_entrega", f"{_PROFIT}, {_ROWS} AS qtd_vendas"),
    "channel_revenue": _group("canal", _REVENUE),
    "channel_average_ticket": f"SELECT *, {_per_sale('receita_total', 'total_vendas')} AS ticket_medio FROM ("
    + _group("canal", f"{_ROWS} AS total_vendas, {_REVENUE}")
    + ")",
    "channel_margin": f"SELECT canal, margem_media, {_ratio('lucro_total', 'receita_total')} AS margem_ponderada FROM ("
    + _group("canal", f"{_MARGIN}, {_PROFIT}, {_REVENUE}")
    + ")",
    "customer_type_profit": _group("tipo_cliente", _PROFIT),
    "loss_by_supplier": _group("fornecedor", _LOSS),
    "loss_ratio_by_supplier": f"SELECT *, {_ratio('perda_total', 'receita_total')} AS pct_perda_sobre_receita FROM ("
    + _group("fornecedor", f"{_LOSS}, {_REVENUE}")
    + ")",
    "loss_vs_revenue_by_category": f"SELECT *, {_ratio('perda_total', 'receita_total')} AS pct_perda_sobre_receita FROM ("
    + _group("categoria", f"{_LOSS}, {_REVENUE}")
    + ")",
    "loss_by_product": _group("produto", _LOSS),
    "loss_by_category_supplier": _group("categoria, fornecedor", _LOSS),
    "loss_by_month": _group("ano, mes", _LOSS),
    "kpi_overview": (
        "SELECT receita_total, lucro_total, custo_total, perda_total, margem_media, total_vendas, "
        f"{_per_sale('receita_total', 'total_vendas')} AS ticket_medio, "
        f"{_count_ratio('vendas_promocao', 'total_vendas')} AS pct_vendas_promocao, "
        f"{_ratio('perda_total', 'receita_total')} AS pct_perda_sobre_receita FROM ("
        f"SELECT {_REVENUE}, {_PROFIT}, {_COST}, {_LOSS}, {_MARGIN}, {_ROWS} AS total_vendas, "
        "CAST(count(*) FILTER (WHERE promocao = 1) AS BIGINT) AS vendas_promocao FROM curated_sales)"
    ),
    "kpi_monthly_growth": MONTHLY_GROWTH_SQL,
    "monthly_cost_profit_balance": (
        "SELECT ano, mes, receita_total, "
        f"{_ratio('custo_total', 'receita_total')} AS pct_custo, {_ratio('perda_total', 'receita_total')} AS pct_perda, "
        f"{_ratio('lucro_total', 'receita_total')} AS pct_lucro FROM ("
        + _group("ano, mes", f"{_REVENUE}, {_COST}, {_LOSS}, {_PROFIT}", _VALID)
        + ")"
    ),
    "promo_impact": (
        "SELECT promocao, total_vendas, receita_total, "
        f"{_count_ratio('total_vendas', 'sum(total_vendas) OVER ()')} AS pct_vendas, margem_media, "
        f"{_per_sale('receita_total', 'total_vendas')} AS ticket_medio FROM ("
        + _group("promocao", f"{_ROWS} AS total_vendas, {_REVENUE}, {_MARGIN}")
        + ")"
    ),
    "promo_impact_by_category": (
        "SELECT categoria, promocao, total_vendas, receita_total, margem_media, "
        f"{_per_sale('receita_total', 'total_vendas')} AS ticket_medio, "
        f"{_count_ratio('total_vendas', 'sum(total_vendas) OVER (PARTITION BY categoria)')} AS pct_vendas_categoria FROM ("
        + _group("categoria, promocao", f"{_ROWS} AS total_vendas, {_REVENUE}, {_MARGIN}")
        + ")"
    ),
    "channel_revenue_share_by_month": (
        "SELECT ano, mes, canal, receita_total, "
        f"{_ratio('receita_total', 'sum(receita_total) OVER (PARTITION BY ano, mes)')} AS participacao FROM ("
        + _group("ano, mes, canal", _REVENUE, _VALID)
        + ")"
    ),
    "store_top_products": (
        "SELECT loja, CAST(posicao AS INTEGER) AS posicao, produto, receita_total FROM (SELECT *, row_number() OVER "
        "(PARTITION BY loja ORDER BY receita_total DESC NULLS LAST, produto ASC NULLS LAST) AS posicao FROM ("
        + _group("loja, produto", _REVENUE)
        + ")) WHERE posicao <= 3"
    ),
    "supplier_loss_ranking": (
        "SELECT fornecedor, perda_total, receita_total, "
        f"{_ratio('perda_total', 'receita_total')} AS pct_perda_sobre_receita, "
        f"{_ratio('perda_total', 'sum(perda_total) OVER ()')} AS participacao_perda, "
        "CAST(rank() OVER (ORDER BY perda_total DESC) AS INTEGER) AS posicao FROM ("
        + _group("fornecedor", f"{_LOSS}, {_REVENUE}")
        + ")"
    ),
    "product_abc_curve": (
        "SELECT produto, CAST(posicao AS INTEGER) AS posicao, receita_total, "
        f"{_ratio('acumulada', 'total')} AS participacao_acumulada, "
        "CASE WHEN (acumulada - receita_total) < 0.80 * total THEN 'A' "
        "WHEN (acumulada - receita_total) < 0.95 * total THEN 'B' ELSE 'C' END AS classe_abc FROM ("
        "SELECT *, row_number() OVER w AS posicao, sum(receita_total) OVER (w ROWS UNBOUNDED PRECEDING) AS acumulada, "
        "sum(receita_total) OVER () AS total FROM ("
        + _group("produto", _REVENUE)
        + ") WINDOW w AS (ORDER BY receita_total DESC, produto ASC NULLS LAST))"
    ),
    "store_monthly_scorecard": STORE_SCORECARD_SQL,
    "scan_curated_period": (
        "SELECT sale_id, data_venda, ano, mes, loja, produto, receita_total, run_id FROM curated_sales "
        "WHERE ano = 2025 AND mes = 3"
    ),
}

# --- final results of the streaming queries -------------------------------------------

_LATE = "date_diff('day', data_venda, CAST(timezone('UTC', landed_at) AS DATE)) > 31"

QUERIES["stream_curate_sales"] = _PIPELINE + (
    "SELECT sale_id, source_file, classe, motivo_rejeicao, receita_total, lucro_total FROM classified"
)
QUERIES["stream_monthly_store_revenue"] = _PIPELINE + (
    "SELECT loja, CAST(date_trunc('month', data_venda) AS DATE) AS mes_venda, "
    f"{_money('receita_total')} AS receita_total, CAST(count(*) AS BIGINT) AS qtd_vendas "
    f"FROM classified WHERE classe = 'clean' AND NOT ({_LATE}) GROUP BY 1, 2"
)
QUERIES["stream_file_quality_counts"] = f"WITH {STANDARDIZED_SALES_CTE} " + (
    "SELECT source_file, max(landed_at) AS landed_at, CAST(count(*) AS BIGINT) AS linhas, "
    "CAST(count(*) FILTER (WHERE sale_id IS NULL) AS BIGINT) AS sem_id, "
    "CAST(count(*) FILTER (WHERE data_venda IS NULL) AS BIGINT) AS data_invalida, "
    "CAST(count(*) FILTER (WHERE coalesce(quantidade <= 0, true)) AS BIGINT) AS quantidade_invalida, "
    "CAST(count(*) FILTER (WHERE coalesce(custo_unitario <= 0, true)) AS BIGINT) AS custo_invalido, "
    "CAST(count(*) FILTER (WHERE coalesce(preco_venda_unitario <= 0, true)) AS BIGINT) AS preco_invalido "
    "FROM std GROUP BY source_file"
)

# --- raw-data audits ----------------------------------------------------------------

_RAW_COLUMNS = [
    "sale_id", "data_venda", "ano", "mes", "loja", "bairro_entrega", "canal", "tipo_cliente", "categoria",
    "produto", "unidade", "quantidade", "custo_unitario", "preco_venda_unitario", "promocao", "perda_quebra_custo",
    "receita_total", "custo_total", "lucro_total", "margem_lucro", "fornecedor", "forma_pagamento",
]
_BLANK = "regexp_matches(value, '^[ \\t\\n\\x0B\\f\\r]*$')"
_PADDED = "regexp_matches(value, '^[ \\t\\n\\x0B\\f\\r]|[ \\t\\n\\x0B\\f\\r]$')"
_UNPARSED = (
    "CASE WHEN column_name = 'data_venda' THEN " + _date("value") + " IS NULL "
    "WHEN column_name IN ('ano', 'mes') THEN " + _int("value") + " IS NULL "
    "WHEN column_name = 'promocao' THEN " + _promo("value") + " IS NULL "
    "WHEN column_name IN ('" + "', '".join(_NUMERIC) + "') THEN " + _num("value") + " IS NULL END"
)
COLUMN_PROFILE_SQL = (
    "WITH cells AS (SELECT column_name, value FROM (SELECT " + ", ".join(_RAW_COLUMNS) + " FROM raw_sales) "
    "UNPIVOT INCLUDE NULLS (value FOR column_name IN (" + ", ".join(_RAW_COLUMNS) + "))) "
    "SELECT column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(value) AS BIGINT) AS n_null, "
    f"CAST(count(*) FILTER (WHERE {_BLANK}) AS BIGINT) AS n_blank, "
    f"CAST(count(*) FILTER (WHERE NOT {_BLANK} AND {_PADDED}) AS BIGINT) AS n_padded, "
    "CAST(count(DISTINCT value) AS BIGINT) AS n_distinct, "
    "CASE WHEN column_name IN ('data_venda', 'ano', 'mes', 'promocao', '" + "', '".join(_NUMERIC) + "') "
    f"THEN CAST(count(*) FILTER (WHERE NOT {_BLANK} AND {_UNPARSED}) AS BIGINT) END AS n_unparseable "
    "FROM cells GROUP BY column_name"
)

_LABELS = {
    **{c: _title(c) for c in _TITLE_COLUMNS},
    "categoria": _category("categoria"),
    "unidade": f"upper({_clean('unidade')})",
}
_LABEL_ORDER = ["loja", "bairro_entrega", "canal", "tipo_cliente", "categoria", "produto", "unidade", "fornecedor",
                "forma_pagamento"]
SPELLING_VARIANTS_SQL = (
    "WITH cells AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {_LABELS[c]} AS canonical, {c} AS spelling FROM raw_sales" for c in _LABEL_ORDER
    )
    + "), counts AS (SELECT column_name, canonical, spelling, CAST(count(*) AS BIGINT) AS n_rows FROM cells "
    "GROUP BY ALL) SELECT column_name, canonical, spelling, n_rows, "
    "CAST(count(*) OVER (PARTITION BY column_name, canonical) AS BIGINT) AS n_spellings FROM counts"
)

_ROW_METRICS = METRICS_CTE.replace("FROM latest", "FROM std")
UNREPORTED_DEFECTS_SQL = (
    f"WITH {STANDARDIZED_SALES_CTE}, {_ROW_METRICS}, totals AS (SELECT "
    "count(sale_id) - count(DISTINCT sale_id) AS duplicate_id_rows, "
    "count(*) FILTER (WHERE sale_id IS NULL) AS null_id_rows, "
    "(SELECT count(*) FROM raw_sales) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_sales)) "
    "AS exact_duplicate_rows, "
    "count(*) FILTER (WHERE data_venda IS NOT NULL AND ano IS NOT NULL AND year(data_venda) <> ano) AS year_mismatch, "
    "count(*) FILTER (WHERE data_venda IS NOT NULL AND mes IS NOT NULL AND month(data_venda) <> mes) AS month_mismatch, "
    "count(*) FILTER (WHERE ano IS NULL OR mes IS NULL) AS missing_period, "
    "count(*) FILTER (WHERE abs(lucro_total_in - lucro_total) > 0.01) AS profit_mismatch, "
    "count(*) FILTER (WHERE abs(margem_lucro_in - margem_lucro) > 0.0001) AS margin_mismatch FROM metrics) "
    "SELECT \"check\", CAST(n_rows AS BIGINT) AS n_rows FROM (UNPIVOT totals ON * INTO NAME \"check\" VALUE n_rows)"
)

LATE_ARRIVALS_SQL = (
    f"WITH {STANDARDIZED_SALES_CTE}, d AS (SELECT source_file, landed_at, "
    "date_diff('day', data_venda, CAST(timezone('UTC', landed_at) AS DATE)) AS delay FROM std) "
    "SELECT source_file, max(landed_at) AS landed_at, CAST(count(*) AS BIGINT) AS linhas, "
    "CAST(count(*) FILTER (WHERE delay IS NULL) AS BIGINT) AS linhas_sem_data, "
    "CAST(count(*) FILTER (WHERE delay > 31) AS BIGINT) AS linhas_atrasadas, "
    "CAST(max(delay) AS INTEGER) AS atraso_maximo_dias, "
    "CAST(quantile_disc(delay, 0.5) AS INTEGER) AS atraso_mediano_dias FROM d GROUP BY source_file"
)

_RAW_ROW = "(" + ", ".join(_RAW_COLUMNS) + ")"
REPEATED_SALES_SQL = _PIPELINE + (
    f", raw_ids AS (SELECT *, {_clean('sale_id')} AS id FROM raw_sales) "
    "SELECT g.sale_id, g.linhas, g.versoes, g.arquivos, g.primeiro_landed_at, g.ultimo_landed_at, "
    "c.source_file AS arquivo_vencedor, c.classe AS classe_final FROM ("
    "SELECT id AS sale_id, CAST(count(*) AS BIGINT) AS linhas, "
    f"CAST(count(DISTINCT {_RAW_ROW}) AS BIGINT) AS versoes, "
    "CAST(count(DISTINCT source_file) AS BIGINT) AS arquivos, min(landed_at) AS primeiro_landed_at, "
    "max(landed_at) AS ultimo_landed_at FROM raw_ids WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) g "
    "LEFT JOIN classified c ON c.sale_id = g.sale_id"
)


def _seasonality(column: str, mean_name: str) -> str:
    cents = f"CAST(sum({_dec(column)}) * 100 AS HUGEINT)"
    return (
        f"WITH monthly AS (SELECT ano, mes, {cents} AS cents FROM curated_sales {_VALID} GROUP BY ano, mes), "
        "by_month AS (SELECT mes, count(*) AS n, sum(cents) AS s FROM monthly GROUP BY mes), "
        "everything AS (SELECT sum(n) AS n_all, sum(s) AS s_all FROM by_month) "
        f"SELECT mes, CAST(n AS BIGINT) AS n_periodos, CAST({_half_up_div('s', 'n * 100', 2)} AS DECIMAL(18,2)) "
        f"AS {mean_name}, CAST({_half_up_div('s * n_all', 'n * s_all', 4)} AS DECIMAL(10,4)) AS indice "
        "FROM by_month, everything"
    )
QUERIES["sales_seasonality"] = _seasonality("receita_total", "receita_media")
QUERIES["loss_seasonality"] = _seasonality("perda_quebra_custo", "perda_media")
QUERIES["product_volume_profit_quadrant"] = (
    "SELECT produto, volume_total, lucro_total, pr_volume, pr_lucro, CASE "
    "WHEN pr_volume >= 0.5 AND pr_lucro >= 0.5 THEN 'estrela' WHEN pr_volume >= 0.5 THEN 'volume_alto_lucro_baixo' "
    "WHEN pr_lucro >= 0.5 THEN 'lucro_alto_volume_baixo' ELSE 'baixo_baixo' END AS quadrante FROM ("
    "SELECT *, CAST(percent_rank() OVER (ORDER BY volume_total) AS DOUBLE) AS pr_volume, "
    "CAST(percent_rank() OVER (ORDER BY lucro_total) AS DOUBLE) AS pr_lucro FROM ("
    + _group("produto", f"{_volume()} AS volume_total, {_PROFIT}")
    + "))"
)

# --- further analyses of the curated history ----------------------------------------

QUERIES["payment_method_summary"] = (
    "SELECT forma_pagamento, total_vendas, receita_total, "
    f"{_per_sale('receita_total', 'total_vendas')} AS ticket_medio, "
    f"{_ratio('receita_total', 'sum(receita_total) OVER ()')} AS participacao_receita FROM ("
    + _group("forma_pagamento", f"{_ROWS} AS total_vendas, {_REVENUE}")
    + ")"
)
QUERIES["weekday_sales_profile"] = (
    "SELECT loja, dia_semana, qtd_vendas, receita_total, dias, "
    f"{_per_sale('receita_total', 'dias')} AS receita_media_dia FROM ("
    "SELECT loja, CAST(isodow(data_venda) AS INTEGER) AS dia_semana, CAST(count(*) AS BIGINT) AS qtd_vendas, "
    f"{_REVENUE}, CAST(count(DISTINCT data_venda) AS BIGINT) AS dias FROM curated_sales "
    "WHERE data_venda IS NOT NULL GROUP BY 1, 2)"
)


def _scaled_div(num_units: str, den_units: str, scale: int) -> str:
    return f"CAST({_half_up_div(num_units, den_units, scale)} AS DECIMAL(18,{scale}))"


QUERIES["supplier_cost_trend"] = (
    "WITH m AS (SELECT fornecedor, produto, ano, mes, ano * 12 + mes - 1 AS p, "
    f"{_money('custo_total')} AS custo_total, {_volume()} AS volume_total "
    f"FROM curated_sales {_VALID} GROUP BY fornecedor, produto, ano, mes), "
    "c AS (SELECT *, CASE WHEN volume_total = 0 THEN NULL ELSE "
    + _scaled_div("CAST(custo_total * 100 AS HUGEINT) * 1000", "CAST(volume_total * 1000 AS HUGEINT) * 100", 4)
    + " END AS custo_medio FROM m), "
    "w AS (SELECT *, CASE WHEN lag(p) OVER (PARTITION BY fornecedor, produto ORDER BY p) = p - 1 "
    "THEN lag(custo_medio) OVER (PARTITION BY fornecedor, produto ORDER BY p) END AS anterior FROM c) "
    "SELECT fornecedor, produto, ano, mes, custo_total, volume_total, custo_medio, "
    f"CAST({_half_up_div('CAST((custo_medio - anterior) * 10000 AS HUGEINT)', 'CAST(anterior * 10000 AS HUGEINT)', 4)} "
    "AS DECIMAL(10,4)) AS variacao FROM w"
)

_RECEIPTS = (
    "r AS (SELECT receipt_id, count(*) AS n, sum(CAST(receita_total AS DECIMAL(18,2))) AS receita "
    "FROM purchase_lines GROUP BY 1)"
)
QUERIES["basket_size_by_channel"] = (
    f"WITH {_RECEIPTS} SELECT canal, count(*) AS compras, CAST(sum(n) AS BIGINT) AS linhas, "
    f"{_scaled_div('CAST(sum(n) AS HUGEINT)', 'CAST(count(*) AS HUGEINT)', 2)} AS linhas_por_compra, "
    "quantile_disc(n, 0.5) AS linhas_mediana, max(n) AS maior_compra, "
    "count(*) FILTER (n = 1) AS compras_uma_linha, "
    f"{_scaled_div('CAST(sum(receita) * 100 AS HUGEINT)', 'CAST(count(*) * 100 AS HUGEINT)', 2)} AS receita_por_compra "
    "FROM r LEFT JOIN purchases USING (receipt_id) GROUP BY canal"
)
QUERIES["customer_month_cohorts"] = (
    f"WITH {_RECEIPTS}, p AS (SELECT customer_id, date_trunc('month', data_venda) AS m, "
    "date_trunc('month', min(data_venda) OVER (PARTITION BY customer_id)) AS c, receita "
    "FROM purchases LEFT JOIN r USING (receipt_id) WHERE customer_id IS NOT NULL), "
    "s AS (SELECT c, count(DISTINCT customer_id) AS total FROM p GROUP BY c) "
    "SELECT CAST(c AS DATE) AS coorte, CAST(date_diff('month', c, m) AS INTEGER) AS meses_desde, "
    "any_value(total) AS clientes_coorte, count(DISTINCT customer_id) AS clientes_ativos, "
    f"{_scaled_div('CAST(count(DISTINCT customer_id) AS HUGEINT)', 'CAST(any_value(total) AS HUGEINT)', 4)} AS retencao, "
    "count(*) AS compras, CAST(coalesce(sum(receita), 0) AS DECIMAL(18,2)) AS receita_total "
    "FROM p JOIN s USING (c) GROUP BY c, m"
)
QUERIES["customer_rfm_scores"] = (
    f"WITH {_RECEIPTS}, c AS (SELECT customer_id, max(data_venda) AS ultima_compra, count(*) AS compras, "
    "CAST(coalesce(sum(receita), 0) AS DECIMAL(18,2)) AS receita_total "
    "FROM purchases LEFT JOIN r USING (receipt_id) WHERE customer_id IS NOT NULL GROUP BY 1) "
    "SELECT customer_id, ultima_compra, "
    "CAST((SELECT max(data_venda) FROM purchases) - ultima_compra AS INTEGER) AS dias_desde, compras, receita_total, "
    + ", ".join(
        f"CAST(1 + 5 * (rank() OVER (ORDER BY {measure}) - 1) // count(*) OVER () AS INTEGER) AS {score}"
        for measure, score in (
            ("ultima_compra", "nota_recencia"),
            ("compras", "nota_frequencia"),
            ("receita_total", "nota_valor"),
        )
    )
    + " FROM c"
)
QUERIES["store_sales_gaps"] = (
    "WITH d AS (SELECT DISTINCT loja, data_venda AS dia FROM curated_sales WHERE data_venda IS NOT NULL), "
    "g AS (SELECT loja, lag(dia) OVER (PARTITION BY loja ORDER BY dia) + 1 AS inicio, dia - 1 AS fim FROM d) "
    "SELECT loja, inicio, fim, CAST(fim - inicio + 1 AS INTEGER) AS dias, CAST(fim - inicio + 1 - "
    "(SELECT count(DISTINCT dia) FROM d WHERE dia BETWEEN inicio AND fim) AS INTEGER) AS dias_sem_nenhuma_loja "
    "FROM g WHERE fim >= inicio"
)
QUERIES["products_bought_together"] = (
    "WITH b AS (SELECT DISTINCT receipt_id, produto FROM purchase_lines WHERE produto IS NOT NULL), "
    "c AS (SELECT produto, count(*) AS n FROM b GROUP BY 1), "
    "p AS (SELECT x.produto AS pa, y.produto AS pb, count(*) AS n FROM b x JOIN b y "
    "ON x.receipt_id = y.receipt_id AND x.produto < y.produto GROUP BY 1, 2) "
    "SELECT pa AS produto_a, pb AS produto_b, ca.n AS compras_a, cb.n AS compras_b, p.n AS compras_juntas, "
    "p.n / ca.n AS confianca_ab, p.n / cb.n AS confianca_ba, "
    "p.n * (SELECT count(DISTINCT receipt_id) FROM b) / (ca.n * cb.n) AS lift "
    "FROM p JOIN c ca ON ca.produto = pa JOIN c cb ON cb.produto = pb"
)
_VERSION_ORDER = (
    "data_venda DESC NULLS LAST, landed_at DESC NULLS LAST, receita_total_in DESC NULLS LAST, "
    "source_file DESC NULLS LAST, line_no DESC NULLS LAST"
)
