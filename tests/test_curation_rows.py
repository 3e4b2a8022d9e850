"""Row-level behaviour of the curation: metrics, rules, dedup order and routing."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from salesrows import raw_rows

from feira.operators.gold import channel_client_summary, sales_summary
from feira.operators.dashboards import monthly_growth
from feira.functions.parsing import NOT_NUMERIC
from feira.operators.rules import RunStamp, route_clean
from feira.operators.standardize import standardize_sales
from feira.plans.curation import STAGED_COLUMNS, classified_sales, sales_of_class
from feira.plans.history import clean_batch


def classify_one(spark, change):
    row = classified_sales(raw_rows(spark, change)).collect()
    assert len(row) == 1
    return row[0]


def test_valid_row_is_clean(spark):
    r = classify_one(spark, {})
    assert (r.classe, r.receita_total, r.custo_total, r.lucro_total, r.margem_lucro) == ("clean", 10.0, 6.0, 3.0, 0.3)


@pytest.mark.parametrize(
    "change, classe, margin, flags",
    [
        ({"perda_quebra_custo": None}, "clean", 0.4, []),
        ({"perda_quebra_custo": "4"}, "clean", 0.0, []),
        ({"perda_quebra_custo": "-6"}, "clean", 1.0, []),
        ({"perda_quebra_custo": "5"}, "flagged", -0.1, ["flag_margem_fora_faixa"]),
        ({"perda_quebra_custo": "-7"}, "flagged", 1.1, ["flag_margem_fora_faixa"]),
        ({"preco_venda_unitario": "3", "perda_quebra_custo": "0"}, "flagged", 0.0, ["flag_preco_menor_igual_custo"]),
        ({"receita_total": "10.01"}, "clean", 0.3, []),
        ({"receita_total": "10.02"}, "flagged", 0.3, ["flag_receita_diverge"]),
        ({"custo_total": "R$ 6,50"}, "flagged", 0.3, ["flag_custo_diverge"]),
        ({"lucro_total": "999"}, "clean", 0.3, []),
        ({"fornecedor": "  "}, "flagged", 0.3, ["flag_fornecedor_vazio"]),
    ],
)
def test_row_cases(spark, change, classe, margin, flags):
    r = classify_one(spark, change)
    assert r.classe == classe
    assert r.margem_lucro == margin
    fired = [f for f in r.asDict() if f.startswith("flag_") and r[f]]
    assert fired == flags


def test_tolerance_is_compared_in_double(spark):
    r = classify_one(spark, {"preco_venda_unitario": "50", "quantidade": "2", "receita_total": "100.01"})
    assert r.flag_receita_diverge is True


def test_tiny_quantity_gives_zero_revenue_and_null_margin(spark):
    r = classify_one(spark, {"quantidade": "0.0001", "perda_quebra_custo": "0"})
    assert (r.classe, r.receita_total, r.margem_lucro) == ("clean", 0.0, None)


def test_half_cent_rounds_on_the_double(spark):
    r = classify_one(spark, {"quantidade": "1.5", "preco_venda_unitario": "0.29", "custo_unitario": "0.10",
                             "perda_quebra_custo": "0"})
    assert r.receita_total == 0.43


@pytest.mark.parametrize(
    "change, reason",
    [
        ({"sale_id": "  "}, "sale_id_vazio"),
        ({"data_venda": "31/02/2025"}, "data_invalida"),
        ({"data_venda": None, "quantidade": "0"}, "data_invalida"),
        ({"quantidade": "0", "custo_unitario": "0", "preco_venda_unitario": "0"}, "quantidade_invalida"),
        ({"quantidade": "abc"}, "quantidade_invalida"),
        ({"custo_unitario": "0"}, "custo_invalido"),
        ({"preco_venda_unitario": "1.234,56"}, "preco_invalido"),
    ],
)
def test_rejections(spark, change, reason):
    r = classify_one(spark, change)
    assert (r.classe, r.motivo_rejeicao) == ("rejected", reason)


def test_dated_version_beats_undated(spark):
    raw = raw_rows(spark, {"data_venda": None, "quantidade": "9"}, {"quantidade": "2"})
    rows = classified_sales(raw).collect()
    assert len(rows) == 1 and rows[0].quantidade == 2.0


def test_newer_invalid_version_beats_older_valid(spark):
    raw = raw_rows(spark, {"data_venda": "2025-03-15"}, {"data_venda": "2025-03-16", "quantidade": "0"})
    rows = classified_sales(raw).collect()
    assert [(r.classe, r.motivo_rejeicao) for r in rows] == [("rejected", "quantidade_invalida")]


def test_null_ids_collapse_to_one_survivor(spark):
    raw = raw_rows(spark, {"sale_id": None}, {"sale_id": ""}, {"sale_id": "   ", "data_venda": "2025-03-20"})
    rows = classified_sales(raw).collect()
    assert len(rows) == 1 and rows[0].data_venda == dt.date(2025, 3, 20)


def test_winner_does_not_depend_on_input_order(spark):
    a = {"loja": "Loja A", "receita_total": "10", "line_no": 2}
    b = {"loja": "Loja B", "receita_total": "10", "line_no": 3}
    first = classified_sales(raw_rows(spark, a, b)).collect()[0].loja
    second = classified_sales(raw_rows(spark, b, a).repartition(3)).collect()[0].loja
    assert first == second == "Loja B"


def test_mean_margin_is_unweighted_and_ticket_exact(spark):
    raw = raw_rows(
        spark,
        {"sale_id": "A", "perda_quebra_custo": "1"},
        {"sale_id": "B", "quantidade": "10", "custo_unitario": "9", "preco_venda_unitario": "10",
         "perda_quebra_custo": "0"},
    )
    clean = route_clean(classified_sales(raw), RunStamp.of(2025, 1, 1))
    g1 = sales_summary(clean).collect()[0]
    assert str(g1.margem_media) == "0.2000"
    g3 = channel_client_summary(clean).collect()[0]
    assert str(g3.ticket_medio) == "55.00"


def test_growth_is_null_across_a_gap_month(spark):
    raw = raw_rows(spark, {"sale_id": "J", "mes": "1"}, {"sale_id": "M", "mes": "3"})
    clean = route_clean(classified_sales(raw), RunStamp.of(2025, 1, 1))
    growth = monthly_growth(clean).orderBy("mes").collect()
    assert [(g.mes, g.crescimento) for g in growth] == [(1, None), (3, None)]


def test_run_stamp_is_utc_whatever_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        clean = route_clean(classified_sales(raw_rows(spark, {})), RunStamp.of(2025, 1, 1))
        row = clean.select(F.unix_seconds("processed_at").alias("s"), "run_id").collect()[0]
        assert (row.s, row.run_id) == (1735689600, "20250101_000000")
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_generated_methods_are_short_enough_for_the_jvm_to_compile(spark, capsys):
    standardize_sales(raw_rows(spark, {})).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_choosing_clean_sales_parses_no_number_again(spark, capsys):
    clean_batch(raw_rows(spark, {})).explain()
    plan = capsys.readouterr().out
    filters = [line for line in plan.splitlines() if re.match(r"\W*Filter ", line)]
    assert NOT_NUMERIC in plan and filters and not any(NOT_NUMERIC in line for line in filters)


def test_each_class_holds_the_latest_versions_only(spark):
    versions = [
        {"sale_id": sale, "data_venda": f"2025-03-0{i + 1}", **change}
        for sale, order in {"A": "cfr", "B": "frc", "C": "rcf", "D": "c", None: "cr"}.items()
        for i, kind in enumerate(order)
        for change in [{"c": {}, "f": {"fornecedor": None}, "r": {"quantidade": "0"}}[kind]]
    ]
    raw = raw_rows(spark, *versions)
    expected = classified_sales(raw).select(*STAGED_COLUMNS)
    for classe, ids in {"clean": {"B", "D"}, "flagged": {"C"}, "rejected": {"A", None}}.items():
        got = sales_of_class(raw, classe, STAGED_COLUMNS).select(*STAGED_COLUMNS).collect()
        assert {r.sale_id for r in got} == ids
        assert sorted(got, key=str) == sorted(expected.where(F.col("classe") == classe).collect(), key=str)
