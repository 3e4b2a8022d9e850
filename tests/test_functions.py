"""Column cleaners and parsers, one case per documented behaviour plus odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feira.functions.parsing import parse_lenient_int, parse_locale_number, parse_promo_flag, parse_sale_date
from feira.functions.text import blank_to_null, clean_category, clean_text, fold_accents, title_text, upper_text


def apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


def test_blank_to_null(spark):
    assert apply(spark, blank_to_null, [None, "", "  ", " a "]) == [None, None, None, "a"]


def test_clean_text_collapses_whitespace_but_keeps_nbsp(spark):
    got = apply(spark, clean_text, [" a  b ", "a\tb", "\t", "a b", "x\r\n y"])
    assert got == ["a b", "a b", " ", "a b", "x y"]


def test_upper_and_title(spark):
    assert apply(spark, upper_text, [" kg", "maço"]) == ["KG", "MAÇO"]
    got = apply(spark, title_text, ["PF", "COUVE-FLOR", "pão de açúcar", None])
    assert got == ["Pf", "Couve-flor", "Pão De Açúcar", None]


def test_fold_accents_only_the_listed_letters(spark):
    assert apply(spark, fold_accents, ["AÇÚCAR", "Ñ", "ã"]) == ["ACUCAR", "Ñ", "ã"]


def test_category(spark):
    got = apply(spark, clean_category, ["frutas", "FRÚTA", "frutos do mar", "LEGUMES", "verde", "GRÃOS", " ", None])
    assert got == ["Fruta", "Fruta", "Fruta", "Legume", "Verdura", "Grãos", None, None]


def test_promo_flag(spark):
    values = ["sim", "Y", "true", "não", "n", "", None, "no", "talvez", "2", "1.0", " S "]
    assert apply(spark, parse_promo_flag, values) == [1, 1, 1, 0, 0, 0, 0, None, None, 2, 1, 1]


def test_locale_number(spark):
    values = ["R$ 4,99", "-3", "2,5 kg", "1.234", "1e3", "1.234,56", "abc", "", "37,45%", None, "(5,00)"]
    assert apply(spark, parse_locale_number, values) == [4.99, -3.0, 2.5, 1.234, 13.0, None, None, None, 37.45, None, 5.0]


def test_lenient_int(spark):
    values = ["03", " 3 ", "3.7", "13", "marco", "2025.0", "-2", "+4", None, "1e3"]
    assert apply(spark, parse_lenient_int, values) == [3, 3, 3, 13, None, 2025, -2, 4, None, None]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-03-15", dt.date(2025, 3, 15)),
        ("15/03/2025", dt.date(2025, 3, 15)),
        ("2025-03-15T10:00:00", dt.date(2025, 3, 15)),
        ("2025-3-5", dt.date(2025, 3, 5)),
        ("2025", dt.date(2025, 1, 1)),
        ("2025-03-15 extra", dt.date(2025, 3, 15)),
        (" 2025-03-15 ", dt.date(2025, 3, 15)),
        ("31/02/2025", None),
        ("5/3/2025", None),
        ("2025/03/15", None),
        ("15-03-2025", None),
        ("20250315", None),
        ("2025-13", None),
        ("ontem", None),
        ("", None),
        (None, None),
    ],
)
def test_sale_date(spark, text, expected):
    assert apply(spark, parse_sale_date, [text]) == [expected]


def test_parsers_do_not_depend_on_ansi_mode(spark):
    values = ["31/02/2025", "abc", "2025-02-30", "1.234,56"]
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = []
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results.append((apply(spark, parse_sale_date, values), apply(spark, parse_locale_number, values)))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


@pytest.mark.parametrize("text", ["2025T", "2025-03 x", "2025 extra", "2025-3T10"])
def test_suffix_only_after_a_full_date(spark, text):
    assert apply(spark, parse_sale_date, [text]) == [None]
