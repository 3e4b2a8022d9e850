"""Parsers agree with plain-Python readings of the same rules on random text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feira.functions.parsing import parse_lenient_int, parse_locale_number, parse_sale_date

NUMBER_TEXT = st.text(alphabet="0123456789.,- R$kg%e\t", max_size=12)
INT_TEXT = st.text(alphabet="0123456789.+- a", max_size=8)
DATE_TEXT = st.one_of(
    st.text(alphabet="0123456789-/T :", max_size=22),
    st.builds(lambda d: d.isoformat(), st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 1, 1))),
    st.builds(lambda d: d.strftime("%d/%m/%Y"), st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 1, 1))),
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", st.integers(1000, 9999), st.integers(0, 14), st.integers(0, 33)),
)


def expected_number(text):
    digits = re.sub(r"[^0-9.\-]", "", text.replace(",", "."))
    try:
        return float(digits)
    except ValueError:
        return None


def expected_int(text):
    match = re.fullmatch(r"([+-]?\d+)(?:\.\d+)?", text.strip(" "))
    if not match:
        return None
    value = int(match.group(1))
    return value if -(2**31) <= value < 2**31 else None


# Spark's proleptic calendar has a year 0, which Python dates cannot hold; such
# inputs are left out of the comparison.
YEAR_ZERO = object()


def valid_date(y, m, d):
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def expected_date(text):
    t = re.sub(r"[ \t\n\x0b\f\r]+", " ", text.strip(" "))
    if re.fullmatch(r"\d{2}/\d{2}/\d{4}", t):
        day, month, year = map(int, t.split("/"))
        found = valid_date(year, month, day)
        if found:
            return found
    match = re.fullmatch(r"(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[T ].*)?)?)?", t, re.S)
    if not match:
        return None
    if int(match.group(1)) == 0:
        return YEAR_ZERO
    year, month, day = int(match.group(1)), int(match.group(2) or 1), int(match.group(3) or 1)
    return valid_date(year, month, day)


def run(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


@settings(max_examples=5, deadline=None)
@given(st.lists(NUMBER_TEXT, min_size=50, max_size=120))
def test_locale_numbers(spark, values):
    assert run(spark, parse_locale_number, values) == [expected_number(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(INT_TEXT, min_size=50, max_size=120))
def test_lenient_ints(spark, values):
    assert run(spark, parse_lenient_int, values) == [expected_int(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(DATE_TEXT, min_size=50, max_size=120))
def test_sale_dates(spark, values):
    got = run(spark, lambda c: parse_sale_date(c).cast("string"), values)
    expected = [e if e is YEAR_ZERO or e is None else e.isoformat() for e in (expected_date(v) for v in values)]
    assert [g for g, e in zip(got, expected) if e is not YEAR_ZERO] == [e for e in expected if e is not YEAR_ZERO]


TEXT = st.text(alphabet=" \t\r\nabcÁãÇç -1S0NãoSIMnY ", max_size=10)
FOLD = str.maketrans("ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇ", "AAAAAEEEEIIIIOOOOOUUUUC")


def expected_clean(text):
    if text is None:
        return None
    stripped = text.strip(" ")
    return None if stripped == "" else re.sub(r"[ \t\n\x0b\f\r]+", " ", stripped)


def expected_promo(text):
    t = expected_clean(text)
    if t is None:
        return 0
    key = t.upper().translate(FOLD)
    if key in ("1", "TRUE", "SIM", "S", "YES", "Y"):
        return 1
    if key in ("0", "FALSE", "NAO", "N"):
        return 0
    return expected_int(t)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=50, max_size=120))
def test_clean_text_and_promo_flag(spark, values):
    from feira.functions.parsing import parse_promo_flag
    from feira.functions.text import clean_text

    assert run(spark, clean_text, values) == [expected_clean(v) for v in values]
    assert run(spark, parse_promo_flag, values) == [expected_promo(v) for v in values]
