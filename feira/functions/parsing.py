"""Lenient parsers for numbers, dates, periods and flags typed by hand.

Spark 4 runs with ANSI mode on, where a plain cast of dirty text throws. All
parsers here use the ``try_`` forms and shape checks, so a value that cannot be
read becomes NULL and the outcome never depends on the session's ANSI or
datetime-parser settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feira.functions.text import clean_text, fold_accents

# Promotion tokens (upper case, accents folded) read as true and as false.
PROMO_TRUE = ["1", "TRUE", "SIM", "S", "YES", "Y"]
PROMO_FALSE = ["0", "FALSE", "NAO", "N"]

# Shapes accepted for the sale date; `\z` anchors at the very end of the text.
BR_DATE = r"^\d{2}/\d{2}/\d{4}\z"
# yyyy, yyyy-M, yyyy-M-d, or yyyy-M-d followed by 'T' or a space and anything.
LOOSE_DATE = r"(?s)^\d{4}(?:-\d{1,2}(?:-\d{1,2}(?:[T ].*)?)?)?\z"
# What is dropped from a number after its commas have become points.
NOT_NUMERIC = r"[^0-9.\-]"
LENIENT_INT = r"^([+-]?\d+)(?:\.\d+)?\z"


def parse_locale_number(c: Column) -> Column:
    """Read a Brazilian-formatted number typed as text.

    Commas become decimal points, then everything but digits, '.' and '-' is
    dropped (currency, spaces, units, '%'), and the rest is read as a double.
    Thousands separators are not understood: '1.234,56' is NULL and '1.234'
    is 1.234.
    """
    text = F.replace(c, F.lit(","), F.lit("."))
    # Most numbers hold nothing to drop, and a search costs less than a replacement.
    digits = F.when(text.rlike(NOT_NUMERIC), F.regexp_replace(text, NOT_NUMERIC, "")).otherwise(text)
    return digits.try_cast("double")


def parse_lenient_int(c: Column) -> Column:
    """Integer part of a space-trimmed, optionally signed decimal; else NULL."""
    whole = F.regexp_extract(F.trim(c), LENIENT_INT, 1)
    return F.nullif(whole, F.lit("")).try_cast("int")


def parse_sale_date(c: Column) -> Column:
    """Parse a sale date from raw text (cleaned first); see `parse_clean_sale_date`."""
    return parse_clean_sale_date(clean_text(c))


def parse_clean_sale_date(t: Column) -> Column:
    """Parse a sale date from its clean text.

    First a valid ``yyyy-MM-dd``, then a valid ``dd/MM/yyyy``, then the loose ISO
    shapes ``yyyy``, ``yyyy-M``, ``yyyy-M-d`` and ``yyyy-M-d`` followed by 'T' or a
    space and anything, with missing parts taken as 1. Anything else is NULL.
    Spark's cast reads all the ISO shapes; the pattern keeps out the others it knows,
    such as signed or longer years.
    """
    return F.when(t.rlike(LOOSE_DATE), t.try_cast("date")).when(t.rlike(BR_DATE), F.try_to_date(t, "dd/MM/yyyy"))


def parse_promo_flag(c: Column) -> Column:
    """Promotion flag from raw text (cleaned first); see `parse_clean_promo_flag`."""
    return parse_clean_promo_flag(clean_text(c))


def parse_clean_promo_flag(t: Column) -> Column:
    """Promotion flag from clean text: NULL is 0, yes/no tokens map to 1/0, else read as an integer."""
    key = fold_accents(F.upper(t))
    return (
        F.when(t.isNull(), F.lit(0))
        .when(F.array_contains(F.lit(PROMO_TRUE), key), F.lit(1))
        .when(F.array_contains(F.lit(PROMO_FALSE), key), F.lit(0))
        .otherwise(parse_lenient_int(t))
    )
