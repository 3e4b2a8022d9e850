"""Text cleaners for the descriptive columns of a sales export.

Every function maps a Column to a Column built from Spark built-ins, so the work
stays inside whole-stage code generation. NULL in gives NULL out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace characters collapsed by the cleaners: space, tab, LF, VT, FF, CR.
# Non-breaking spaces are deliberately not whitespace here.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"

# Accented upper-case letters folded to ASCII when matching labels, and their base letters.
ACCENTED_UPPER = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇ"
ACCENT_BASE = "AAAAAEEEEIIIIOOOOOUUUUC"

# Category prefixes (after upper case and accent folding) and the label each maps to.
CATEGORY_PREFIXES = [("FRUT", "Fruta"), ("LEGUM", "Legume"), ("VERD", "Verdura")]


def blank_to_null(c: Column) -> Column:
    """Strip outer U+0020 spaces; an empty result becomes NULL."""
    return F.nullif(F.trim(c), F.lit(""))


def clean_text(c: Column) -> Column:
    """blank_to_null, then every whitespace run becomes a single space."""
    return F.regexp_replace(blank_to_null(c), WHITESPACE_RUN, " ")


def upper_text(c: Column) -> Column:
    """Clean text in upper case (units of measure)."""
    return F.upper(clean_text(c))


def title_text(c: Column) -> Column:
    """Clean text in title case: lower case, then upper case after each space.

    Hyphenated words and acronyms are not special: ``COUVE-FLOR`` becomes
    ``Couve-flor`` and ``PF`` becomes ``Pf``.
    """
    return F.initcap(clean_text(c))


def fold_accents(c: Column) -> Column:
    """Map accented upper-case Portuguese letters to their base letter (matching only)."""
    return F.translate(c, ACCENTED_UPPER, ACCENT_BASE)


def clean_category(c: Column) -> Column:
    """Map category spellings onto the three produce families, else title case."""
    return category_of_clean(clean_text(c))


def category_of_clean(t: Column) -> Column:
    """`clean_category` of text that is already clean."""
    key = fold_accents(F.upper(t))
    out = None
    for prefix, label in CATEGORY_PREFIXES:
        cond = key.startswith(prefix)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.initcap(t))
