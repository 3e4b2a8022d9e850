"""Exact money, volume and ratio arithmetic for aggregates.

Row values are doubles already rounded to 2 (money) or 4 (margin) places, so
reading them as decimals loses nothing and makes sums exact and independent of
row order. Ratios divide decimals carried at 18 or more places and are rounded
half-up once, when cast to the output scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from feira.schemas import MONEY, RATIO, VOLUME

# Row-level decimal types used before summing.
ROW_MONEY = DecimalType(28, 2)
ROW_MARGIN = DecimalType(18, 4)
ROW_QUANTITY = DecimalType(24, 6)
COUNT = DecimalType(20, 0)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money column read as 2-place decimals, as decimal(18,2).

    NULL if the total, or a single mistyped amount, is too large for the type: the
    group stays visible and the report does not stop.
    """
    exact = col(c).try_cast(ROW_MONEY)
    return F.when(F.count(exact) == F.count(col(c)), F.sum(exact)).try_cast(MONEY)


def volume_sum(c: str | Column) -> Column:
    """Exact sum of quantities, rounded half-up to 3 places.

    NULL if the total, or a single mistyped quantity, is too large for the type, as in `money_sum`.
    """
    exact = col(c).try_cast(ROW_QUANTITY)
    return F.when(F.count(exact) == F.count(col(c)), F.sum(exact)).try_cast(VOLUME)


def mean_margin(c: str | Column = "margem_lucro") -> Column:
    """Unweighted mean of the non-null row margins, half-up to 4 places; NULL if none."""
    x = col(c)
    total = F.sum(x.cast(ROW_MARGIN)).cast(DecimalType(28, 4))
    return F.try_divide(total, F.count(x).cast(COUNT)).try_cast(RATIO)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num ÷ den for decimal money values, half-up to 4 places; NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast(MONEY), col(den).cast(MONEY)).try_cast(RATIO)


def count_ratio(num: str | Column, den: str | Column) -> Column:
    """num ÷ den for counts, exact, half-up to 4 places; NULL when den is 0."""
    return F.try_divide(col(num).cast(COUNT), col(den).cast(COUNT)).try_cast(RATIO)


def per_sale(amount: str | Column, count: str | Column) -> Column:
    """Money per sale (average ticket), half-up to 2 places; NULL when count is 0."""
    return F.try_divide(col(amount).cast(MONEY), col(count).cast(COUNT)).try_cast(MONEY)
