"""Exact arithmetic for money and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, nullif, when

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", dividend, divisor)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of ``amount``, or 0 if there are no non-null values."""
    return coalesce_zero(F.sum(amount)).cast(MONEY_TOTAL)


def rounded_ratio(dividend: Column, count: Column, digits: int) -> Column:
    """Return ``dividend / count`` rounded half up, or null if ``count`` is 0.

    Integer division avoids the double rounding that decimal division would introduce, so a ratio
    just below a rounding midpoint still rounds down, however large the count.
    """
    scale = 10**digits
    scaled = integer_divide(
        F.abs(dividend) * (2 * scale) + count, nullif(count * 2, lit(0))
    )
    return when(dividend < 0, -scaled).otherwise(scaled).cast("decimal(19,0)") / scale


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` to one decimal, or null if ``total`` is 0."""
    return rounded_ratio(part * 100, total, 1).cast("decimal(4,1)")


def mean_money(total: Column, count: Column) -> Column:
    """Return the mean amount rounded to cents, or 0 if there are no amounts."""
    return coalesce_zero(rounded_ratio(total, count, 2)).cast(MONEY)


def page_count(row_count: Column, page_size: Column) -> Column:
    """Return the number of pages needed for ``row_count`` rows at ``page_size`` rows per page."""
    return integer_divide(row_count + page_size - 1, page_size)
