"""Exact integer arithmetic for counts, ratios and page numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, when

from tertulia.functions.logic import ColumnOrName, as_column

WIDE_INTEGER = "decimal(32, 0)"


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Compute ``value // divisor`` without casting to double. Supports negative values."""
    value = as_column(value)
    return call_function("div", value - pmod(value, divisor), lit(divisor))


def ceil_div(value: ColumnOrName, divisor: int) -> Column:
    return floor_div(as_column(value) + (divisor - 1), divisor)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide an integer by a count, to two decimal places; null if the count is zero.

    Rounds half away from zero. Uses integer arithmetic because doubles cannot represent most ties
    exactly (201/200 evaluates to just under 1.005).
    """
    dividend = as_column(numerator).cast(WIDE_INTEGER)
    divisor = as_column(denominator).cast(WIDE_INTEGER)
    rounding_offset = when(dividend < 0, -divisor).otherwise(divisor)
    return when(
        divisor > 0,
        call_function("div", dividend * 200 + rounding_offset, divisor * 2) / 100,
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, to two decimals; null if ``total`` is zero."""
    return ratio(as_column(part) * 100, total)
