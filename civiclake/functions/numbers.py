"""Exact integer arithmetic that avoids floating-point precision loss."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, when


def div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def widen_integer(number: Column) -> Column:
    """Cast an integer to `decimal(38,0)` for sums and products that would overflow 64 bits."""
    return number.cast("decimal(38,0)")


def rounded_mean(total: Column, count: Column) -> Column:
    """Return `total / count` rounded half up to two decimals. Expects non-negative integers."""
    return when(
        count > 0,
        div(widen_integer(total) * 200 + count, widen_integer(count) * 2) / 100,
    )
