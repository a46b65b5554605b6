"""Aggregate functions over pre-aggregated counts, which avoid shuffling the raw rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when


def sum_if(condition: Column, column: str) -> Column:
    """Sum `column` over the rows that match the condition, or return 0 if there are none."""
    return coalesce(F.sum(when(condition, col(column))), lit(0))


def most_frequent(value: Column, count_column: str) -> Column:
    """Return the non-null value with the highest count, breaking ties by the smallest value.

    Expects one row per value in the group.
    """
    sort_key = struct((-col(count_column)).alias("rank"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]
