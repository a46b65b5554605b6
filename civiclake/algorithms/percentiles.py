"""Exact percentiles of integers, without sorting a group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, shiftright, when

from civiclake.algorithms.frames import select_with_barrier
from civiclake.algorithms.joins import lookup_join
from civiclake.functions.numbers import div


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    bucket_bits: int = 14,
) -> DataFrame:
    """Return each group's `count` of non-null values and one column per named percentile.

    Uses the nearest-rank method: the value at ascending rank `ceil(percent * count / 100)`. A
    histogram with buckets of width `2 ** bucket_bits` locates the bucket containing that rank, and
    only the distinct values in that bucket are sorted.
    """
    counts = (
        select_with_barrier(df, *keys, col(value_column).alias("value"))
        .filter(col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg(count("*").alias("rows"))
    )
    counts = select_with_barrier(
        counts, "*", shiftright("value", bucket_bits).alias("band")
    )

    window = Window.partitionBy(*keys)
    histogram = counts.groupBy(*keys, "band").agg(F.sum("rows").alias("band_rows"))
    target_buckets = (
        histogram.withColumns(
            {
                "count": F.sum("band_rows").over(window),
                "before": F.sum("band_rows").over(window.orderBy("band"))
                - col("band_rows"),
            }
        )
        .withColumn("percent", explode(lit(sorted(set(percentiles.values())))))
        .withColumn(
            "place", div(col("percent") * col("count") + 99, 100) - col("before")
        )
        .filter(col("place").between(1, col("band_rows")))
        .select(*keys, "band", "percent", "place", "count")
    )

    bucket_window = Window.partitionBy(*keys, "percent").orderBy("value")
    candidates = (
        lookup_join(counts, target_buckets, [*keys, "band"], "inner")
        .withColumn("through", F.sum("rows").over(bucket_window))
        .filter(col("through") >= col("place"))
    )
    return candidates.groupBy(*keys).agg(
        F.max("count").alias("count"),
        *(
            F.min(when(col("percent") == percent, col("value"))).alias(name)
            for name, percent in percentiles.items()
        ),
    )
