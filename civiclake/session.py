"""Spark session configuration and helpers for running independent actions concurrently."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Tuning defaults, applied only when the session has no explicit value.
SETTINGS = {
    # Optimize skewed joins even when this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, this encoding has statistics for timestamp predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Pack more small landing files into each task, and read small tables with more splits.
    "spark.sql.files.openCostInBytes": "1m",
    # Cap file listing overhead: the default uses one task, and one task result, per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # The JVM's case mappings have an ASCII fast path; staging title-cases 29 columns.
    "spark.sql.icu.caseMappings.enabled": "false",
    # The JIT skips methods above this size, which a fused 44-column projection exceeds.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# These take effect only at application startup.
LAUNCH_SETTINGS = {
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Capturing the Python call site of every column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC, as assumed by portal timestamps and calendar periods."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC and apply tuning defaults. Tuning never changes results."""
    use_utc(spark)
    for key, value in SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def tuned(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any `SETTINGS` that the session has not set, and unset them on exit.

    Jobs that write wide tables use this to perform equally well in externally created sessions.
    """
    unset_keys = [key for key in SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Return a configured session; master and resources come from `spark-submit` or `options`."""
    builder = SparkSession.builder.appName("civiclake")
    return configure(
        builder.config(map={**LAUNCH_SETTINGS, **(options or {})}).getOrCreate()
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently so that small jobs do not leave cores idle."""
    return list(iter_parallel_results(spark, actions, len(actions)))


def iter_parallel_results(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int
) -> Iterator[T]:
    """Run up to `max_workers` actions at a time, yielding results in order until one fails."""
    futures = deque()
    with ThreadPoolExecutor(max_workers) as pool:
        for action in actions:
            futures.append(pool.submit(inheritable_thread_target(spark)(action)))
            if len(futures) == max_workers:
                yield futures.popleft().result()
        yield from (future.result() for future in futures)
