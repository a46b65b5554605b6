"""Window calculations over groups that may be too large for a single task."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from civiclake.algorithms.joins import lookup_join
from civiclake.storage import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class WindowScan:
    """A window calculation that can be split across range partitions (slices).

    `within` computes the partition-local result. `summary` aggregates a partition given its sort
    key, `across` derives the carry-over from the other partitions' summaries, and `merge` combines
    the local result with that carry-over.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column] = coalesce


def lag_scan(*columns: str) -> WindowScan:
    """Build a scan for the previous row's columns as a struct; null in the first row."""
    value = struct(*columns)
    return WindowScan(
        within=lambda window: lag(value).over(window),
        summary=lambda sort_key: max_by(value, sort_key),
        across=lambda last_value, window: lag(last_value).over(window),
    )


def lead_scan(*columns: str) -> WindowScan:
    """Build a scan for the next row's columns as a struct; null in the last row."""
    value = struct(*columns)
    return WindowScan(
        within=lambda window: lead(value).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
        across=lambda first_value, window: lead(first_value).over(window),
    )


def row_number_scan() -> WindowScan:
    """Build a scan for the 1-based row number within each group."""
    return WindowScan(
        within=lambda window: F.row_number().over(window).cast("bigint"),
        summary=lambda sort_key: count("*"),
        across=lambda row_count, window: F.sum(row_count).over(_preceding_rows(window)),
        merge=lambda row_number, offset: row_number + coalesce(offset, lit(0)),
    )


def preceding_max_scan(column: str) -> WindowScan:
    """Build a scan for the column's maximum over all preceding rows; null in the first row."""
    return WindowScan(
        within=lambda window: F.max(column).over(_preceding_rows(window)),
        summary=lambda sort_key: F.max(column),
        across=lambda partition_max, window: F.max(partition_max).over(
            _preceding_rows(window)
        ),
        merge=greatest,
    )


@dataclass(frozen=True)
class RangePartitionedWindow:
    """A window grouped by `keys` and sorted by `order`, where only identical rows may tie.

    Call `prepare` once, then `scan` as often as needed. Rows are split into evenly sized range
    partitions regardless of group size, and each partition's result is combined with the
    carry-over from the partitions before or after it.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]

    def prepare(self, df: DataFrame) -> DataFrame:
        """Deduplicate and range-partition the rows."""
        ranges = df.distinct().repartitionByRange(*self.keys, *self.order)
        # Range boundaries are sampled, so materialize the result to keep them stable.
        partitioned = materialize(ranges.withColumn(_SLICE, spark_partition_id()))

        # Only a partition's first and last groups can span partitions and need a partition ID.
        slice_key = struct(*self._pieces)
        bounds = array_distinct(array(F.min(slice_key), F.max(slice_key))).alias(
            "outer"
        )
        boundary_groups = (
            partitioned.groupBy(_SLICE)
            .agg(bounds)
            .select(inline("outer"), lit(True).alias("_cut"))
        )
        flagged = lookup_join(partitioned, broadcast(boundary_groups), self._pieces)
        return flagged.withColumn(_SLICE, when(col("_cut"), col(_SLICE))).drop("_cut")

    def scan(self, df: DataFrame, **scans: WindowScan) -> DataFrame:
        """Add one column per scan to the output of `prepare`, which may be filtered or extended."""
        # Each partition has at most two summaries, which bounds the window and broadcast sizes.
        summaries = (
            df.filter(col(_SLICE).isNotNull())
            .groupBy(*self._pieces)
            .agg(
                *(
                    scan.summary(struct(*self.order)).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry_over = [
            scan.across(col(name), slice_window).alias(name)
            for name, scan in scans.items()
        ]
        corrections = summaries.select(
            *self._pieces, struct(*carry_over).alias("_carried")
        )

        local_window = Window.partitionBy(*self._pieces).orderBy(*self.order)
        merged_columns = {
            name: scan.merge(scan.within(local_window), col("_carried")[name])
            for name, scan in scans.items()
        }
        joined = lookup_join(df, broadcast(corrections), self._pieces)
        return joined.withColumns(merged_columns).drop("_carried")

    @property
    def _pieces(self) -> tuple[str, ...]:
        return (*self.keys, _SLICE)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
