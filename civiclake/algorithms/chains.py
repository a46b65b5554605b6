"""Reachability over forward pointers from position 0, such as a chain of pagination offsets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    try_add,
    when,
)

from civiclake.algorithms.joins import lookup_join
from civiclake.storage import materialize, materialize_with_count


def filter_reachable_steps(steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the steps that are reachable from position 0 of their group.

    `steps` has one row per group and `position`, whose `successor` is a greater position or null.
    It is read several times, so materialize it first. No group is collected into a single task.
    If a chain changes stride, the number of iterations is logarithmic in its remaining length.
    """
    step_keys = [*keys, "position"]
    position = col("position")
    stride = col("stride")
    edges = steps.filter(col("successor").isNotNull()).select(*step_keys, "successor")

    # Fast path: most chains keep their initial stride, and that prefix needs no iteration.
    strides = edges.filter(position == 0).select(
        *keys, col("successor").alias("stride")
    )
    fixed_stride_edges = lookup_join(edges, strides, keys, "inner").filter(
        col("successor") == try_add(position, stride)
    )
    gaps = find_first_gap(fixed_stride_edges, [*keys, "stride"], "position", stride)
    in_prefix = position.between(0, coalesce("gap", position)) & (
        position % stride == 0
    )
    prefix = lookup_join(steps, gaps, keys).filter((position == 0) | in_prefix)
    prefix = materialize(
        prefix.select(*step_keys, (position == col("gap")).alias("is_end"))
    )

    # Pointer doubling past the prefix: n reached positions and n-step edges yield n more.
    reached = prefix.filter("is_end").select(*step_keys)
    while True:
        successors = (
            reached.join(edges, step_keys).select(*keys, "successor").toDF(*step_keys)
        )
        newly_reached, count = materialize_with_count(successors)
        if not count:
            return steps.join(
                prefix.select(*step_keys).union(reached), step_keys, "left_semi"
            )
        reached = reached.union(newly_reached)
        next_edges = edges.toDF(*keys, "successor", "further")
        two_hop_edges = lookup_join(edges, next_edges, [*keys, "successor"], "inner")
        edges = materialize(
            two_hop_edges.select(*step_keys, col("further").alias("successor"))
        )


def find_first_gap(
    df: DataFrame, keys: Sequence[str], position: str, stride: Column
) -> DataFrame:
    """Return each group's row `count` and `gap`, its first missing multiple of `stride` from 0."""

    def make_marker(offset: Column, present: int) -> Column:
        return struct(offset.cast("bigint").alias("at"), lit(present).alias("present"))

    # Each row marks its own position as present and emits 0 and the next one as gap candidates.
    gap_candidates = make_marker(lit(0), 0), make_marker(try_add(position, stride), 0)
    markers = array(make_marker(col(position), 1), *gap_candidates)
    is_gap = (col("present") == 0) & (col("at") >= 0) & (col("at") % stride == 0)
    return (
        df.select(*keys, inline(markers))
        .groupBy(*keys, "at")
        .agg(F.sum("present").alias("present"))
        .groupBy(*keys)
        .agg(
            F.sum("present").alias("count"), F.min(when(is_gap, col("at"))).alias("gap")
        )
    )
