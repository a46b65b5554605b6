"""Clustering of duplicate requests that report the same incident.

Two requests are linked if they have the same complaint type and are close in space and time; an
incident is a connected component of that graph. Pairwise comparison would be quadratic at a busy
address, so points are bucketed into a grid, as in exact grid-based DBSCAN (Gan and Tao, SIGMOD 2015).
Cells are small enough for all requests in one to be linked, and two nearby cells need just one
edge if any of their points are close. The graph stays linear in size and has the same components.
"""

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    greatest,
    least,
    sequence,
    struct,
    unix_micros,
)

from civiclake.algorithms.components import connected_components_with_size
from civiclake.algorithms.frames import select_with_barrier
from civiclake.algorithms.joins import lookup_join
from civiclake.functions.numbers import div
from civiclake.functions.times import HOUR, time_bucket
from civiclake.operators.maps import has_position, position_columns
from civiclake.schema import KEY
from civiclake.storage import materialize

_CELL_KEYS = ["type", "slot", "cell_x", "cell_y"]

# Side length, in cells, of the blocks used as spatial join keys. A block holds at most 64 cells.
_BLOCK_CELLS = 8


def duplicate_incident_clusters(
    staging: DataFrame, feet: int = 300, hours: int = 24
) -> DataFrame:
    """Assign each request key an incident ID (the cluster's minimum key) and an incident size.

    A key with no links forms an incident of size 1.
    """
    cell_size = isqrt(feet * feet // 2) + 1
    window_micros = hours * HOUR
    requests = materialize(
        select_with_barrier(
            staging,
            KEY,
            col("tipo_reclamacao").alias("type"),
            col("data_criacao").alias("created"),
            *position_columns(),
        ).filter(col(KEY).isNotNull())
    )
    points = (
        requests.filter(has_position())
        .dropna()
        .withColumns(
            {
                "slot": time_bucket("created", window_micros),
                "cell_x": div(col("x"), cell_size),
                "cell_y": div(col("y"), cell_size),
            }
        )
    )
    cells = materialize(_aggregate_cells(points))
    multi_key_cells = cells.filter("is_shared").select(*_CELL_KEYS, "leader")
    edges = (
        lookup_join(points, multi_key_cells, _CELL_KEYS, "inner")
        .select(KEY, "leader")
        .union(
            _build_cell_edges(
                cells, feet, window_micros, reach=(feet + cell_size - 1) // cell_size
            )
        )
    )
    incidents = connected_components_with_size(edges).toDF(
        KEY, "incident_id", "incident_size"
    )
    return (
        requests.select(KEY)
        .distinct()
        .join(incidents, KEY, "left")
        .withColumn("incident_id", coalesce("incident_id", KEY))
        .fillna(1, "incident_size")
    )


def _aggregate_cells(points: DataFrame) -> DataFrame:
    """Compute each cell's minimum key, bounding box and distinct positions (at most cell_size ** 2).

    Only a position's first and last timestamps are kept, as they are the closest to the adjacent
    time buckets.
    """
    positions = points.groupBy(*_CELL_KEYS, "x", "y").agg(
        unix_micros(F.min("created")).alias("first"),
        unix_micros(F.max("created")).alias("last"),
        F.min(KEY).alias("least"),
        F.max(KEY).alias("greatest"),
    )
    return positions.groupBy(*_CELL_KEYS).agg(
        F.min("least").alias("leader"),
        (F.min("least") < F.max("greatest")).alias("is_shared"),
        collect_list(struct("x", "y", "first", "last")).alias("spots"),
        struct(
            F.min("x").alias("left"),
            F.max("x").alias("right"),
            F.min("y").alias("bottom"),
            F.max("y").alias("top"),
            F.min("first").alias("first"),
        ).alias("extent"),
    )


def _build_cell_edges(
    cells: DataFrame, feet: int, window_micros: int, reach: int
) -> DataFrame:
    """Link the `leader` keys of cells with close points in the same or adjacent time buckets."""

    def explode_nearby_blocks(cell_column: str) -> Column:
        low = col(cell_column) - reach
        high = col(cell_column) + reach
        return explode(sequence(div(low, _BLOCK_CELLS), div(high, _BLOCK_CELLS)))

    cell = struct("slot", "cell_x", "cell_y", "leader", "spots", "extent")
    source_cells = (
        cells.select("type", "slot", "cell_x", "cell_y", cell.alias("a"))
        .withColumn("slot", explode(array("slot", col("slot") + 1)))
        .withColumn("block_x", explode_nearby_blocks("cell_x"))
        .withColumn("block_y", explode_nearby_blocks("cell_y"))
    )
    target_cells = cells.select(
        "type",
        "slot",
        div(col("cell_x"), _BLOCK_CELLS).alias("block_x"),
        div(col("cell_y"), _BLOCK_CELLS).alias("block_y"),
        cell.alias("b"),
    )

    def is_close(point: Column, x: Column, y: Column, first_time: Column) -> Column:
        dx, dy = point["x"] - x, point["y"] - y
        return (dx * dx + dy * dy <= feet * feet) & (
            first_time - point["last"] <= window_micros
        )

    def has_neighbour_in_target(point: Column) -> Column:
        # Check the target's bounding box first, so most points skip the scan of its point list.
        bbox = col("b.extent")
        x = least(greatest(point["x"], bbox["left"]), bbox["right"])
        y = least(greatest(point["y"], bbox["bottom"]), bbox["top"])
        return is_close(point, x, y, bbox["first"]) & exists(
            "b.spots",
            lambda other: is_close(point, other["x"], other["y"], other["first"]),
        )

    is_ordered_pair = (col("a.slot") < col("b.slot")) | (
        col("a.leader") < col("b.leader")
    )
    return (
        source_cells.join(
            target_cells.hint("merge"), ["type", "slot", "block_x", "block_y"]
        )
        .filter(is_ordered_pair & exists("a.spots", has_neighbour_in_target))
        .select("a.leader", "b.leader")
    )
