"""Spatial aggregation of requests on a square grid in State Plane coordinates."""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    struct,
)

from civiclake import labels
from civiclake.algorithms.components import connected_components
from civiclake.algorithms.frames import select_with_barrier
from civiclake.algorithms.joins import lookup_join
from civiclake.algorithms.percentiles import exact_percentiles
from civiclake.functions.aggregates import most_frequent
from civiclake.functions.numbers import div
from civiclake.operators.reports import count_by
from civiclake.storage import materialize

# Offsets to four of a cell's eight neighbours. Adjacency is symmetric, so these cover every edge.
_FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def position_columns() -> tuple[Column, Column]:
    """Return a request's coordinates in feet, aliased as `x` and `y`."""
    return col("coordenada_x_estado").alias("x"), col("coordenada_y_estado").alias("y")


def has_position() -> Column:
    """Check that `x` and `y` are valid coordinates; zero and negative values are placeholders."""
    return (col("x") > 0) & (col("y") > 0)


def select_with_position(requests: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `x`, `y` and the given columns from raw or staged requests with valid coordinates."""
    return select_with_barrier(requests, *position_columns(), *columns).filter(
        has_position()
    )


def map_grid_density(
    staging: DataFrame, sizes: Sequence[int] = (500, 2000, 8000)
) -> DataFrame:
    """Compute total requests, in-progress requests and the top complaint type per grid cell.

    `sizes` are cell sizes in feet. Requests are counted once, on a base grid whose cell size is
    their greatest common divisor, and then rolled up to each size.
    """
    base_size = gcd(*sizes)
    base_grid = (
        select_with_position(staging, "tipo_reclamacao", "status_analise")
        .groupBy(*_cell_coordinates(base_size), "tipo_reclamacao")
        .agg(
            count("*").alias("requests"),
            count_if(col("status_analise") == labels.IN_PROGRESS).alias("in_progress"),
        )
        .withColumns({"x": col("cell_x") * base_size, "y": col("cell_y") * base_size})
    )
    sums = F.sum("requests").alias("requests"), F.sum("in_progress").alias(
        "in_progress"
    )
    return (
        base_grid.withColumn(
            "cell_feet", explode(lit(list(sizes)).cast("array<bigint>"))
        )
        .groupBy("cell_feet", *_cell_coordinates(col("cell_feet")), "tipo_reclamacao")
        .agg(*sums)
        .groupBy("cell_feet", "cell_x", "cell_y")
        .agg(*sums, most_frequent(col("tipo_reclamacao"), "requests").alias("top_type"))
    )


def hotspot_regions(
    staging: DataFrame, cell_feet: int = 2000, factor: int = 2
) -> DataFrame:
    """Group cells with at least `factor` times the median volume into connected regions.

    Cells are adjacent if they share an edge or a corner. A region is identified by its minimum
    (`cell_x`, `cell_y`).
    """
    cells = materialize(
        count_by(
            select_with_position(staging),
            *_cell_coordinates(cell_feet),
            name="requests"
        )
    )
    median = exact_percentiles(cells, [], "requests", {"median": 50}).first()["median"]
    dense_cells = cells.filter(col("requests") >= factor * (median or 0))

    def node_id(dx: int = 0, dy: int = 0) -> Column:
        return concat_ws(",", col("cell_x") + dx, col("cell_y") + dy)

    dense_cells = dense_cells.withColumn("node", node_id())
    neighbours = array(*(node_id(*offset) for offset in _FORWARD_NEIGHBOURS))
    edges = dense_cells.select(
        col("node").alias("origin"), explode(neighbours).alias("node")
    )
    components = connected_components(
        edges.join(dense_cells.select("node"), "node", "left_semi")
    )
    members = dense_cells.join(components, "node", "left").withColumn(
        "region", coalesce("component", "node")
    )
    min_cell = F.min(struct("cell_x", "cell_y"))
    regions = members.groupBy("region").agg(
        min_cell["cell_x"].alias("region_x"),
        min_cell["cell_y"].alias("region_y"),
        count("*").alias("region_cells"),
        F.sum("requests").alias("region_requests"),
    )
    return lookup_join(members, regions, ["region"]).drop("node", "component", "region")


def _cell_coordinates(size: Column | int) -> tuple[Column, Column]:
    return div(col("x"), size).alias("cell_x"), div(col("y"), size).alias("cell_y")
