"""Clustering of request locations into compact service zones."""

import json
from math import dist

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    element_at,
    from_json,
    lit,
    struct,
    transform,
)

from civiclake.operators.maps import select_with_position
from civiclake.operators.reports import count_by
from civiclake.storage import materialize

Point = tuple[float, float]

_MAX_ITERATIONS = 200


def cluster_service_zones(
    raw: DataFrame, num_zones: int = 20, tolerance_feet: float = 400
) -> DataFrame:
    """Return k-means zones, numbered west to east, with request counts and summed squared distance.

    Requests at the same position are aggregated into one weighted point. MLlib may stop early or
    leave a cluster empty, so the centroids are refined until every zone has points and its centroid
    is within `tolerance_feet` of their mean.
    """
    points = materialize(count_by(select_with_position(raw), "x", "y", name="requests"))
    first_points = points.select(col("x").cast("double"), col("y").cast("double")).take(
        num_zones + 1
    )
    if len(first_points) <= num_zones:
        return _aggregate_by_zone(
            points, [tuple(point) for point in first_points]
        ).drop("mean", "farthest")

    vectors = points.withColumn("features", array_to_vector(array("x", "y")))
    model = KMeans(
        k=num_zones, weightCol="requests", tol=tolerance_feet, maxIter=50, seed=1
    ).fit(vectors)
    centroids = [tuple(centroid.tolist()) for centroid in model.clusterCenters()]
    for _ in range(_MAX_ITERATIONS):
        zone_stats = _aggregate_by_zone(points, centroids)
        zones = zone_stats.collect()
        max_shift = max(
            dist((zone.centre_x, zone.centre_y), zone.mean) for zone in zones
        )
        # Reseed empty clusters with the points farthest from their assigned centroids.
        outliers = sorted(
            (zone.farthest for zone in zones if zone.farthest.squared), reverse=True
        )
        new_seeds = [
            (float(point.x), float(point.y))
            for point in outliers[: num_zones - len(zones)]
        ]
        if (
            max_shift <= tolerance_feet
            and not new_seeds
            and len(zones) == len(centroids)
        ):
            return zone_stats.drop("mean", "farthest")
        centroids = [tuple(zone.mean) for zone in zones] + new_seeds
    raise RuntimeError(f"the zones did not settle within {_MAX_ITERATIONS} moves")


def _aggregate_by_zone(points: DataFrame, centroids: list[Point]) -> DataFrame:
    """Group points by nearest centroid, one row per non-empty zone; ties go to the lower zone."""
    x = col("x")
    y = col("y")
    requests = col("requests")
    centroid_array = from_json(
        lit(json.dumps(sorted(centroids))), "array<array<double>>"
    )
    squared_distances = transform(
        centroid_array, lambda c: (x - c[0]) ** 2 + (y - c[1]) ** 2
    )
    zone_stats = (
        points.withColumn("distances", squared_distances)
        .withColumn("squared", array_min("distances"))
        .groupBy(array_position("distances", col("squared")).alias("zone"))
        .agg(
            F.sum(requests).alias("requests"),
            F.sum(requests * col("squared")).alias("squared_feet"),
            array(
                *(
                    F.sum(requests * axis.cast("double")) / F.sum(requests)
                    for axis in (x, y)
                )
            ).alias("mean"),
            F.max(struct("squared", x, y)).alias("farthest"),
        )
    )
    centroid = element_at(centroid_array, col("zone").cast("int"))
    return zone_stats.select(
        "zone",
        centroid[0].alias("centre_x"),
        centroid[1].alias("centre_y"),
        *zone_stats.columns[1:],
    )
