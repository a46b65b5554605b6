"""Tax lot reports: recurring complaints and complaint type co-occurrence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    count_distinct,
    date_from_unix_date,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    size,
    sort_array,
    to_date,
    unix_date,
    when,
    xxhash64,
)

from civiclake.algorithms.frames import select_with_barrier
from civiclake.algorithms.joins import lookup_join
from civiclake.functions.aggregates import most_frequent
from civiclake.operators.reports import count_by
from civiclake.storage import materialize, materialize_with_count


def chronic_lots(
    staging: DataFrame, min_requests: int = 5, days: int = 30
) -> DataFrame:
    """Find lots with at least `min_requests` in `days` days, with their peak window and top type."""
    requests = select_with_barrier(
        staging,
        "bbl",
        "tipo_reclamacao",
        unix_date(to_date("data_criacao")).alias("day"),
    ).dropna(subset=["bbl", "day"])
    counts = count_by(requests, "bbl", "day", "tipo_reclamacao", name="requests")

    def sum_lot_requests_by(column: str) -> DataFrame:
        return counts.groupBy("bbl", column).agg(F.sum("requests").alias("requests"))

    # Pre-aggregating to one row per lot and day keeps window partitions small, even for busy lots.
    rolling_window = Window.partitionBy("bbl").orderBy("day").rangeBetween(0, days - 1)
    peaks = (
        sum_lot_requests_by("day")
        .withColumn("in_span", F.sum("requests").over(rolling_window))
        .groupBy("bbl")
        .agg(
            F.sum("requests").alias("requests"),
            F.max("in_span").alias("peak_requests"),
            date_from_unix_date(most_frequent(col("day"), "in_span")).alias(
                "peak_start"
            ),
        )
        .filter(col("peak_requests") >= min_requests)
    )
    top_types = (
        sum_lot_requests_by("tipo_reclamacao")
        .groupBy("bbl")
        .agg(most_frequent(col("tipo_reclamacao"), "requests").alias("top_type"))
    )
    return peaks.join(top_types, "bbl")


def type_cooccurrence(
    staging: DataFrame, min_lots: int = 3, types_per_block: int = 256
) -> DataFrame:
    """Find pairs of complaint types that co-occur in at least `min_lots` lots, with their lift.

    Counts are exact without a request-level self-join. Each lot is reduced to its set of frequent
    types (those in at least `min_lots` lots), and identical sets are exploded once. A pair cannot
    qualify from the `min_lots - 1` highest-cardinality lots alone, so those are excluded from
    candidate generation and only add to the candidates' counts. Sets are hashed into blocks of
    about `types_per_block` types to spread a high-cardinality lot's pairs across many tasks.
    """
    lot_types = materialize(
        select_with_barrier(staging, "bbl", col("tipo_reclamacao").alias("type"))
        .dropna()
        .distinct()
    )
    frequent_types, type_count = materialize_with_count(
        count_by(lot_types, "type", name="lots").filter(col("lots") >= min_lots)
    )
    block = pmod(xxhash64("type"), lit(type_count // types_per_block + 1)).alias(
        "block"
    )
    baskets = materialize(
        lookup_join(lot_types, frequent_types, ["type"], "left_semi")
        .groupBy("bbl", block)
        .agg(sort_array(collect_list("type")).alias("types"))
    )
    lot_cardinality = baskets.groupBy("bbl").agg(F.sum(size("types")).alias("variety"))
    top_lots = lot_cardinality.orderBy(desc("variety"), "bbl").limit(min_lots - 1)
    is_top_lot = col("bbl").isin([row.bbl for row in top_lots.collect()])

    left, right = (
        baskets.filter(~is_top_lot).toDF("bbl", f"block_{side}", side) for side in "ab"
    )
    is_same_block = (col("block_a") == col("block_b")).alias("in_one_block")
    block_pairs = left.join(right, "bbl").filter("block_a <= block_b")
    candidates = (
        count_by(block_pairs, "a", "b", is_same_block, name="weight")
        .withColumn("a", explode("a"))
        .withColumn("b", explode("b"))
        .filter("a < b OR NOT in_one_block")
        .groupBy(least("a", "b").alias("type_a"), greatest("a", "b").alias("type_b"))
        .agg(F.sum("weight").alias("ordinary_lots"))
    )
    type_stats = lot_types.groupBy("type").agg(
        count("*").alias("lots"),
        collect_list(when(is_top_lot, col("bbl"))).alias("varied"),
    )
    for side in ("a", "b"):
        columns = (f"{name}_{side}" for name in type_stats.columns)
        candidates = lookup_join(
            candidates, type_stats.toDF(*columns), [f"type_{side}"], "inner"
        )

    support_count = col("ordinary_lots") + size(array_intersect("varied_a", "varied_b"))
    total_lots = lot_types.select(count_distinct("bbl")).scalar()
    marginal_product = col("lots_a").cast("double") * col("lots_b")
    return (
        candidates.select(
            "type_a", "type_b", "lots_a", "lots_b", support_count.alias("lots_both")
        )
        .filter(col("lots_both") >= min_lots)
        .withColumn(
            "lift", col("lots_both").cast("double") * total_lots / marginal_product
        )
    )
