"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from civiclake.algorithms.joins import lookup_join, salted_lookup
from civiclake.storage import materialize, materialize_with_count

_EDGES_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with `component`, the smallest node in its connected component.

    `edges` has two non-null columns of the same sortable type. Nodes with no edge to another node
    are omitted. In each iteration, every node selects the neighbour with the lowest hash as its
    leader and merges into that neighbour's leader. This shrinks any graph by a constant factor, so
    even a long chain converges in a logarithmic number of iterations.
    """
    return connected_components_with_size(edges).drop("size")


def connected_components_with_size(edges: DataFrame) -> DataFrame:
    """Return the `connected_components` labels with the `size` of each node's component."""
    edges, edge_count = materialize_with_count(_normalize_edges(edges.toDF("a", "b")))
    leader_mappings = []
    while edge_count:
        # The graph shrinks quickly, so scale the number of tasks and files down with it.
        partitions = edge_count // _EDGES_PER_TASK + 1
        direct_leaders = _choose_leaders(edges, seed=len(leader_mappings))
        leaders = materialize(
            _relabel(direct_leaders, direct_leaders, "leader").coalesce(partitions)
        )
        leader_mappings.append(leaders)
        contracted = _relabel(_relabel(edges, leaders, "a"), leaders, "b")
        edges, edge_count = materialize_with_count(
            _normalize_edges(contracted).coalesce(partitions)
        )
    if not leader_mappings:
        return edges.toDF("node", "component").withColumn("size", lit(0).cast("bigint"))

    labels = leader_mappings.pop()
    while leader_mappings:
        labels = _relabel(leader_mappings.pop(), labels, "leader")
    labels = materialize(labels)
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return salted_lookup(labels, components, ["leader"], "size").drop("leader")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    rank_a, rank_b = (xxhash64(lit(seed), endpoint) for endpoint in "ab")
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(rank_a <= rank_b, col("a")).otherwise(col("b")).alias("leader"),
        least(rank_a, rank_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(min_by("leader", "rank").alias("leader"))


def _relabel(df: DataFrame, leaders: DataFrame, column: str) -> DataFrame:
    joined = lookup_join(df, leaders.toDF(column, "_new"), [column])
    return joined.withColumn(column, coalesce("_new", column)).drop("_new")
