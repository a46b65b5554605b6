"""Exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

Tiling by size alone would be quadratic in the corpus size, so each tile holds only documents from
two adjacent size bands that also pass a prefix filter (Xiao et al., WWW 2008): with shingles
ordered from rare to common, similar sets must share a shingle in their prefixes. Most documents
have only unique shingles in their prefix and join no tile. Boilerplate sorts last, so it generates
no candidates. Within a tile, bit counts bound each overlap before it is computed exactly.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    log,
    xxhash64,
)

from civiclake.algorithms.joins import salted_lookup
from civiclake.llm.arrays import run_indices
from civiclake.llm.corpus import (
    broadcast_if_small,
    freeing_shuffles,
    materialize_ids,
    deduplicate_by_id,
    estimate_num_buckets,
    texts,
    exclude_ids,
)
from civiclake.llm.shared_keys import Keys, find_shared_keys
from civiclake.llm.shingles import Similarity, shingle_sets
from civiclake.llm.tiles import TileSize, similar_components, similar_pairs
from civiclake.storage import materialize, materialize_with_count

# This much text yields about a million shingles.
_BUCKET_BYTES = 6 * 2**20


class SimilarityEdges(NamedTuple):
    """`copies` maps each exact duplicate's `doc_id` to a smaller `original_id` with the same text.

    `pairs` holds `left_id`, `right_id` and `jaccard` for similar pairs among the other documents.
    """

    copies: DataFrame
    pairs: DataFrame


def near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), tile: TileSize = TileSize()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id`, the minimum id in the connected component.

    Every pair at or above the similarity threshold is an edge, with no false negatives. Null texts
    and texts without words have no shingles or edges. Rows with a null id are dropped, and rows
    with the same id count as one document (see `corpus.deduplicate_by_id`).
    """
    with freeing_shuffles(docs.sparkSession):
        docs = deduplicate_by_id(texts(docs))
        assignments, shingle_counts = _assign_candidate_groups(docs, similarity)
        components = similar_components(
            _with_groups(docs, assignments), similarity, tile
        )
    return shingle_counts.join(components, col("doc_id") == col("node"), "left").select(
        "doc_id",
        col("n_keys").alias("n_shingles"),
        coalesce("component", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each `near_duplicates` component, with all columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids, _ = materialize_ids(
        near_duplicates(docs, similarity).filter("doc_id != component_id")
    )
    return exclude_ids(docs, duplicate_ids)


def find_similar_documents(
    docs: DataFrame, similarity: Similarity = Similarity(), tile: TileSize = TileSize()
) -> SimilarityEdges:
    """Return all edges of the similarity graph that `near_duplicates` clusters.

    Exact duplicates are not expanded into pairs. A cluster of n distinct near duplicates still has
    about n * n / 2 edges, so prefer `near_duplicates` if only the components are needed.
    """
    with freeing_shuffles(docs.sparkSession):
        docs = deduplicate_by_id(texts(docs))
        assignments, _ = _assign_candidate_groups(docs, similarity)
        copies, pairs = similar_pairs(_with_groups(docs, assignments), similarity, tile)
    return SimilarityEdges(
        copies.filter("item != root").toDF("doc_id", "original_id"),
        pairs.toDF("left_id", "right_id", "jaccard"),
    )


def _assign_candidate_groups(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate group assignments and the shingle count of each document."""

    def extract_shingles(text_array: pa.Array) -> Keys:
        shingles, offsets = shingle_sets(text_array, similarity.shingle_words)
        sizes = np.diff(offsets)
        return Keys(run_indices(sizes), np.repeat(sizes, sizes), shingles)

    num_buckets = estimate_num_buckets(docs, _BUCKET_BYTES)
    threshold_pct = similarity.percent
    # A hash collision can make a shingle look shared, which at worst adds an extra candidate.
    shared_shingles, shingle_counts = find_shared_keys(
        docs, extract_shingles, num_buckets, key_type="<u4", min_percent=threshold_pct
    )
    return (
        _assign_prefix_groups(
            shared_shingles.withColumnRenamed("tag", "size"), threshold_pct
        ),
        shingle_counts,
    )


def _with_groups(docs: DataFrame, assignments: DataFrame) -> DataFrame:
    """Join texts to their `groups`, keeping only groups with 2+ members and an `is_host` member."""
    assignments = materialize(
        assignments.groupBy("item", "group").agg(bool_or("is_host").alias("is_host"))
    )
    group_stats = assignments.groupBy("group").agg(
        count("*").alias("members"), bool_or("is_host").alias("has_host")
    )
    candidates = salted_lookup(assignments, group_stats, ["group"], "members").filter(
        "members > 1 AND has_host"
    )
    candidates, num_candidates = materialize_with_count(
        candidates.select("item", "group")
    )
    groups_by_doc = candidates.groupBy("item").agg(
        collect_list("group").alias("groups")
    )
    return docs.toDF("item", "text").join(
        broadcast_if_small(groups_by_doc, num_candidates), "item"
    )


def _assign_prefix_groups(shared_shingles: DataFrame, threshold_pct: int) -> DataFrame:
    """Assign each document to groups by prefix shingle, in its own size band and the one below.

    Shingles are ordered by frequency tier and then by `holder`, the first document containing
    them. Shingles with the same `holder` share a group, so near duplicates need only a few
    assignments rather than one per prefix shingle.
    """
    # `reach` is the maximum overlap with any set whose first common shingle is in this row.
    rarest_last = Window.partitionBy("doc_id").orderBy(desc("tier"), desc("holder"))
    max_overlap, size = col("reach"), col("size")
    # Similar sets are at most one band apart; the epsilon absorbs rounding error in the logarithm.
    band = floor(log(size) / (math.log(100 / threshold_pct) + 1e-6))
    # The smaller set in a pair must share a larger fraction of its shingles.
    could_be_smaller = (100 + threshold_pct) * max_overlap >= 2 * threshold_pct * size
    return (
        shared_shingles.withColumn("reach", F.sum("n_keys").over(rarest_last))
        .filter(100 * max_overlap >= threshold_pct * size)
        .withColumn("bands_down", explode(lit([0, 1])))
        .select(
            col("doc_id").alias("item"),
            xxhash64("holder", band - col("bands_down")).alias("group"),
            ((col("bands_down") == 0) & could_be_smaller).alias("is_host"),
        )
    )
