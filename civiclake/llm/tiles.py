"""Cluster similar texts within candidate groups of any size.

Identical texts are deduplicated first. Each group is then partitioned into tiles of bounded size,
and a task links the similar texts within a tile. A few pivots are replicated to every tile of a
group, so a large cluster of near-duplicates merges into one core component in linear time. Texts
outside the core are then compared with the whole group, one block pair at a time. A pair is skipped
only if it is already connected, and the component graph needs only one edge per text per tile.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    sequence,
    sha2,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from civiclake.algorithms.components import connected_components
from civiclake.algorithms.joins import salted_lookup
from civiclake.llm.arrays import run_bounds, iter_text_chunks
from civiclake.llm.memory import returning_memory, small_batches
from civiclake.llm.shingles import Similarity, Tile, shingle_sets
from civiclake.storage import materialize, materialize_with_count

_NUM_PIVOTS = 3

# Values of `turn`, a text's role and sort order within its tile. Pivots sort first so that they
# become the roots of their components. Passive texts are not compared with each other.
_PIVOT, _PROBE, _PASSIVE = range(3)


@dataclass(frozen=True)
class TileSize:
    """Approximate limits on the text count and bytes per block. A tile has one or two blocks."""

    texts: int = 256
    text_bytes: int = 2 * 2**20


def similar_components(
    texts: DataFrame, similarity: Similarity, tile_size: TileSize
) -> DataFrame:
    """Return each linked item as `node`, with the smallest item connected to it as `component`.

    `texts` has a unique `item` of any sortable type, its `text` and its distinct `groups`. Identical
    texts must have the same groups. Two items are linked if they are similar and share a group.
    """
    members, distinct_texts = _deduplicate_texts(texts, tile_size)
    with small_batches(texts.sparkSession):
        tile_roots = materialize(
            _compare_within_tiles(
                _split_groups_into_tiles(distinct_texts, tile_size),
                distinct_texts,
                similarity,
            )
        )
        edges = tile_roots.select("item", "root")
        remaining, count = materialize_with_count(
            _pair_blocks(tile_roots.filter("is_cut"), tile_size)
        )
        if count:
            cross_edges = _compare_within_tiles(
                remaining, distinct_texts, similarity
            ).select("item", "root")
            edges = edges.union(materialize(cross_edges.distinct()))

    # The graph is scanned many times, so exact duplicates are excluded and inherit their root's label.
    components = materialize(
        distinct_texts.join(
            connected_components(edges).toDF("item", "component"), "item", "left"
        )
        .filter("copies > 1 OR component IS NOT NULL")
        .select("digest", "parts", coalesce("component", "item").alias("component"))
    )
    return _join_to_duplicates(members, components).selectExpr(
        "item AS node", "component"
    )


def similar_pairs(
    texts: DataFrame, similarity: Similarity, tile_size: TileSize
) -> tuple[DataFrame, DataFrame]:
    """Return the edges underlying `similar_components` as two DataFrames.

    The first maps each `item` to its `root`, the smallest item with the same text. The second lists
    all similar root pairs as `left`, `right` and `jaccard`. Every block pair in a group is compared.
    """
    members, distinct_texts = _deduplicate_texts(texts, tile_size)
    roots = distinct_texts.select("digest", "parts", col("item").alias("root"))
    item_roots = _join_to_duplicates(members, roots).select("item", "root")
    block = pmod(xxhash64("item"), "tiles")
    assignments = _build_group_memberships(distinct_texts, tile_size).withColumn(
        "other", explode(_index_range("tiles"))
    )
    tiled_df = _partition_by_tile(
        assignments.select(*_block_pair_tile(block, col("other")), "item"),
        distinct_texts,
    )

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            for rows, tile, n_probes in _iter_tiles(batch, similarity):
                if matches := list(tile.links(n_probes)):
                    *endpoints, jaccard = map(np.array, zip(*matches, strict=True))
                    items = (
                        batch["item"].take(rows.start + indices)
                        for indices in endpoints
                    )
                    yield pa.record_batch([*items, jaccard], ["a", "b", "jaccard"])

    edges = tiled_df.mapInArrow(
        find_pairs, tiled_df.selectExpr("item a", "item b", "0d jaccard").schema
    )
    endpoints = least("a", "b").alias("left"), greatest("a", "b").alias("right")
    return item_roots, edges.select(*endpoints, "jaccard").distinct()


def _deduplicate_texts(
    texts: DataFrame, tile_size: TileSize
) -> tuple[DataFrame, DataFrame]:
    """Return each `item` with its `digest`, and each distinct text's smallest item and groups.

    `part` is an item's partition id, and `parts` lists the partitions containing a text's copies.
    """
    extra_columns = {"digest": sha2("text", 256), "part": spark_partition_id()}
    members = materialize(texts.withColumns(extra_columns))
    distinct_texts = materialize(
        members.groupBy("digest")
        .agg(
            F.min("item").alias("item"),
            F.count("*").alias("copies"),
            collect_set("part").alias("parts"),
            first("text").alias("text"),
            first("groups").alias("groups"),
        )
        .withColumn("weight", _text_weight(tile_size))
    )
    return members.select("item", "digest", "part"), distinct_texts


def _join_to_duplicates(members: DataFrame, values: DataFrame) -> DataFrame:
    """Join each text's `values` to its duplicates, salting the key by partition id to avoid skew."""
    # Force a sort-merge join: Spark would decide on a broadcast using the size before the explode.
    exploded = values.withColumn("part", explode("parts")).drop("parts").hint("merge")
    return members.join(exploded, ["digest", "part"])


def _text_weight(tile_size: TileSize) -> Column:
    """Return how many bytes of a block's capacity a text uses."""
    min_weight = lit(max(1, tile_size.text_bytes // tile_size.texts))
    return least(greatest(octet_length("text"), min_weight), lit(tile_size.text_bytes))


def _build_group_memberships(
    distinct_texts: DataFrame, tile_size: TileSize
) -> DataFrame:
    """Return the members of multi-text groups, with each group's number of `tiles` and `pivots`."""
    memberships = distinct_texts.select(
        "item", "weight", explode("groups").alias("group")
    )
    pivots = (
        min_by("item", xxhash64(lit(seed), "item")) for seed in range(_NUM_PIVOTS)
    )
    groups = memberships.groupBy("group").agg(
        F.count("*").alias("members"),
        ceil(F.sum("weight") / tile_size.text_bytes).alias("tiles"),
        array(*pivots).alias("pivots"),
    )
    return salted_lookup(memberships, groups, ["group"], "members").filter(
        col("members") > 1
    )


def _split_groups_into_tiles(
    distinct_texts: DataFrame, tile_size: TileSize
) -> DataFrame:
    """Hash-partition each group into tiles, replicating its pivots to every tile."""
    is_pivot = array_contains("pivots", col("item"))
    assigned_tile = array(pmod(xxhash64("item"), "tiles"))
    return (
        _build_group_memberships(distinct_texts, tile_size)
        .withColumn(
            "number",
            explode(when(is_pivot, _index_range("tiles")).otherwise(assigned_tile)),
        )
        .select(
            xxhash64("group", "number").alias("tile"),
            when(is_pivot, _PIVOT).otherwise(_PROBE).alias("turn"),
            xxhash64("item").alias("known"),
            "item",
            "group",
            "weight",
            (col("tiles") > 1).alias("is_cut"),
        )
    )


def _pair_blocks(tile_roots: DataFrame, tile_size: TileSize) -> DataFrame:
    """Build tiles that pair each block outside a group's core with every later block in the group."""
    members = tile_roots.groupBy("group", "item").agg(
        xxhash64(F.min("root")).alias("known"), F.max("weight").alias("weight")
    )
    components = members.groupBy("group", "known").agg(
        F.count("*").alias("members"), F.sum("weight").alias("weight")
    )
    groups = components.groupBy("group").agg(
        F.sum("members").alias("members"),
        max_by("known", struct("weight", "known")).alias("core"),
        ceil(F.max("weight") / tile_size.text_bytes).alias("core_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / tile_size.text_bytes).alias(
            "outer_blocks"
        ),
    )
    in_core = col("known") == col("core")
    item_hash = xxhash64("item", "group")
    n_outer = col("outer_blocks")
    block = col("block")
    other_block = col("other")
    return (
        salted_lookup(members, groups, ["group"], "members")
        .filter(n_outer > 0)
        .withColumn(
            "block",
            when(in_core, n_outer + pmod(item_hash, "core_blocks")).otherwise(
                pmod(item_hash, n_outer)
            ),
        )
        .withColumn(
            "partners", when(in_core, n_outer).otherwise(n_outer + col("core_blocks"))
        )
        .withColumn("other", explode(_index_range("partners")))
        .filter(block != other_block)
        .select(*_block_pair_tile(block, other_block), "known", "item")
    )


def _block_pair_tile(block: Column, other_block: Column) -> tuple[Column, Column]:
    """Return the `tile` id for a pair of blocks in a group, and the role (`turn`) of `block`."""
    tile_id = xxhash64("group", least(block, other_block), greatest(block, other_block))
    return tile_id.alias("tile"), when(block <= other_block, _PROBE).otherwise(
        _PASSIVE
    ).alias("turn")


def _index_range(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _compare_within_tiles(
    assignments: DataFrame, distinct_texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Label each item with its `root`, the first item of its connected component in the `tile`.

    Items with the same `known` label are treated as already connected.
    """
    tiled_df = _partition_by_tile(assignments, distinct_texts)

    def assign_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with returning_memory():
            for batch in _rebatch_by_tile(batches):
                roots = batch["item"].take(_find_roots(batch, similarity))
                yield batch.drop_columns("text").append_column("root", roots)

    return tiled_df.mapInArrow(
        assign_roots, tiled_df.drop("text").withColumn("root", col("item")).schema
    )


def _partition_by_tile(assignments: DataFrame, distinct_texts: DataFrame) -> DataFrame:
    joined = assignments.join(distinct_texts.select("item", "text"), "item")
    return joined.repartition("tile").sortWithinPartitions("tile", "turn", "item")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for chunk in iter_text_chunks(batches):
        batch = pa.concat_batches([*pending, chunk])
        last_tile_start = run_bounds(batch["tile"].to_numpy())[-2]
        if last_tile_start:
            yield batch.slice(0, last_tile_start)
        pending = [batch.slice(last_tile_start)]
    yield from pending


def _iter_tiles(
    batch: pa.RecordBatch, similarity: Similarity
) -> Iterator[tuple[range, Tile, int]]:
    """Yield each tile's row range, shingle sets and number of non-passive texts."""
    shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
    sets = [shingles[start:end] for start, end in pairwise(offsets.tolist())]
    roles = batch["turn"].to_pylist()
    for start, end in pairwise(run_bounds(batch["tile"].to_numpy()).tolist()):
        n_probes = end - start - roles[start:end].count(_PASSIVE)
        yield range(start, end), Tile(sets[start:end], similarity), n_probes


def _find_roots(batch: pa.RecordBatch, similarity: Similarity) -> np.ndarray:
    known_labels = batch["known"].to_pylist()
    roots = []
    for rows, tile, n_probes in _iter_tiles(batch, similarity):
        first_row_by_label = {}
        labels = np.array(
            [first_row_by_label.setdefault(known_labels[row], row) for row in rows]
        )
        roots.append(tile.connect(labels, n_probes))
    return np.concatenate(roots)
