"""Find hashed keys, such as shingles or MinHash bands, that occur in multiple items of a corpus.

There are about as many keys as words, so they are not shuffled as individual rows. Each chunk of
documents sends its keys to hash buckets through an `Exchange`, using a few bytes per key. Each
bucket returns matches to the chunks in the same way, for shared keys only.

A key shared by several items in a chunk is sent once for that whole group of items (a `team`). This
limits skew: a key in a third of all documents adds only one entry per chunk to its bucket, and no
task sees all of its occurrences.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from civiclake.llm.arrays import (
    lengths_to_offsets,
    mix64,
    run_indices,
    concat_ranges,
    run_bounds,
    iter_text_chunks,
)
from civiclake.llm.exchange import Columns, Exchange, unpack_columns, align_to_schema
from civiclake.llm.memory import returning_memory, small_batches
from civiclake.storage import materialize, temporary_copy

# Besides its key and its first item's rank, an entry stores the chunk id, the number of items in the
# chunk with that key (`holders`), their group id (`team`, 0 for a single item) and the first item's
# index. Indices are ascending, so all but their low byte compresses to almost nothing.
_ENTRY_DTYPES = {
    "chunk": "<i8",
    "holders": "<i4",
    "team": "<i4",
    "item_high": "<i4",
    "item_low": "u1",
}
# Key counts for each group or item, aggregated by first item and frequency tier.
_MATCH_DTYPES = {
    **{"item": "<i4", "team": "<i4", "tier": "u1", "n_keys": "<i4"},
    **{"first_rank": "<i8", "first_chunk": "<i8", "first_item": "<i4"},
}
# Metadata needed to resolve a chunk's matches: its items and the members of each group.
_MANIFEST_DTYPES = {
    "docs": "<i8",
    "tags": "<i8",
    "sizes": "<i4",
    "team_sizes": "<i4",
    "members": "<i4",
}

# One pass writes three row types: packed entries, per-chunk manifests and per-document key counts.
_MANIFEST_SCHEMA = pa.schema(
    {"sender": pa.int64()} | dict.fromkeys(_MANIFEST_DTYPES, pa.binary())
)
_TOTAL_FIELDS = [pa.field(name, pa.int64()) for name in ("doc_id", "n_keys")]
_SHARED_COLUMNS = ("doc_id", "tag", "holder", "least_id", "tier", "n_keys")


class Keys(NamedTuple):
    """The 64-bit `keys` extracted from a batch of texts, with each key's source row index in `rows`.

    An item is a document paired with one of its `tags`, such as a line number. An item's keys are
    distinct and contiguous.
    """

    rows: np.ndarray
    tags: np.ndarray
    keys: np.ndarray


class SharedKeyTables(NamedTuple):
    """Materialized results of `find_shared_keys`. `totals` has `n_keys` for every `doc_id`.

    Each row of `shared` counts the keys (`n_keys`) of item (`doc_id`, `tag`) whose first item is
    identified by `holder` and that occur in at least 2**`tier` but fewer than 2**(`tier` + 1)
    items. Keys that occur in only one item are excluded.
    """

    shared: DataFrame
    totals: DataFrame


def find_shared_keys(
    docs: DataFrame,
    extract_keys: Callable[..., Keys],
    buckets: int,
    *,
    key_type: str = "<u8",
    by_id: bool = False,
    min_percent: int = 0,
) -> SharedKeyTables:
    """Find the shared keys of documents with unique ids and non-null texts.

    `extract_keys` receives a chunk's columns except `doc_id`, such as the text column.

    Each task holds one bucket in memory at a time, so size `buckets` for about a million keys each.
    With `key_type` "<u4", keys within a bucket are compared on only 32 bits. This nearly halves the
    shuffle size, at a false positive rate of about 1 key in 4,000.

    With `by_id`, a key's first item is one with the smallest document id, returned as `least_id`.
    Otherwise it is arbitrary but the same for all items with that key. Items that share less than
    `min_percent` of their keys are excluded.
    """
    bucket_exchange = Exchange(
        {"key": key_type, "rank": "<i8" if by_id else "u1", **_ENTRY_DTYPES}
    )
    chunk_exchange = Exchange(_MATCH_DTYPES)
    schema = pa.schema([*bucket_exchange.schema, *_MANIFEST_SCHEMA, *_TOTAL_FIELDS])

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with returning_memory():
            for chunk in iter_text_chunks(batches):
                doc_ids = chunk["doc_id"].to_numpy()
                chunk_keys = extract_keys(*chunk.drop_columns("doc_id").columns)
                for batch in _emit_chunk_entries(
                    doc_ids, chunk_keys, bucket_exchange, buckets, by_id
                ):
                    yield align_to_schema(batch, schema)

    def match_bucket(bucket: pa.Table) -> pa.Table:
        with returning_memory():
            matches = _find_bucket_matches(bucket_exchange.unpack(bucket))
            return pa.table(chunk_exchange.pack(matches["chunk"], matches))

    def resolve_chunk(matches: pa.Table, manifest: pa.Table) -> pa.Table:
        with returning_memory():
            return _resolve_matches(
                chunk_exchange.unpack(matches),
                unpack_columns(manifest, _MANIFEST_DTYPES),
                min_percent,
            )

    # Entries and manifests must use the same chunk boundaries, even if a task is retried.
    with (
        small_batches(docs.sparkSession),
        temporary_copy(
            docs.mapInArrow(emit_postings, from_arrow_schema(schema))
        ) as postings,
    ):
        entries = bucket_exchange.deliver(postings.where("destination IS NOT NULL"))
        manifests = postings.where("docs IS NOT NULL").select(
            "sender", *_MANIFEST_DTYPES
        )
        totals = postings.where("doc_id IS NOT NULL").select("doc_id", "n_keys")
        shared = (
            chunk_exchange.deliver(
                entries.applyInArrow(
                    match_bucket, from_arrow_schema(chunk_exchange.schema)
                )
            )
            .cogroup(manifests.groupBy("sender"))
            .applyInArrow(
                resolve_chunk, ", ".join(f"{name} bigint" for name in _SHARED_COLUMNS)
            )
        )
        return SharedKeyTables(materialize(shared), materialize(totals))


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket each key by its upper 32 bits, using the narrowest dtype to speed up sorting."""
    bucket_ids = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    return bucket_ids.astype(np.min_scalar_type(buckets))


def _emit_chunk_entries(
    doc_ids: np.ndarray,
    chunk_keys: Keys,
    bucket_exchange: Exchange,
    buckets: int,
    by_id: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield a chunk's key counts, manifest and entries. The first document id is the chunk id."""
    yield pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_keys": np.bincount(chunk_keys.rows, minlength=len(doc_ids)),
        }
    )
    keys = chunk_keys.keys
    item_bounds = run_bounds(chunk_keys.rows, chunk_keys.tags)
    items = run_indices(np.diff(item_bounds))
    ranks = doc_ids[chunk_keys.rows] if by_id else np.zeros(len(keys), np.int64)
    item_counts = np.ones(len(keys), np.int32)
    group_ids = np.zeros(len(keys), np.int32)

    shared_indices, bounds = _find_shared_entries(keys, item_counts, ranks, items)
    first_indices = shared_indices[bounds[:-1]]
    group_sizes = np.diff(bounds)
    group_hashes = np.add.reduceat(
        mix64(items[shared_indices].view(np.uint64) + 1), bounds[:-1]
    )
    _, unique_indices, group_indices = np.unique(
        group_hashes, return_index=True, return_inverse=True
    )
    item_counts[shared_indices] = 0
    item_counts[first_indices], group_ids[first_indices] = (
        group_sizes,
        group_indices + 1,
    )
    manifest = {
        "docs": doc_ids[chunk_keys.rows[item_bounds[:-1]]],
        "tags": chunk_keys.tags[item_bounds[:-1]],
        "sizes": np.diff(item_bounds),
        "team_sizes": group_sizes[unique_indices],
        "members": items[
            shared_indices[
                concat_ranges(bounds[unique_indices], group_sizes[unique_indices])
            ]
        ],
    }
    packed = {
        name: [manifest[name].astype(dtype).tobytes()]
        for name, dtype in _MANIFEST_DTYPES.items()
    }
    yield pa.record_batch({"sender": doc_ids[:1], **packed})

    emit_indices = np.flatnonzero(item_counts)
    entries = {
        "key": keys,
        "holders": item_counts,
        "team": group_ids,
        "rank": ranks,
        "item_low": items,
    }
    entries = {name: values[emit_indices] for name, values in entries.items()}
    entries |= {
        "item_high": entries["item_low"] >> 8,
        "chunk": np.broadcast_to(doc_ids[0], len(emit_indices)),
    }
    yield bucket_exchange.pack(assign_buckets(entries["key"], buckets), entries)


def _find_bucket_matches(entries: Columns) -> Columns:
    """Find a bucket's shared keys and aggregate the matches to return to each `chunk`."""
    items = entries["item_high"] << 8 | entries["item_low"]
    chunk_ids = entries["chunk"]
    ranks = entries["rank"]

    shared_indices, bounds = _find_shared_entries(
        entries["key"], entries["holders"], ranks, chunk_ids, items
    )
    first_indices = np.repeat(shared_indices[bounds[:-1]], np.diff(bounds))
    item_counts = np.add.reduceat(
        entries["holders"][shared_indices], bounds[:-1], dtype=np.int64
    )
    matches = _sum_key_counts(
        chunk=chunk_ids[shared_indices],
        item=items[shared_indices],
        team=entries["team"][shared_indices],
        tier=np.repeat(np.frexp(item_counts)[1] - 1, np.diff(bounds)),
        first_rank=ranks[first_indices],
        first_chunk=chunk_ids[first_indices],
        first_item=items[first_indices],
        n_keys=np.ones(len(shared_indices), np.int32),
    )
    return {name: matches[name].to_numpy() for name in matches.column_names}


def _resolve_matches(matches: Columns, manifest: Columns, min_percent: int) -> pa.Table:
    """Map each match to its item, or expand it to every member of its group."""
    group_ids = matches["team"]
    group_sizes = np.append(1, manifest["team_sizes"])[group_ids]
    # Ungrouped items follow the members of all groups in the lookup array.
    item_lookup = np.concatenate([manifest["members"], matches["item"]])
    ungrouped_offsets = len(manifest["members"]) + np.arange(len(group_ids))
    starts = np.where(
        group_ids > 0,
        lengths_to_offsets(manifest["team_sizes"])[group_ids - 1],
        ungrouped_offsets,
    )
    items = item_lookup[concat_ranges(starts, group_sizes)]
    match_indices = run_indices(group_sizes)

    n_shared = np.bincount(
        items, matches["n_keys"][match_indices], len(manifest["sizes"])
    )
    meets_threshold = (
        100 * n_shared >= min_percent * manifest["sizes"].astype(np.int64)
    )[items]
    items = items[meets_threshold]
    match_indices = match_indices[meets_threshold]
    first_item_ids = (
        mix64(matches["first_chunk"].view(np.uint64)).view(np.int64)
        + matches["first_item"]
    )
    return _sum_key_counts(
        doc_id=manifest["docs"][items],
        tag=manifest["tags"][items],
        holder=first_item_ids[match_indices],
        least_id=matches["first_rank"][match_indices],
        tier=matches["tier"][match_indices].astype(np.int64),
        n_keys=matches["n_keys"][match_indices],
    )


def _find_shared_entries(
    keys: np.ndarray, item_counts: np.ndarray, *tiebreakers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of entries with shared keys, sorted by key and tiebreakers, and per-key bounds."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    equal_to_next = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    is_shared = item_counts > 1
    is_shared[order[equal_to_next]] = is_shared[order[equal_to_next + 1]] = True
    indices = np.flatnonzero(is_shared)
    indices = indices[
        np.lexsort([column[indices] for column in reversed((keys, *tiebreakers))])
    ]
    return indices, run_bounds(keys[indices])


def _sum_key_counts(**columns: np.ndarray) -> pa.Table:
    """Sum `n_keys`, grouping by all other columns."""
    group_columns = [name for name in columns if name != "n_keys"]
    sums = (
        pa.table(columns)
        .group_by(group_columns, use_threads=False)
        .aggregate([("n_keys", "sum")])
    )
    return sums.rename_columns({"n_keys_sum": "n_keys"})
