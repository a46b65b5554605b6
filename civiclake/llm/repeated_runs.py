"""Find document spans whose keys, one per position, also occur in an earlier document.

Keys are shuffled as in `shared_keys`: each chunk of documents sends each distinct key once, packed,
to a hash bucket, so no task sees every occurrence of a hot key. A bucket returns a match only if
the key occurs in an earlier document. The chunk then merges adjacent positions, so a long repeated
span becomes a single row.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from civiclake.llm.arrays import concat_ranges, run_bounds, iter_text_chunks
from civiclake.llm.exchange import Columns, Exchange, unpack_columns, align_to_schema
from civiclake.llm.shared_keys import Keys, assign_buckets
from civiclake.storage import materialize, temporary_copy

# `number` is the key's index among all keys in its chunk.
_ENTRY_DTYPES = {"key": "<u8", "least_id": "<i8", "chunk": "<i8", "number": "<i4"}
_MATCH_DTYPES = {"number": "<i4", "least_id": "<i8"}
# A chunk's runs of consecutive positions, and each key's distance from its first occurrence.
_MANIFEST_DTYPES = {"docs": "<i8", "firsts": "<i8", "sizes": "<i4", "distances": "<i4"}
_RUN_COLUMNS = ("doc_id", "first", "last", "least_id")


def find_repeated_runs(
    docs: DataFrame, extract_keys: Callable[..., Keys], buckets: int
) -> DataFrame:
    """Find runs (`first` to `last`) in `doc_id` whose keys occur in the earlier document `least_id`.

    Ids must be unique and texts non-null. `extract_keys` receives a chunk's columns except `doc_id`
    and returns one key per position, in order, tagged with that position. Each task holds one of
    the `buckets` in memory at a time. The result is materialized.
    """
    bucket_exchange = Exchange(_ENTRY_DTYPES)
    chunk_exchange = Exchange(_MATCH_DTYPES)
    manifest_schema = pa.schema(
        {"sender": pa.int64()} | dict.fromkeys(_MANIFEST_DTYPES, pa.binary())
    )
    schema = pa.schema([*bucket_exchange.schema, *manifest_schema])

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sorted_chunk = chunk.sort_by("doc_id")
            chunk_keys = extract_keys(*sorted_chunk.drop_columns("doc_id").columns)
            for batch in _emit_chunk_entries(
                sorted_chunk["doc_id"].to_numpy(), chunk_keys, bucket_exchange, buckets
            ):
                yield align_to_schema(batch, schema)

    def match_bucket(bucket: pa.Table) -> pa.Table:
        entries = bucket_exchange.unpack(bucket)
        min_ids = _min_per_key(entries["key"], entries["least_id"])
        duplicate_indices = np.flatnonzero(min_ids < entries["least_id"])
        matches = {
            "number": entries["number"][duplicate_indices],
            "least_id": min_ids[duplicate_indices],
        }
        return pa.table(
            chunk_exchange.pack(entries["chunk"][duplicate_indices], matches)
        )

    def resolve_chunk(matches: pa.Table, manifest: pa.Table) -> pa.Table:
        return _resolve_matches(
            chunk_exchange.unpack(matches), unpack_columns(manifest, _MANIFEST_DTYPES)
        )

    # Entries and manifests must use the same chunk boundaries, even if a task is retried.
    with temporary_copy(
        docs.mapInArrow(emit_postings, from_arrow_schema(schema))
    ) as postings:
        entries = bucket_exchange.deliver(postings.where("destination IS NOT NULL"))
        manifests = postings.where("sender IS NOT NULL").select(
            "sender", *_MANIFEST_DTYPES
        )
        return materialize(
            chunk_exchange.deliver(
                entries.applyInArrow(
                    match_bucket, from_arrow_schema(chunk_exchange.schema)
                )
            )
            .cogroup(manifests.groupBy("sender"))
            .applyInArrow(
                resolve_chunk, ", ".join(f"{name} bigint" for name in _RUN_COLUMNS)
            )
        )


def _emit_chunk_entries(
    doc_ids: np.ndarray, chunk_keys: Keys, bucket_exchange: Exchange, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a chunk's manifest and entries. `doc_ids` must be ascending; the first is the chunk id."""
    key_indices = np.arange(len(chunk_keys.keys))
    distances = key_indices - _min_per_key(chunk_keys.keys, key_indices)
    bounds = run_bounds(chunk_keys.rows, chunk_keys.tags - key_indices)
    manifest = {
        "docs": doc_ids[chunk_keys.rows[bounds[:-1]]],
        "firsts": chunk_keys.tags[bounds[:-1]],
        "sizes": np.diff(bounds),
        "distances": distances,
    }
    packed = {
        name: [manifest[name].astype(dtype).tobytes()]
        for name, dtype in _MANIFEST_DTYPES.items()
    }
    yield pa.record_batch({"sender": doc_ids[:1], **packed})

    first_seen = np.flatnonzero(distances == 0)
    entries = {
        "key": chunk_keys.keys[first_seen],
        "least_id": doc_ids[chunk_keys.rows[first_seen]],
        "number": first_seen,
    }
    entries["chunk"] = np.broadcast_to(doc_ids[0], len(first_seen))
    yield bucket_exchange.pack(assign_buckets(entries["key"], buckets), entries)


def _resolve_matches(matches: Columns, manifest: Columns) -> pa.Table:
    """Propagate each match to all positions with its key, then merge adjacent equal matches."""
    doc_ids = np.repeat(manifest["docs"], manifest["sizes"])
    positions = concat_ranges(manifest["firsts"], manifest["sizes"])
    key_indices = np.arange(len(doc_ids))
    min_ids = doc_ids.copy()
    min_ids[matches["number"]] = matches["least_id"]
    min_ids = min_ids[key_indices - manifest["distances"]]

    bounds = run_bounds(doc_ids, positions - key_indices, min_ids)
    is_repeat = (min_ids < doc_ids)[bounds[:-1]]
    starts = bounds[:-1][is_repeat]
    ends = bounds[1:][is_repeat] - 1
    return pa.table(
        [doc_ids[starts], positions[starts], positions[ends], min_ids[starts]],
        names=_RUN_COLUMNS,
    )


def _min_per_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each entry, return the minimum value among all entries with the same key."""
    order = np.argsort(keys)
    bounds = run_bounds(keys[order])
    min_values = np.empty_like(values)
    min_values[order] = np.repeat(
        np.minimum.reduceat(values[order], bounds[:-1]), np.diff(bounds)
    )
    return min_values
