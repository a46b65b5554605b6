"""Pack documents into training sequences using first-fit decreasing within random groups."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from civiclake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    run_indices,
    concat_ranges,
    run_bounds,
    iter_text_chunks,
)
from civiclake.llm.corpus import (
    filter_by_ids,
    materialize_ids,
    estimate_num_buckets,
    texts,
    exclude_ids,
)
from civiclake.llm.memory import returning_memory
from civiclake.llm.tokens import Vocabulary

_PIECE_FIELDS = ("doc_id", "copy", "start", "doc_tokens", "length", "offset")
_SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, "
    f"pieces array<struct<{', '.join(f'{name}: bigint' for name in _PIECE_FIELDS)}>>"
)

# Identical rows are tokenized once per batch of this many copies.
_COPIES_PER_ROW = 256


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 4096,
    group_bytes: int = 4 * 2**20,
    seed: int = 0,
    pad_id: int = 0,
) -> DataFrame:
    """Return sequences of up to `capacity` tokens as `sequence_id`, `n_tokens`, `ids` and `pieces`.

    `ids` holds little-endian unsigned 32-bit integers, padded to `capacity` unless `n_tokens` is a
    power of two. Only documents longer than `capacity` are split, into full pieces and a remainder.
    Each piece records its `doc_id`, its `start` within the document's `doc_tokens`, its `length`,
    and its `offset` in the sequence.

    All rows are packed, including those with a null id; null or empty text encodes to just the end
    token. Identical rows, such as those from mixing, get distinct `copy` values and are assigned to
    groups independently.

    Pieces are hash-partitioned into groups of about `group_bytes` of text. This bounds task size at
    the cost of about half a sequence of padding per group. Ties are also broken by hash, so the
    result does not depend on row order.
    """
    docs = texts(docs)
    num_groups = estimate_num_buckets(docs, group_bytes)
    id_type = vocabulary.id_type

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with returning_memory():
            for chunk in iter_text_chunks(batches):
                yield _tokenize_and_split(chunk, vocabulary, capacity)

    def pack_group(pieces: pa.Table) -> pa.Table:
        with returning_memory():
            sequences = _pack_pieces(pieces, id_type, capacity, pad_id)
        # The longest pieces are packed first; permute sequence ids to remove that ordering bias.
        group_id = pieces["group"][0].as_py()
        local_ids = np.random.default_rng([abs(seed), group_id]).permutation(
            sequences.num_rows
        )
        return sequences.add_column(
            0, "sequence_id", pa.array(local_ids * num_groups + group_id)
        )

    piece_ddl = "start bigint, doc_tokens bigint, length bigint, ids binary"
    return (
        _with_copy_ranges(docs)
        .mapInArrow(
            tokenize_batches,
            f"doc_id bigint, first_copy bigint, last_copy bigint, {piece_ddl}",
        )
        .withColumn("copy", explode(sequence("first_copy", "last_copy")))
        .withColumn("lot", xxhash64(lit(seed), "doc_id", "copy", "start", "ids"))
        .withColumn("group", pmod("lot", lit(num_groups)))
        .groupBy("group")
        .applyInArrow(pack_group, _SEQUENCE_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its `sequence_id` and token `ids`."""
    piece_token_ids = substring("ids", (4 * col("offset") + 1), 4 * col("length"))
    return sequences.select(inline("pieces"), "sequence_id", "ids").withColumn(
        "ids", piece_token_ids
    )


def first_fit(lengths: Iterable[int], capacity: int, max_bins: int) -> Iterator[int]:
    """Yield the index of the first bin with enough free space for each length.

    Bins are the leaves of a tournament tree whose internal nodes store the maximum free space in
    their subtree, so finding and updating a bin takes logarithmic time (Johnson, 1974).
    """
    num_leaves = 1 << (max_bins - 1).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        yield node - num_leaves
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])


def _with_copy_ranges(docs: DataFrame) -> DataFrame:
    """Collapse rows with the same id and text into `first_copy` to `last_copy` ranges."""
    zero = lit(0).cast("bigint")
    duplicate_ids, num_duplicates = materialize_ids(
        docs.groupBy("doc_id").count().filter(col("count") > 1)
    )
    if not num_duplicates:
        return docs.withColumns({"first_copy": zero, "last_copy": zero})
    has_null_id = col("doc_id").isNull()
    max_copy_index = col("count") - 1
    unique_docs = exclude_ids(docs.filter(~has_null_id), duplicate_ids)
    copy_ranges = (
        filter_by_ids(docs, duplicate_ids)
        .union(docs.filter(has_null_id))
        .groupBy("doc_id", "text")
        .count()
        .withColumn(
            "first_copy", explode(sequence(zero, max_copy_index, lit(_COPIES_PER_ROW)))
        )
        .withColumn(
            "last_copy", least(col("first_copy") + _COPIES_PER_ROW - 1, max_copy_index)
        )
        .drop("count")
    )
    # Repartition the later ranges so that one task does not expand every copy of a hot row.
    is_first_range = col("first_copy") == 0
    return (
        unique_docs.withColumns({"first_copy": zero, "last_copy": zero})
        .union(copy_ranges.filter(is_first_range))
        .union(copy_ranges.filter(~is_first_range).repartition("doc_id", "first_copy"))
    )


def _tokenize_and_split(
    chunk: pa.RecordBatch, vocabulary: Vocabulary, capacity: int
) -> pa.RecordBatch:
    token_ids, doc_offsets = vocabulary.encode(chunk["text"])
    doc_tokens = np.diff(doc_offsets)
    piece_counts = -(-doc_tokens // capacity)
    row_indices = run_indices(piece_counts)
    starts = concat_ranges(0, piece_counts) * capacity
    piece_offsets = np.append(doc_offsets[row_indices] + starts, len(token_ids))
    passthrough = chunk.drop_columns("text").take(row_indices)
    return pa.record_batch(
        [
            *passthrough.columns,
            starts,
            doc_tokens[row_indices],
            np.diff(piece_offsets),
            to_binary_array(token_ids, piece_offsets),
        ],
        [*passthrough.schema.names, "start", "doc_tokens", "length", "ids"],
    )


def _pack_pieces(
    pieces: pa.Table, id_type: str, capacity: int, pad_id: int
) -> pa.Table:
    lengths = pieces["length"].to_numpy()
    longest_first = np.lexsort((pieces["lot"].to_numpy(), -lengths))
    bins = np.fromiter(
        first_fit(lengths[longest_first].tolist(), capacity, len(lengths)), np.int64
    )
    order = longest_first[np.argsort(bins, kind="stable")]
    pieces = pieces.take(order).combine_chunks().to_batches()[0]
    lengths = lengths[order]

    bins.sort()
    bin_bounds = run_bounds(bins)
    token_offsets = lengths_to_offsets(lengths)
    token_counts = np.diff(token_offsets[bin_bounds])
    piece_offsets = token_offsets[:-1] - token_offsets[bin_bounds[bins]]
    sequence_offsets = lengths_to_offsets(
        np.where(token_counts & (token_counts - 1), capacity, token_counts)
    )
    token_ids = np.full(sequence_offsets[-1], pad_id, "<u4")
    token_ids[concat_ranges(sequence_offsets[bins] + piece_offsets, lengths)] = (
        get_bytes_and_offsets(pieces["ids"])[0].view(id_type)
    )

    piece_metadata = pieces.append_column("offset", pa.array(piece_offsets)).select(
        _PIECE_FIELDS
    )
    piece_lists = pa.ListArray.from_arrays(
        bin_bounds.astype(np.int32), piece_metadata.to_struct_array()
    )
    return pa.table(
        {
            "n_tokens": token_counts,
            "ids": to_binary_array(token_ids, sequence_offsets),
            "pieces": piece_lists,
        }
    )
