"""Deduplicate passages across documents using MinHash LSH over paragraphs.

A paragraph is a single line of any length, or a run of short lines. Paragraphs whose MinHash
signatures match in a band are compared by exact Jaccard index, and each connected component of
similar paragraphs is kept only in its earliest document.

Banding misses passages that are embedded in a longer paragraph or wrapped differently. The same
pass therefore also emits excerpts selected by winnowing: runs of words that start where a shingle
hash is a local minimum (Schleimer, Wilkerson and Aiken, SIGMOD 2003). The starts depend only on
the passage, so its copies produce the same excerpts regardless of position. A second pass hashes
every word window around the shared excerpts to find the exact boundaries of each duplicate.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    inline,
    lit,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from civiclake.algorithms.frames import with_column_barrier
from civiclake.llm.arrays import (
    Words,
    lengths_to_offsets,
    mix64,
    run_indices,
    concat_ranges,
    run_bounds,
    iter_text_chunks,
)
from civiclake.llm.corpus import (
    filter_by_ids,
    broadcast_if_small,
    freeing_shuffles,
    materialize_ids,
    deduplicate_by_id,
    estimate_num_buckets,
    texts,
    exclude_ids,
)
from civiclake.llm.repeated_runs import find_repeated_runs
from civiclake.llm.shared_keys import Keys, find_shared_keys
from civiclake.llm.shingles import Similarity, split_lowercase_words, rolling_hashes
from civiclake.llm.tiles import TileSize, similar_components
from civiclake.storage import materialize, materialize_with_count, temporary_copy

# This much text produces about one million band and excerpt keys.
_BUCKET_BYTES = 8 * 2**20
_BUCKET_WINDOWS = 500_000
_MAX_HASHES = 64
_SHINGLES_PER_SEGMENT = 64

# A paragraph's packed range stores its first line in these low bits and the number of additional
# lines above them. A run of windows packs its first word and additional window count the same way.
_LINE_BITS = 31

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "n_removed_words": pa.int64()}
    | {"removed_spans": pa.list_(_SPAN_TYPE), "keepers": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class PassageConfig:
    """Settings for detecting duplicate passages.

    Adjacent or overlapping duplicates are merged, and a merged span is removed if it has at least
    `min_words` words. Two paragraphs at the `similarity` threshold are compared with probability
    `recall`, and more similar ones almost always. Runs of short lines must also have the same first
    and last shingles, so that a line next to a duplicate is not removed with it. A verbatim copy
    of at least `min_words` words is always found, with exact boundaries. The length of the
    excerpts used to find it, `min_words - slack_words`, affects only performance.
    """

    min_words: int = 40
    slack_words: int = 10
    similarity: Similarity = Similarity()
    recall: float = 0.995

    def __post_init__(self):
        if not 0 <= self.slack_words <= self.min_words - self.similarity.shingle_words:
            raise ValueError("need 0 <= slack_words <= min_words - shingle_words")


def tune_bands(percent: int, recall: float) -> tuple[int, int]:
    """Return the band count and rows per band that reach `recall` at a Jaccard index of `percent`.

    Longer bands give fewer false positives, so the longest that fits the hash budget is chosen.
    """

    def required_bands(rows_per_band: int) -> int:
        miss_probability = max(1 - (percent / 100) ** rows_per_band, 1e-12)
        return math.ceil(math.log(1 - recall) / math.log(miss_probability))

    rows_per_band = 1
    while (rows_per_band + 1) * required_bands(rows_per_band + 1) <= _MAX_HASHES:
        rows_per_band += 1
    return required_bands(rows_per_band), rows_per_band


def remove_repeated_passages(
    docs: DataFrame,
    passages: PassageConfig = PassageConfig(),
    tile: TileSize = TileSize(),
) -> DataFrame:
    """Return each document's `doc_id`, deduplicated `text`, `n_removed_words` and `removed_spans`.

    The document with the lowest id keeps all of its occurrences of a passage. `has_repeats` flags
    both that document and those the passage is removed from. Spans are half-open code point ranges
    in the original text. Other texts are unchanged; null and fully duplicated texts become empty.
    Rows with a null id are dropped, and rows sharing an id are one document (`deduplicate_by_id`).
    """

    def remove_batch_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            rows = (
                _remove_spans(**row, min_words=passages.min_words)
                for row in chunk.to_pylist()
            )
            yield pa.RecordBatch.from_pylist(
                [row for row in rows if row["n_removed_words"]], _RESULT_SCHEMA
            )

    with freeing_shuffles(docs.sparkSession):
        docs = deduplicate_by_id(texts(docs))
        repeats = materialize(_find_repeats(docs, passages, tile))
        affected_ids, _ = materialize_ids(repeats)
        tagged_docs = filter_by_ids(docs, affected_ids).join(repeats, "doc_id")
        modified_docs = materialize(
            tagged_docs.mapInArrow(
                remove_batch_spans, from_arrow_schema(_RESULT_SCHEMA)
            )
        )
        modified_ids, _ = materialize_ids(modified_docs)
        canonical_ids, _ = materialize_ids(
            modified_docs.select(explode("keepers").alias("doc_id")).distinct()
        )

    unchanged_docs = (
        exclude_ids(docs, modified_ids)
        .join(canonical_ids, col("doc_id") == col("listed_id"), "left")
        .select("doc_id", "text", lit(0), array(), col("listed_id").isNotNull())
    )
    return (
        modified_docs.drop("keepers")
        .withColumn("has_repeats", lit(True))
        .union(unchanged_docs)
    )


def passage_keys(values: pa.Array, passages: PassageConfig) -> Keys:
    """Return the paragraph band keys and excerpt hashes of the texts.

    An excerpt's tag is the index of its first word; a paragraph's is -1 minus its packed range.
    """
    words = split_lowercase_words(values)
    word_hashes = words.hashes()
    shingles = rolling_hashes(word_hashes, passages.similarity.shingle_words)
    paragraph_keys = _paragraph_keys(words, word_hashes, shingles, passages)
    all_keys = *paragraph_keys, _excerpt_keys(words, shingles, passages)
    return Keys(*map(np.concatenate, zip(*all_keys, strict=True)))


def window_keys(values: pa.Array, excerpts: pa.Array, passages: PassageConfig) -> Keys:
    """Hash the candidate windows of `min_words` words around each text's shared excerpts.

    A duplicate window has a shared excerpt within `slack_words` of its start, or shortly before
    it in periodic text. A window's tag is the index of its first word.
    """
    words = split_lowercase_words(values)
    length = passages.min_words
    rows = run_indices(excerpts.value_lengths().to_numpy())
    anchors = words.bounds[rows] + excerpts.flatten().to_numpy()
    range_starts = np.maximum(anchors - passages.slack_words, words.bounds[rows])
    range_ends = np.minimum(anchors + length // 2, words.bounds[rows + 1] - length) + 1
    n_opened, n_closed = (
        np.bincount(idx, minlength=words.bounds[-1] + 1)
        for idx in (range_starts, range_ends)
    )
    starts = np.flatnonzero(np.cumsum(n_opened - n_closed))

    rows = np.searchsorted(words.bounds, starts, side="right") - 1
    width = passages.similarity.shingle_words
    keys = _run_hashes(rolling_hashes(words.hashes(), width), starts, length, width)
    return Keys(rows, starts - words.bounds[rows], keys)


def _find_repeats(
    docs: DataFrame, passages: PassageConfig, tile: TileSize
) -> DataFrame:
    """Return per `doc_id` the paragraph and window `tags` found in earlier documents (`keepers`)."""
    key_fn = partial(passage_keys, passages=passages)
    shared_keys, _ = find_shared_keys(
        docs, key_fn, estimate_num_buckets(docs, _BUCKET_BYTES), by_id=True
    )
    # Both searches read the same copy, so that the texts are joined with their keys only once.
    with temporary_copy(_find_candidates(docs, shared_keys)) as candidates:
        exact_matches = _shared_windows(candidates, passages)
        fuzzy_matches = similar_components(
            _extract_paragraphs(candidates), passages.similarity, tile
        )
    return (
        exact_matches.union(fuzzy_matches.select("node.*", "component.doc_id"))
        .where("least_id < doc_id")
        .groupBy("doc_id")
        .agg(collect_list(struct("tag", "least_id")).alias("found"))
        .selectExpr("doc_id", "found.tag AS tags", "found.least_id AS keepers")
    )


def _find_candidates(docs: DataFrame, shared_keys: DataFrame) -> DataFrame:
    """Return documents with shared keys, plus the tags of the matching `excerpts` and `paragraphs`.

    Each paragraph has a `tag` and `groups`, which identify the first occurrence of each shared band.
    """
    tag = col("tag")
    bands_by_paragraph = shared_keys.where(tag < 0).groupBy("doc_id", "tag")
    doc_tags = (
        bands_by_paragraph.agg(collect_set("holder").alias("groups"))
        .unionByName(
            shared_keys.where(tag >= 0).select("doc_id", "tag"),
            allowMissingColumns=True,
        )
        .groupBy("doc_id")
        .agg(
            collect_set(when(tag >= 0, tag)).alias("excerpts"),
            collect_list(when(tag < 0, struct("tag", "groups"))).alias("paragraphs"),
        )
    )
    ids_per_doc = size("excerpts") + size(flatten("paragraphs.groups"))
    doc_tags, count = materialize_with_count(doc_tags, ids_per_doc)
    candidate_ids, _ = materialize_ids(doc_tags)
    return filter_by_ids(docs, candidate_ids).join(
        broadcast_if_small(doc_tags, count), "doc_id"
    )


def _extract_paragraphs(candidates: DataFrame) -> DataFrame:
    """Return `item` (`doc_id`, `tag`), `text` and `groups` for each paragraph that shares a band."""
    paragraph_docs = candidates.where(size("paragraphs") > 0)
    return (
        with_column_barrier(paragraph_docs, "lines", split("text", "\n"))
        .select("doc_id", inline(transform("paragraphs", _with_text)))
        .select(struct("doc_id", "tag").alias("item"), "text", "groups")
    )


def _with_text(paragraph: Column) -> Column:
    """Add a `text` field to a paragraph struct by slicing the document's `lines`."""
    packed_range = -1 - paragraph["tag"]
    first_line = packed_range.bitwiseAND(2**_LINE_BITS - 1)
    n_extra = shiftright(packed_range, _LINE_BITS)
    lines = F.slice("lines", (first_line + 1).cast("int"), (n_extra + 1).cast("int"))
    return paragraph.withField("text", array_join(lines, "\n"))


def _shared_windows(candidates: DataFrame, passages: PassageConfig) -> DataFrame:
    """Return `doc_id`, `tag` (the packed range) and `least_id` for each run of repeated windows."""
    excerpt_docs = candidates.where(size("excerpts") > 0).select(
        "doc_id", "text", "excerpts"
    )
    n_excerpts = excerpt_docs.agg(F.sum(size("excerpts"))).first()[0] or 0
    n_buckets = n_excerpts * (passages.slack_words + 1) // _BUCKET_WINDOWS + 1
    runs = find_repeated_runs(
        excerpt_docs, partial(window_keys, passages=passages), n_buckets
    )
    packed_range = col("first") + shiftleft(col("last") - col("first"), _LINE_BITS)
    return runs.select("doc_id", packed_range.alias("tag"), "least_id")


def _paragraph_keys(
    words: Words, word_hashes: np.ndarray, shingles: np.ndarray, passages: PassageConfig
) -> Iterator[Keys]:
    """Yield keys for lines shorter than a shingle, for the other lines, and for short-line runs."""
    line_starts = np.union1d(np.flatnonzero(words.data == ord("\n")) + 1, words.origins)
    offsets = np.searchsorted(words.starts, line_starts)
    doc_first_lines = np.searchsorted(line_starts, words.origins)
    n_words = np.diff(offsets)
    rows = run_indices(np.diff(doc_first_lines))
    width = passages.similarity.shingle_words

    def tag_keys(
        first_lines: np.ndarray, last_lines: np.ndarray, keys: np.ndarray
    ) -> Keys:
        packed_ranges = (first_lines - doc_first_lines[rows[first_lines]]) | (
            last_lines - first_lines
        ) << _LINE_BITS
        n_keys = keys.shape[1]
        return Keys(
            np.repeat(rows[first_lines], n_keys),
            np.repeat(-1 - packed_ranges, n_keys),
            keys.ravel(),
        )

    # Lines with a single shingle are similar only if they match exactly.
    tiny_lines = np.flatnonzero((n_words > 0) & (n_words < width))
    keys = np.zeros(len(tiny_lines), np.uint64)
    for position in range(width - 1):
        has_word = n_words[tiny_lines] > position
        keys[has_word] = mix64(
            keys[has_word] + word_hashes[offsets[tiny_lines[has_word]] + position]
        )
    yield tag_keys(tiny_lines, tiny_lines, keys[:, None])

    lines = np.flatnonzero(n_words >= width)
    yield tag_keys(
        lines,
        lines,
        _compute_minhash_bands(
            shingles, offsets[lines], offsets[lines + 1] - width, passages
        ),
    )

    first_lines, last_lines = _find_short_line_runs(offsets, rows, passages.min_words)
    first_idx = offsets[first_lines]
    last_idx = offsets[last_lines + 1] - width
    # Salt with the boundary shingles, or a text's overlapping runs would chain into one component.
    salts = mix64(mix64(shingles[first_idx]) + shingles[last_idx])
    yield tag_keys(
        first_lines,
        last_lines,
        _compute_minhash_bands(shingles, first_idx, last_idx, passages)
        + salts[:, None],
    )


def _find_short_line_runs(
    line_offsets: np.ndarray, rows: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last line indices of short-line runs with at least `min_words` words.

    Includes the minimal run starting at each line, which copies share regardless of position, and
    each maximal run of short lines.
    """
    nonempty = np.flatnonzero(np.diff(line_offsets))
    starts = line_offsets[nonempty]
    ends = line_offsets[nonempty + 1]
    is_short = ends - starts < min_words
    run_offsets = run_bounds(rows[nonempty], is_short)
    max_last = np.repeat(run_offsets[1:] - 1, np.diff(run_offsets))
    min_last = np.searchsorted(ends, starts + min_words)
    minimal = np.flatnonzero(is_short & (min_last <= max_last))
    maximal = run_offsets[:-1][(is_short & (min_last < max_last))[run_offsets[:-1]]]
    return (
        nonempty[np.append(minimal, maximal)],
        nonempty[np.append(min_last[minimal], max_last[maximal])],
    )


def _compute_minhash_bands(
    shingles: np.ndarray,
    first_idx: np.ndarray,
    last_idx: np.ndarray,
    passages: PassageConfig,
) -> np.ndarray:
    """Return a row of MinHash band keys for each inclusive range of shingles."""
    n_bands, rows_per_band = tune_bands(passages.similarity.percent, passages.recall)
    # Multiplying by an odd number permutes the 32-bit values, which are already well mixed.
    factors = (
        mix64(np.arange(1, n_bands * rows_per_band + 1, dtype=np.uint64)) | 1
    ).astype(np.uint32)
    minhashes = _min_products(shingles.astype(np.uint32), factors, first_idx, last_idx)
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))[:, None]
    for row in range(rows_per_band):
        keys = mix64(keys + minhashes[row::rows_per_band])
    return keys.T


def _min_products(
    values: np.ndarray, factors: np.ndarray, first_idx: np.ndarray, last_idx: np.ndarray
) -> np.ndarray:
    """Return the minimum of `factor * value` over each inclusive range, with one row per factor.

    Ranges are split into short segments, and each vectorized step processes one value per segment.
    """
    n_segments = (last_idx - first_idx) // _SHINGLES_PER_SEGMENT + 1
    starts = np.repeat(first_idx, n_segments) + _SHINGLES_PER_SEGMENT * concat_ranges(
        0, n_segments
    )
    remaining = np.repeat(last_idx, n_segments) - starts
    order = np.argsort(remaining)
    starts = starts[order]
    remaining = remaining[order]
    minima = factors[:, None] * values[starts]
    for offset in range(1, _SHINGLES_PER_SEGMENT):
        n_finished = np.searchsorted(remaining, offset)
        active = minima[:, n_finished:]
        np.minimum(
            active, factors[:, None] * values[starts[n_finished:] + offset], out=active
        )
    minima = minima.take(np.argsort(order), axis=1)
    return np.minimum.reduceat(minima, lengths_to_offsets(n_segments)[:-1], axis=1)


def _excerpt_keys(words: Words, shingles: np.ndarray, passages: PassageConfig) -> Keys:
    length = passages.min_words - passages.slack_words
    slack = passages.slack_words
    n_words = np.diff(words.bounds)
    rows = run_indices(n_words)
    positions = concat_ranges(0, n_words)
    last_starts = np.where(n_words >= passages.min_words, n_words - length, -1)
    is_valid_start = positions <= np.repeat(last_starts, n_words)

    def rolling_reduce(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return reduce(
            ufunc, (values[i : len(values) - slack + i] for i in range(slack + 1))
        )

    # Winnowing: select a start if it has the minimum rank in any window of `slack + 1` starts.
    max_rank = np.iinfo(np.uint32).max
    ranks = np.where(is_valid_start, shingles.astype(np.uint32), max_rank)
    minima = rolling_reduce(np.minimum, np.pad(ranks, slack, constant_values=max_rank))
    starts = np.flatnonzero(
        is_valid_start & (ranks == rolling_reduce(np.maximum, minima))
    )

    keys = _run_hashes(shingles, starts, length, passages.similarity.shingle_words)
    # In periodic text every start ties. Two starts per excerpt length are enough to cover it.
    tie_offsets = run_bounds(
        keys, rows[starts], positions[starts] // max(1, length // 2)
    )
    keep_mask = np.zeros(len(starts), bool)
    keep_mask[tie_offsets[:-1]] = keep_mask[tie_offsets[1:] - 1] = True
    return Keys(rows[starts[keep_mask]], positions[starts[keep_mask]], keys[keep_mask])


def _run_hashes(
    shingles: np.ndarray, starts: np.ndarray, length: int, width: int
) -> np.ndarray:
    """Hash the `length` words at each start by combining shingles of `width` words."""
    keys = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, length - width, width), length - width):
        keys = mix64(keys + shingles[starts + offset])
    return keys


def _remove_spans(
    doc_id: int, text: str, tags: list[int], keepers: list[int], min_words: int
) -> dict:
    code_points = np.frombuffer(f"\n{text}\n".encode("utf-32-le"), "<u4")
    is_space = (code_points == 32) | (code_points - 9 < 5)
    word_spans = np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2)
    line_offsets = (
        word_spans[:, 0].searchsorted(np.flatnonzero(code_points == ord("\n"))).tolist()
    )
    is_removed = np.zeros(len(word_spans), bool)
    match_starts = []
    for tag in tags:
        if tag < 0:
            n_extra, line = divmod(-1 - tag, 2**_LINE_BITS)
            first = line_offsets[line]
            end = line_offsets[line + n_extra + 1]
        else:
            n_extra, first = divmod(tag, 2**_LINE_BITS)
            end = first + n_extra + min_words
        is_removed[first:end] = True
        match_starts.append(first)

    line_starts = set(line_offsets)
    spans = []
    kept_parts = []
    position = 0
    for first, end in np.flatnonzero(np.diff(is_removed, prepend=0, append=0)).reshape(
        -1, 2
    ):
        if end - first < min_words:
            is_removed[first:end] = False
            continue
        # Strip whitespace from one side only, chosen to preserve line breaks.
        if first in line_starts:
            start = word_spans[first][0]
            stop = word_spans[end][0] if end < len(word_spans) else len(text)
        else:
            start = word_spans[first - 1][1]
            stop = word_spans[end - 1][1]
        spans.append({"start": start, "end": stop})
        kept_parts.append(text[position:start])
        position = stop
    return {
        "doc_id": doc_id,
        "text": "".join(kept_parts) + text[position:],
        "n_removed_words": int(is_removed.sum()),
        "removed_spans": spans,
        "keepers": sorted(set(compress(keepers, is_removed[match_starts]))),
    }
