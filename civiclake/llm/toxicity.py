"""Toxicity scoring by compressing short windows with a toxic and a non-toxic zstd dictionary.

Toxic text consists mostly of ordinary words. The built-in zstd trainer selects frequent segments,
so it would fill both dictionaries with different ordinary text and mask the few discriminative
words. The dictionaries are therefore trained contrastively. The toxic dictionary holds the words
that are strongly overrepresented in toxic text. The non-toxic one holds similarly spelled non-toxic
words, which the toxic one repeats at the same match offset so that they cancel out.
"""

from dataclasses import dataclass
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    inline,
    length,
    lit,
    pmod,
    xxhash64,
)

from civiclake.llm.arrays import (
    Words,
    to_binary_array,
    lengths_to_offsets,
    mix64,
    run_indices,
    normalize_texts,
    concat_ranges,
)
from civiclake.llm.calibration import Calibration, calibrate_from_sample
from civiclake.llm.corpus import sample_per_class, map_texts, texts

_WINDOW_WORDS = 8
_MIN_MATCH = 5
_MAX_WORD_BYTES = 40
_NUM_FOLDS = 4
# Compressible padding. Without it zstd would store a short window raw, regardless of matches.
_TAIL = b"\1" * 24
# Number of top compression gains used to score a text, regardless of their position or its length.
_NUM_GAINS = 3


@dataclass(frozen=True)
class Dictionaries:
    """Raw content of the non-toxic (`ordinary`) and toxic zstd dictionaries."""

    ordinary: bytes
    toxic: bytes

    def measure(self, values: pa.Array) -> tuple[np.ndarray, list[str | None]]:
        """Return each text's top compression gains and the window containing the highest one.

        All windows are compressed with both dictionaries. Whole-byte sizes are too coarse to
        isolate one word, so windows that compress better with the toxic dictionary are measured
        again word by word. A word's gain is the fraction of compressed size that dictionary saves.
        """
        windows, window_counts = _windows(values)
        candidates = np.flatnonzero(
            _sizes(windows, self.toxic) < _sizes(windows, self.ordinary)
        )
        words = [windows[candidate].split()[:-1] for candidate in candidates]
        padded_words = [
            b" " + word + b" " + _TAIL for word in chain.from_iterable(words)
        ]
        ordinary_sizes = _sizes(padded_words, self.ordinary)
        toxic_sizes = _sizes(padded_words, self.toxic)
        gains = (ordinary_sizes - toxic_sizes) / np.maximum(
            ordinary_sizes - _sizes([_TAIL], self.ordinary), 1
        )

        window_ids = np.repeat(candidates, np.fromiter(map(len, words), np.int64))
        row_ids = run_indices(window_counts)[window_ids]
        order = np.lexsort((-gains, row_ids))
        ranks = concat_ranges(0, np.bincount(row_ids))
        top_gains = np.zeros((len(values), _NUM_GAINS))
        worst_windows = [None] * len(values)
        for i, rank in zip(
            order[ranks < _NUM_GAINS], ranks[ranks < _NUM_GAINS], strict=True
        ):
            top_gains[row_ids[i], rank] = max(gains[i], 0)
            if rank == 0 and gains[i] > 0:
                worst_windows[row_ids[i]] = (
                    windows[window_ids[i]].removesuffix(_TAIL).strip().decode()
                )
        return top_gains, worst_windows


@dataclass(frozen=True)
class ToxicityClassifier:
    """Trained dictionaries and the calibration that maps compression gains to a score."""

    dictionaries: Dictionaries
    calibration: Calibration


def fit_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 5000,
    vocabulary_words: int = 60_000,
    dictionary_words: int = 4000,
) -> ToxicityClassifier:
    """Train a classifier on up to `per_class` toxic (`label` 1) and non-toxic (0) documents.

    Only the counts of the `vocabulary_words` most frequent words are collected, and each class
    contributes up to `dictionary_words` to the dictionaries. Gain thresholds are calibrated by
    cross-fitting: each document is measured with dictionaries trained without it.
    """
    fold = pmod(xxhash64("text"), lit(_NUM_FOLDS)).alias("fold")
    sample = sample_per_class(docs, labels, per_class).select(
        "label", "weight", fold, "text"
    )
    words, counts = _count_contexts(sample, vocabulary_words)
    totals = counts.sum(axis=0)
    fold_dicts = [
        _train_dictionaries(words, totals - held_out, dictionary_words)
        for held_out in counts
    ]

    def compute_out_of_fold_gains(batch: pa.RecordBatch) -> np.ndarray:
        top_gains = np.zeros((batch.num_rows, _NUM_GAINS))
        for fold_id in batch["fold"].unique().to_pylist():
            in_fold = batch["fold"].to_numpy() == fold_id
            top_gains[in_fold], _ = fold_dicts[fold_id].measure(
                batch["text"].filter(in_fold)
            )
        return top_gains.T

    gains_schema = ", ".join(f"gain_{rank} double" for rank in range(_NUM_GAINS))
    calibration = calibrate_from_sample(
        map_texts(sample, compute_out_of_fold_gains, gains_schema).drop("fold")
    )
    return ToxicityClassifier(
        _train_dictionaries(words, totals, dictionary_words), calibration
    )


def score_toxicity(
    docs: DataFrame, classifier: ToxicityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `score`, `predicted` (1 if score >= `threshold`) and `worst_window` per row.

    The score is the probability of toxicity given the top gains across all windows of the text.
    `worst_window` is null if no gain is positive, as for null or empty text. A classifier trained
    without labels always scores 0.5. Scoring uses only the text, so rows with null or duplicate ids
    are treated like any other. No shuffle is required.
    """

    def score_batch(batch: pa.RecordBatch) -> list:
        top_gains, worst_windows = classifier.dictionaries.measure(batch["text"])
        scores = classifier.calibration.probability(top_gains)
        return [
            scores,
            (scores >= threshold).astype(np.int32),
            pa.array(worst_windows, pa.string()),
        ]

    return map_texts(
        texts(docs), score_batch, "score double, predicted int, worst_window string"
    )


def _windows(values: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Return all windows, with one space around each word, and the window count per text."""
    words = Words(normalize_texts(values))
    is_letter = words.data != 32
    buffer = b" " + words.data[is_letter | np.roll(is_letter, 1)].tobytes()
    counts = -(-np.diff(words.bounds) // _WINDOW_WORDS)
    window_starts = (
        words.bounds[run_indices(counts)] + concat_ranges(0, counts) * _WINDOW_WORDS
    )
    offsets = lengths_to_offsets(words.lengths + 1)[
        np.append(window_starts, len(words.starts))
    ]
    return [
        buffer[start : end + 1] + _TAIL for start, end in pairwise(offsets.tolist())
    ], counts


def _sizes(windows: list[bytes], dictionary_content: bytes) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=_MIN_MATCH,
        window_log=19,
        hash_log=17,
        chain_log=16,
        # Many words share a stem, so the match search must be deep enough to try them all.
        search_log=6,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_content, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    )
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )


def _count_contexts(
    sample: DataFrame, max_words: int
) -> tuple[list[bytes], np.ndarray]:
    """Return the most frequent words and their distinct context counts by fold, label and word.

    A context is the pair of adjacent words. Counting contexts instead of occurrences prevents the
    benign words of a heavily duplicated toxic document from appearing toxic.
    """

    def extract_word_contexts(batch: pa.RecordBatch) -> list[pa.Array]:
        words = Words(normalize_texts(batch["text"]))
        hashes = words.hashes()
        row_ids = run_indices(np.diff(words.bounds))
        prev_hashes, next_hashes = (
            np.roll(hashes, shift) * (np.roll(row_ids, shift) == row_ids)
            for shift in (1, -1)
        )
        prev_hashes[:1] = next_hashes[-1:] = 0
        letters = words.data[words.data != 32]
        pairs = pa.StructArray.from_arrays(
            [
                to_binary_array(letters, lengths_to_offsets(words.lengths)),
                (mix64(prev_hashes) ^ next_hashes).view(np.int64),
            ],
            ["word", "context"],
        )
        return [pa.ListArray.from_arrays(words.bounds.astype(np.int32), pairs)]

    fold_labels = [(fold, label) for fold in range(_NUM_FOLDS) for label in (0, 1)]
    count_exprs = [
        count_if((col("fold") == f) & (col("label") == k)) for f, k in fold_labels
    ]
    vocabulary = (
        map_texts(
            sample,
            extract_word_contexts,
            "uses array<struct<word: binary, context: bigint>>",
        )
        .select("label", "fold", inline("uses"))
        .filter(length("word") <= _MAX_WORD_BYTES)
        .groupBy("word", "context", "label")
        .agg(F.min("fold").alias("fold"))
        .groupBy("word")
        .agg(count("*").alias("total"), *count_exprs)
        .orderBy(desc("total"), "word")
        .limit(max_words)
        .toArrow()
    )
    counts = np.array([column.to_numpy() for column in vocabulary.columns[2:]])
    return vocabulary["word"].to_pylist(), counts.reshape(
        _NUM_FOLDS, 2, vocabulary.num_rows
    )


def _train_dictionaries(
    words: list[bytes], counts: np.ndarray, max_words: int
) -> Dictionaries:
    ordinary_counts, toxic_counts = counts
    toxic_share = (toxic_counts.sum() + 1) / (counts.sum() + 2)
    expected = np.outer([1 - toxic_share, toxic_share], counts.sum(axis=0))
    # Log-likelihood ratio of each word's observed against expected counts (Dunning, 1993). It must
    # exceed what a word would reach by chance in a vocabulary of this size.
    llr = (counts * np.log(np.maximum(counts, 1) / np.maximum(expected, 1e-9))).sum(
        axis=0
    )
    is_significant = llr > max(1, np.log1p(np.count_nonzero(toxic_counts)) - 2)
    is_overrepresented = (
        toxic_counts * (1 - toxic_share) > 8 * ordinary_counts * toxic_share
    )
    selected = np.flatnonzero(is_significant & is_overrepresented)
    toxic_words = [
        words[i]
        for i in selected[np.argsort(-llr[selected], kind="stable")][:max_words]
    ]

    toxic_ngrams = {ngram for word in toxic_words for ngram in _byte_ngrams(word)}
    by_frequency = np.argsort(-ordinary_counts, kind="stable")
    benign_words = (
        words[i]
        for i in by_frequency[
            (~is_overrepresented & (ordinary_counts > 0))[by_frequency]
        ]
    )
    similar_words = (
        word for word in benign_words if not toxic_ngrams.isdisjoint(_byte_ngrams(word))
    )
    # Matches near the end of a dictionary are cheapest to encode, so frequent words go last.
    shared_words = list(islice(similar_words, max_words))[::-1]
    return Dictionaries(
        _build_dictionary_content(shared_words),
        _build_dictionary_content(toxic_words + shared_words),
    )


def _byte_ngrams(word: bytes) -> list[bytes]:
    padded = b" " + word + b" "
    return [padded[i : i + _MIN_MATCH] for i in range(len(padded) - _MIN_MATCH + 1)]


def _build_dictionary_content(words: list[bytes]) -> bytes:
    # zstd does not index the first and last few bytes of a dictionary.
    return b" ".join([bytes(8), *words, bytes(8)])
