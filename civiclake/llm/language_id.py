"""Language identification with error-correcting output codes.

Each language has a codeword. For each bit, a binary classifier over hashed byte n-grams separates
the languages coded 1 from those coded -1 (Dietterich and Bakiri, JAIR 1995). A text is assigned
the language whose codeword minimises the loss against the classifier outputs, with each bit
weighted by its reliability for that language (Escalera, Pujol and Radeva, TPAMI 2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, pmod, xxhash64

from civiclake.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    pad_texts,
    normalize_texts,
    iter_text_chunks,
)
from civiclake.llm.calibration import calibrate
from civiclake.llm.corpus import map_texts, texts

UNDETERMINED = "und"
# Together with the number of buckets, this bounds the n-gram counts collected to the driver.
MAX_LANGUAGES = 256

_BUCKET_BITS = 17
# Odd hash multiplier for each n-gram length in bytes.
_NGRAM_HASH_MULTIPLIERS = {2: 0x9E3779B1, 3: 0x85EBCA6B, 4: 0xC2B2AE35}
_BLOCK_BYTES = 2**17
# Weights are quantised to multiples of 1/128, so sums do not depend on block boundaries.
_WEIGHT_SCALE = 128
# Added to each text's length when averaging weights, which lowers confidence for short texts.
_NEUTRAL_BYTES = 16
_SMOOTHING = 0.01


@dataclass(frozen=True)
class LanguageClassifier:
    """+1/-1 codewords and their `reliability` by language and bit, with one classifier per bit.

    A classifier's log-odds are its mean n-gram weight times its slope, plus its intercept.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    reliability: np.ndarray
    gram_weights: np.ndarray
    slopes: np.ndarray
    intercepts: np.ndarray

    def decode(self, log_odds: np.ndarray) -> np.ndarray:
        """Return scores by text and language: a softmax over negative weighted logistic loss."""
        loss = sum(
            np.logaddexp(0, -bit * log_odds)
            @ (self.reliability * (self.codewords == bit)).T
            for bit in (-1, 1)
        )
        # Two codewords differ in about half their bits, so log-odds are twice the loss difference.
        scores = np.exp(-2 * (loss - loss.min(axis=1, keepdims=True)))
        return scores / scores.sum(axis=1, keepdims=True)


def fit_language_classifier(
    labelled_docs: DataFrame, calibration_rows: int = 2000
) -> LanguageClassifier:
    """Train a language classifier on the `text` of all rows with a non-null `lang`.

    The per-bit classifiers are naive Bayes models over the n-gram counts of all rows, with
    languages weighted equally. Calibration and reliability are estimated from a hash-based sample
    of about `calibration_rows` texts per language; only the sample's margins are collected.
    """
    labelled_docs = texts(labelled_docs, "lang").filter(col("lang").isNotNull())
    doc_counts = dict(
        labelled_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = tuple(sorted(doc_counts))
    codewords = choose_codewords(len(languages))
    if len(languages) < 2:
        empty = np.empty(0)
        return LanguageClassifier(languages, codewords, codewords, empty, empty, empty)

    lang_index = array_position(lit(list(languages)), col("lang")) - 1
    indexed_docs = labelled_docs.withColumn("lang", lang_index.cast("int"))
    gram_weights = _fit_naive_bayes(
        _count_ngrams(indexed_docs, len(languages)), codewords
    )

    sampling_rates = lit(
        [calibration_rows / doc_counts[language] for language in languages]
    )
    uniform = pmod(xxhash64("doc_id", "text"), lit(2**40)) / 2**40
    sample = indexed_docs.filter(uniform < sampling_rates[col("lang")]).select(
        "lang", "text"
    )
    labels, margins = _compute_sample_margins(sample, gram_weights)
    target_bits = codewords[labels] > 0
    calibrations = [
        calibrate(margins[:, [bit]], target_bits[:, bit], np.ones(len(labels)))
        for bit in range(codewords.shape[1])
    ]
    slopes = np.array([calibration.slopes[0] for calibration in calibrations])
    intercepts = np.array([calibration.intercept for calibration in calibrations])

    correct_counts = np.ones(codewords.shape)
    np.add.at(
        correct_counts, labels, (margins * slopes + intercepts > 0) == target_bits
    )
    reliability = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageClassifier(
        languages, codewords, reliability, gram_weights, slopes, intercepts
    )


def identify_languages(
    docs: DataFrame, classifier: LanguageClassifier, min_score_gap: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, its `score` from 0 to 1, and `ambiguous` for each row.

    A prediction is ambiguous if the top two scores differ by less than `min_score_gap`; ties are
    broken alphabetically. If a text is null or has no letters, or the classifier has no languages,
    the result is an ambiguous `und` with score 0. Predictions depend only on the text, so rows with
    null or duplicate ids get no special handling. No shuffle is required.
    """

    def predict(chunk: pa.RecordBatch) -> list:
        # Column 0 represents "undetermined" and is selected only when all scores are 0.
        scores = np.zeros((chunk.num_rows, max(2, len(classifier.languages) + 1)))
        if classifier.languages:
            margins = _compute_margins(chunk["text"], classifier.gram_weights)
            has_letter = np.asarray(pc.match_substring_regex(chunk["text"], r"\pL"))
            decoded = classifier.decode(
                margins * classifier.slopes + classifier.intercepts
            ).round(12)
            scores[has_letter, 1:] = decoded[has_letter]
        second_best, best = np.sort(scores, axis=1)[:, -2:].T
        predictions = pa.array([UNDETERMINED, *classifier.languages]).take(
            scores.argmax(axis=1)
        )
        return [predictions, best, best - second_best < min_score_gap]

    return map_texts(
        texts(docs), predict, "lang_pred string, score double, ambiguous boolean"
    )


def choose_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: exhaustive up to five, otherwise by random search."""
    if num_languages <= 5:
        splits = [
            (1, *rest)
            for rest in product((-1, 1), repeat=max(0, num_languages - 1))
            if -1 in rest
        ]
        return np.array(splits, np.int64).reshape(len(splits), num_languages).T
    rng = np.random.default_rng(num_languages)
    balanced_code = np.tile(
        np.resize([1, -1], num_languages)[:, None],
        math.ceil(6 * math.log2(num_languages)),
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _iter_ngram_blocks(
    text_array: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, list[np.ndarray]]]:
    """Yield the row slice, text start offsets and n-gram hash buckets for each block of bytes.

    N-grams that start in a gap between words or texts carry no signal and map to bucket 0.
    """
    data, offsets = get_bytes_and_offsets(
        pad_texts(normalize_texts(text_array), b" ", b" \0\0\0")
    )
    four_grams = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    for start in range(0, len(four_grams), _BLOCK_BYTES):
        block = four_grams[start : start + _BLOCK_BYTES].copy()
        block *= (block & 0xFF != 0) & (block & 0xFFFF != 0x2020)
        first_row = np.searchsorted(offsets, start, side="right") - 1
        rows = slice(first_row, np.searchsorted(offsets, start + len(block)))
        buckets_by_size = [
            (
                (block & (256**size - 1)) * np.uint32(multiplier) >> (32 - _BUCKET_BITS)
            ).astype(np.intp)
            for size, multiplier in _NGRAM_HASH_MULTIPLIERS.items()
        ]
        yield rows, np.maximum(offsets[rows] - start, 0), buckets_by_size


def _count_ngrams(indexed_docs: DataFrame, num_languages: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((num_languages, 2**_BUCKET_BITS), np.int64)
        for chunk in iter_text_chunks(batches):
            for lang_index in chunk["lang"].unique().to_pylist():
                lang_texts = chunk["text"].filter(pc.equal(chunk["lang"], lang_index))
                for _, _, buckets_by_size in _iter_ngram_blocks(lang_texts):
                    for buckets in buckets_by_size:
                        np.add.at(counts[lang_index], buckets, 1)
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": flat_indices, "count": counts.ravel()[flat_indices]}
        )

    partial_counts = indexed_docs.select("lang", "text").mapInArrow(
        count_partition, "cell bigint, count bigint"
    )
    flat_indices, sums = partial_counts.groupBy("cell").sum("count").toArrow().columns
    totals = np.zeros((num_languages, 2**_BUCKET_BITS))
    totals.ravel()[flat_indices.to_numpy()] = sums.to_numpy()
    totals[:, 0] = 0
    return totals


def _fit_naive_bayes(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Return quantised n-gram log-likelihood ratios of class 1 to class -1, by bit and bucket."""
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    probs += _SMOOTHING / counts.shape[1]
    positive, negative = (
        (codewords == bit) / (codewords == bit).sum(axis=0) for bit in (1, -1)
    )
    return np.rint(
        _WEIGHT_SCALE * np.log((positive.T @ probs) / (negative.T @ probs))
    ).astype("i4")


def _compute_margins(text_array: pa.Array, gram_weights: np.ndarray) -> np.ndarray:
    """Return the mean n-gram weight per byte, indexed by text and bit."""
    sums = np.zeros((len(text_array), len(gram_weights)), np.int64)
    sizes = np.full(len(text_array), _NEUTRAL_BYTES)
    for rows, starts, buckets_by_size in _iter_ngram_blocks(text_array):
        sizes[rows] += np.add.reduceat(buckets_by_size[-1] != 0, starts, dtype=np.int32)
        for bit, weights in enumerate(gram_weights):
            position_weights = sum(weights.take(buckets) for buckets in buckets_by_size)
            sums[rows, bit] += np.add.reduceat(position_weights, starts, dtype=np.int32)
    return sums / (_WEIGHT_SCALE * sizes[:, None])


def _compute_sample_margins(
    sample: DataFrame, gram_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    num_bits = len(gram_weights)

    def compute_packed_margins(chunk: pa.RecordBatch) -> list:
        margins = _compute_margins(chunk["text"], gram_weights)
        return [
            to_binary_array(margins.ravel(), np.arange(chunk.num_rows + 1) * num_bits)
        ]

    # Hash sampling selects all or none of a set of identical rows; deduplicate to limit the size.
    table = (
        map_texts(sample, compute_packed_margins, "margins binary").distinct().toArrow()
    )
    table = table.sort_by([("lang", "ascending"), ("margins", "ascending")])
    margins = np.frombuffer(b"".join(table["margins"].to_pylist()))
    return table["lang"].to_numpy(), margins.reshape(-1, num_bits)
