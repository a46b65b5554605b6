"""Score text quality by compressing with zstandard dictionaries trained on good and bad text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from civiclake.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    run_indices,
    concat_ranges,
    iter_text_chunks,
)
from civiclake.llm.calibration import Calibration, calibrate_from_sample
from civiclake.llm.corpus import sample_per_class, map_texts, texts

# Compress in windows; otherwise a long text's own history would soon outweigh the dictionary.
_WINDOW_BYTES = 1024
_COMPRESSION_LEVEL = 3
_FEATURE_SCHEMA = "size_difference double, good_ratio double, log_bytes double"


@dataclass(frozen=True)
class QualityClassifier:
    """Dictionaries for bad and good text, and the calibration from compressed sizes to a score."""

    bad: bytes
    good: bytes
    calibration: Calibration


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 5000,
    dictionary_windows: int = 6000,
    dictionary_bytes: int = 2**16,
) -> QualityClassifier:
    """Train on up to `per_class` documents from each class: good (`label` 1) and bad (0).

    Two thirds of the sample supply up to `dictionary_windows` training windows per class, the only
    text collected to the driver. The remaining third is held out to calibrate the score.
    """
    sample = sample_per_class(docs, labels, per_class)
    # Split on the text hash so that duplicates cannot leak between the training and holdout sets.
    is_holdout = pmod(xxhash64("text"), lit(3)) == 0
    bad_dict, good_dict = (
        _train_dictionary(
            sample.filter(~is_holdout & (col("label") == label)),
            dictionary_windows,
            dictionary_bytes,
        )
        for label in (0, 1)
    )
    holdout = sample.filter(is_holdout).select("label", "weight", "text")
    features = map_texts(
        holdout,
        lambda chunk: _compute_features(chunk["text"], bad_dict, good_dict).T,
        _FEATURE_SCHEMA,
    )
    return QualityClassifier(bad_dict, good_dict, calibrate_from_sample(features))


def score_quality(
    docs: DataFrame, classifier: QualityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `score`, `predicted` (1 if score >= `threshold`) and `size_difference`.

    `size_difference` is the bytes saved by the good dictionary over the bad one, per byte of text.
    `score` is the probability of good quality given that difference, the text length and the
    compression ratio; repetitive text compresses to almost nothing with either dictionary. Null and
    empty texts have a difference of 0, and a classifier fitted without labels always scores 0.5.
    Each row is scored on its text alone, so null or duplicate ids get no special handling. No
    shuffle is required.
    """

    def score_chunk(chunk: pa.RecordBatch) -> list[np.ndarray]:
        features = _compute_features(chunk["text"], classifier.bad, classifier.good)
        scores = classifier.calibration.probability(features)
        return [scores, (scores >= threshold).astype(np.int32), features[:, 0]]

    return map_texts(
        texts(docs), score_chunk, "score double, predicted int, size_difference double"
    )


def _windows(text_array: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into byte windows and return them with their source row indices."""
    data, text_offsets = get_bytes_and_offsets(text_array)
    window_counts = -(-np.diff(text_offsets) // _WINDOW_BYTES)
    row_indices = run_indices(window_counts)
    window_offsets = np.append(
        text_offsets[row_indices] + concat_ranges(0, window_counts) * _WINDOW_BYTES,
        len(data),
    )
    return to_binary_array(data, window_offsets), row_indices


def _train_dictionary(
    examples: DataFrame, max_windows: int, dictionary_bytes: int
) -> bytes:
    def split_into_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield pa.record_batch({"window": _windows(chunk["text"])[0]})

    windows = examples.select("text").mapInArrow(split_into_windows, "window binary")
    samples = [
        bytes(row[0]) for row in windows.orderBy(xxhash64("window")).take(max_windows)
    ]
    content = b"".join(samples)
    if len(content) <= dictionary_bytes:
        # All the sampled text fits in the dictionary, so no training is needed.
        return content
    return zstandard.train_dictionary(
        dictionary_bytes, samples, k=256, d=8, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _compute_features(
    text_array: pa.Array, bad_dict: bytes, good_dict: bytes
) -> np.ndarray:
    windows, row_indices = _windows(text_array)
    windows = windows.to_pylist()

    def sum_bytes_per_text(buffers: Iterator[bytes]) -> np.ndarray:
        return np.bincount(
            row_indices, np.fromiter(map(len, buffers), np.int64), len(text_array)
        )

    def compute_compressed_sizes(dictionary: bytes) -> np.ndarray:
        compressor = zstandard.ZstdCompressor(
            level=_COMPRESSION_LEVEL,
            dict_data=zstandard.ZstdCompressionDict(dictionary),
            write_content_size=False,
            write_dict_id=False,
        )
        return sum_bytes_per_text(map(compressor.compress, windows))

    raw_sizes = sum_bytes_per_text(iter(windows))
    bad_sizes = compute_compressed_sizes(bad_dict)
    good_sizes = compute_compressed_sizes(good_dict)
    clamped_sizes = np.maximum(raw_sizes, 1)
    # Cap the ratio at 1, because the zstd frame header would inflate it for very short texts.
    ratio = np.where(raw_sizes > good_sizes, good_sizes / clamped_sizes, 1.0)
    return np.column_stack(
        [(bad_sizes - good_sizes) / clamped_sizes, ratio, np.log(clamped_sizes)]
    )
