"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate bytes of text processed at a time, to bound task memory. Longer texts are not split.
CHUNK_BYTES = 2 * 2**20

# The increment and multipliers of the SplitMix64 generator, all odd.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the rows in order, in chunks holding about `CHUNK_BYTES` of `text`."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in iter_slices(batch["text"], CHUNK_BYTES)
        )


def iter_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of `texts` holding about `target_bytes` bytes each."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    return (
        slice(*bounds)
        for bounds in pairwise(run_bounds(end_offsets // target_bytes).tolist())
    )


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, start + 1, ...` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run of numbers into one binary value, avoiding per-element overhead in Spark."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def pad_texts(texts: pa.Array, prefix: str | bytes, suffix: str | bytes) -> pa.Array:
    """Add a constant prefix and suffix to each text."""
    prefix, suffix, separator = (
        pa.scalar(value, texts.type) for value in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix, texts, suffix, separator)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Return the texts as lowercase UTF-8 bytes, replacing non-alphanumeric ASCII with spaces."""
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    return to_binary_array(
        np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8), offsets
    )


class Words:
    """A batch of texts tokenized into words on ASCII whitespace.

    `starts` and `lengths` locate the words in `data`. Text i begins at byte `origins[i]` and spans
    words `bounds[i]:bounds[i + 1]`. With `part_marks`, punctuation from `!` to `/`, except the
    apostrophe, starts a new word when it follows a letter from a to z.
    """

    def __init__(self, texts: pa.Array, part_marks: bool = False):
        # The padding terminates each text's last word and lets `lane` safely read past it.
        self.data, self.origins = get_bytes_and_offsets(pad_texts(texts, "", " " * 8))
        is_space = (self.data == 32) | (self.data - np.uint8(9) < 5)
        is_boundary = np.diff(is_space, prepend=True)
        if part_marks:
            is_punctuation = (self.data - np.uint8(ord("!")) < 15) & (
                self.data != ord("'")
            )
            is_boundary[1:] |= is_punctuation[1:] & (
                self.data[:-1] - np.uint8(ord("a")) < 26
            )
        self.starts = np.flatnonzero(is_boundary & ~is_space)
        self.lengths = (
            np.flatnonzero(is_boundary[1:] & ~is_space[:-1]) + 1 - self.starts
        )
        self.bounds = np.searchsorted(self.starts, self.origins)

    def lane(
        self, word_indices: np.ndarray | slice, lane_index: np.ndarray | int
    ) -> np.ndarray:
        """Read a uint64 at byte `8 * lane_index` of each selected word, zero-padded past its end."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        byte_counts = np.minimum(self.lengths[word_indices] - 8 * lane_index, 8)
        return (
            uint64_view[self.starts[word_indices] + 8 * lane_index]
            & _LOW_BYTE_MASKS[byte_counts]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hashes = (
            mix64(self.lane(slice(None), 0))
            + self.lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(self.lengths > 8)
        lane_counts = (self.lengths[long_words] - 1) // 8
        lane_indices = concat_ranges(1, lane_counts)
        lanes = mix64(
            mix64(self.lane(np.repeat(long_words, lane_counts), lane_indices))
            + lane_indices.view(np.uint64)
        )
        hashes[long_words] += np.add.reduceat(
            lanes, lengths_to_offsets(lane_counts)[:-1]
        )
        return hashes
