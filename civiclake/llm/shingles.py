"""Word shingling and Jaccard similarity search over small groups of shingle sets within a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from civiclake.llm.arrays import (
    GOLDEN_GAMMA,
    Words,
    lengths_to_offsets,
    mix64,
    run_indices,
    concat_ranges,
)

# Minimum number of signature bits per shingle of the largest set being compared.
_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class Similarity:
    """Two texts are similar if their shingle sets have a Jaccard index of at least `percent`.

    A shingle is `shingle_words` consecutive ASCII-lowercased words. A shorter text has a single
    shingle containing all of its words. Shingles are compared by their 64-bit hashes.
    """

    percent: int = 75
    shingle_words: int = 5

    def __post_init__(self):
        if not (0 < self.percent <= 100 and self.shingle_words > 0):
            raise ValueError(
                "percent must be from 1 to 100, and a shingle needs a word"
            )

    def holds(
        self, overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets meet the threshold, given their overlap and summed sizes."""
        return 100 * overlap >= self.percent * (size_sum - overlap)


def split_lowercase_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split the texts into words."""
    return Words(pc.ascii_lower(texts))


def rolling_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of `width` words starting at each word, zero-padding past the end."""
    hashes = word_hashes.copy()
    for step in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes[:-step] += word_hashes[step:]
    return mix64(hashes)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles as a flat array with per-text offsets."""
    words = split_lowercase_words(texts)
    n_words = np.diff(words.bounds)
    # Pad after each text so that a short text's shingle does not include words from the next.
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    padded = np.zeros(words.bounds[-1] + width * len(texts), np.uint64)
    padded[concat_ranges(starts, n_words)] = words.hashes()
    counts = np.maximum(n_words - width + 1, n_words > 0)
    shingles = rolling_hashes(padded, width)[concat_ranges(starts, counts)]
    offsets = lengths_to_offsets(counts)

    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_duplicate = np.zeros(len(shingles) + 1, bool)
    is_duplicate[1:-1] = shingles[1:] == shingles[:-1]
    is_duplicate[offsets] = False
    return shingles[~is_duplicate[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_duplicate), offsets
    )


class Tile:
    """A group of non-empty shingle sets compared within one task.

    Each shingle toggles one bit of its set's bitmap signature. Differing bits come from shingles
    present in only one set, so the Hamming distance gives an upper bound on the overlap (Sandes,
    Teodoro and Melo, 2020). Exact intersections are computed only for pairs that pass this filter.
    """

    def __init__(self, sets: list[np.ndarray], similarity: Similarity):
        self._sets, self._similarity = sets, similarity
        self._sizes = np.fromiter(map(len, sets), np.int64)
        self._signatures = bitmap_signatures(sets)

    def connect(self, labels: np.ndarray, n_probes: int) -> np.ndarray:
        """Merge the labels of similar pairs that include at least one of the first `n_probes` sets.

        Pairs that already share a label are skipped, so each near-duplicate costs one intersection.
        """
        for probe in range(min(n_probes, len(labels) - 1)):
            candidates = probe + np.flatnonzero(labels[probe:] != labels[probe])
            if not len(candidates):
                break
            for candidate in self._within_bound(probe, candidates):
                if labels[probe] != labels[candidate] and self._jaccard_if_similar(
                    probe, candidate
                ):
                    low, high = sorted((labels[probe], labels[candidate]))
                    labels[labels == high] = low
        return labels

    def links(self, n_probes: int) -> Iterator[tuple[int, int, float]]:
        """Yield `(probe, candidate, jaccard)` for each similar pair.

        The first `n_probes` sets are compared with the rest, or with each other if none remain.
        """
        n_sets = len(self._sets)
        for probe in range(n_probes):
            candidates = np.arange(n_probes if n_probes < n_sets else probe + 1, n_sets)
            for candidate in self._within_bound(probe, candidates):
                if jaccard := self._jaccard_if_similar(probe, candidate):
                    yield probe, candidate, jaccard

    def _within_bound(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        size_sums = self._sizes[probe] + self._sizes[candidates]
        diff_bits = np.bitwise_count(
            self._signatures[candidates] ^ self._signatures[probe]
        )
        return candidates[
            self._similarity.holds(
                (size_sums - diff_bits.sum(axis=1, dtype=int)) // 2, size_sums
            )
        ]

    def _jaccard_if_similar(self, probe: int, candidate: int) -> float | None:
        a, b = self._sets[probe], self._sets[candidate]
        overlap = np.count_nonzero(b.take(b.searchsorted(a), mode="clip") == a)
        size_sum = len(a) + len(b)
        return (
            overlap / (size_sum - overlap)
            if self._similarity.holds(overlap, size_sum)
            else None
        )


def bitmap_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Return an equal-width bitmap signature for each set, as a row of 64-bit integers."""
    sizes = [len(shingles) for shingles in sets]
    width = max(sizes) * _BITS_PER_SHINGLE // 64 + 1
    shingles = np.concatenate(sets)
    indices = run_indices(sizes) * width + (
        (shingles >> np.uint64(6)) % np.uint64(width)
    ).view(np.int64)
    signatures = np.zeros(len(sets) * width, np.uint64)
    np.bitwise_xor.at(signatures, indices, np.uint64(1) << (shingles & np.uint64(63)))
    return signatures.reshape(len(sets), width)
