"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from civiclake.llm.arrays import (
    GOLDEN_GAMMA,
    Words,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
)

# A flat array of token ids and the offsets of each text within it.
Encoded = tuple[np.ndarray, np.ndarray]

# Each worker's cache has 2**20 slots of 48 bytes: a word of up to 23 bytes plus its length, and
# up to 11 token ids plus their count. Longer words are re-encoded in each chunk.
_SLOT_BITS = 20
_WORD_LANES = 3
_WORD_IDS = 11

# Sized so that the arrays for one slice of text fit in the CPU cache.
_SLICE_BYTES = 2**18
_WORDS_PER_CALL = 128

# The cache is enabled only if cached and uncached encoding give the same ids for this text.
_PROBE_TEXT = (
    " New  York's\tCAFÉ, İs,\r\n12 3.5 \x0b(of\x0cthe) of-the!? a b.c... I'LL é. \n"
)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer and its end-of-document token id."""

    shared: Broadcast
    end_id: int
    # The narrowest dtype that fits every token id, used for shuffling and storage.
    id_type: str

    def encode(self, texts: pa.Array) -> Encoded:
        """Return token ids and offsets, appending `end_id` to each text. Call inside a task."""
        # Workers reuse the broadcast value across tasks, so the word cache persists too.
        state = self.shared.value
        if "encoder" not in state:
            tokenizer = Tokenizer.from_str(state["definition"])
            state["encoder"] = _choose_encoder(tokenizer, self.id_type)
        ids, offsets = state["encoder"](texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def load_vocabulary(
    spark: SparkSession, filename: str, end_id: int, directory: str | None = None
) -> Vocabulary:
    """Load and broadcast the tokenizer at `filename` in `directory` (default: `$TOKENIZER_DIR`).

    Executors do not need the file. Texts are encoded without truncation, padding or added special
    tokens, regardless of the file's settings.
    """
    tokenizer = Tokenizer.from_file(
        str(Path(directory or os.environ["TOKENIZER_DIR"], filename))
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    id_type = "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
    broadcast_state = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})
    return Vocabulary(broadcast_state, end_id, id_type)


def _choose_encoder(
    tokenizer: Tokenizer, id_type: str
) -> Callable[[pa.Array], Encoded]:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def encode_uncached(texts: pa.Array) -> Encoded:
        return _encode_each(tokenizer, texts.to_pylist(), id_type)

    if getattr(tokenizer.model, "end_of_word_suffix", None):
        cached_encoder = _CachedWordEncoder(tokenizer, id_type)
        probe = pa.array([_PROBE_TEXT])
        if np.array_equal(cached_encoder(probe)[0], encode_uncached(probe)[0]):
            return cached_encoder
    return encode_uncached


def _encode_each(tokenizer: Tokenizer, texts: list[str], id_type: str) -> Encoded:
    id_lists = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    offsets = lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
    return np.fromiter(chain.from_iterable(id_lists), id_type, offsets[-1]), offsets


def _joined(parts: list[Encoded]) -> Encoded:
    counts = np.concatenate([np.diff(offsets) for _, offsets in parts])
    return np.concatenate([ids for ids, _ in parts]), lengths_to_offsets(counts)


class _CachedWordEncoder:
    """An encoder that caches ids per word, for tokenizers that lowercase and encode word by word.

    Each slot stores the word's bytes, so a hash collision causes a cache miss, never wrong ids.
    """

    def __init__(self, tokenizer: Tokenizer, id_type: str):
        self._tokenizer = tokenizer
        self._id_type = id_type
        # Words of only a-z can skip normalization and splitting, which take half the tokenizer's time.
        self._model_only = Tokenizer(tokenizer.model)
        self._model_only.pre_tokenizer = CharDelimiterSplit(" ")
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._special = [token.content.encode().lower() for token in added_tokens]
        vocab = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [id_ for token, id_ in vocab.items() if token.endswith(suffix)]
        ] = True
        self._words = np.zeros((2**_SLOT_BITS, _WORD_LANES), np.uint64)
        self._entries = np.zeros((2**_SLOT_BITS, _WORD_IDS + 1), id_type)

    def __call__(self, texts: pa.Array) -> Encoded:
        return _joined(
            [self._encode(texts[rows]) for rows in iter_slices(texts, _SLICE_BYTES)]
        )

    def _encode(self, texts: pa.Array) -> Encoded:
        words = Words(pc.ascii_lower(texts), part_marks=True)
        lowercased = words.data.tobytes()
        if any(
            token[:1] in lowercased and token in lowercased for token in self._special
        ):
            # Bypass the cache: special tokens are matched before the text is lowercased or split.
            return _encode_each(self._tokenizer, texts.to_pylist(), self._id_type)

        keys, slots = _keys_and_slots(words)
        key_diff = self._words.take(slots, axis=0) ^ keys
        misses = np.flatnonzero(key_diff[:, 0] | key_diff[:, 1] | key_diff[:, 2])
        entries = self._entries.take(slots, axis=0)
        counts = entries[:, -1].astype(np.int64)
        starts = np.arange(0, entries.size, _WORD_IDS + 1)

        lengths = words.lengths[misses]
        uncached_words = to_binary_array(
            words.data[concat_ranges(words.starts[misses], lengths)],
            lengths_to_offsets(lengths),
        )
        (new_ids, new_offsets), inverse = self._encode_new(
            uncached_words.cast(pa.string())
        )
        counts[misses] = np.diff(new_offsets)[inverse]
        starts[misses] = entries.size + new_offsets[inverse]
        id_buffer = np.concatenate([entries.ravel(), new_ids])

        cacheable = misses[(lengths < 8 * _WORD_LANES) & (counts[misses] <= _WORD_IDS)]
        target_slots, first_per_slot = np.unique(slots[cacheable], return_index=True)
        cacheable = cacheable[first_per_slot]
        new_entries = id_buffer.take(
            starts[cacheable, None] + np.arange(_WORD_IDS + 1), mode="clip"
        )
        new_entries[:, -1] = counts[cacheable]
        self._words[target_slots], self._entries[target_slots] = (
            keys[cacheable],
            new_entries,
        )

        return (
            id_buffer.take(concat_ranges(starts, counts)),
            lengths_to_offsets(counts)[words.bounds],
        )

    def _encode_new(self, words: pa.Array) -> tuple[Encoded, np.ndarray]:
        """Return the encoded distinct words and each input word's index among them."""
        distinct = words.dictionary_encode()
        is_ascii_alpha, is_alpha = (
            np.asarray(predicate(distinct.dictionary))
            for predicate in (pc.ascii_is_alpha, pc.utf8_is_alpha)
        )
        groups = [
            np.flatnonzero(mask)
            for mask in (is_ascii_alpha, is_alpha & ~is_ascii_alpha, ~is_alpha)
        ]
        ascii_alpha, unicode_alpha, non_alpha = (
            distinct.dictionary.take(group).to_pylist() for group in groups
        )
        parts = [
            self._encode_letters(self._model_only, ascii_alpha),
            self._encode_letters(self._tokenizer, unicode_alpha),
            _encode_each(self._tokenizer, non_alpha, self._id_type),
        ]
        return (
            _joined(parts),
            np.argsort(np.concatenate(groups))[distinct.indices.to_numpy()],
        )

    def _encode_letters(self, tokenizer: Tokenizer, words: list[str]) -> Encoded:
        """Encode words in batches, then split the ids at end-of-word tokens."""
        starts = range(0, len(words), _WORDS_PER_CALL)
        batches = [" ".join(words[start : start + _WORDS_PER_CALL]) for start in starts]
        ids, _ = _encode_each(tokenizer, batches, self._id_type)
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) != len(words):
            # Normalization split a word, so fall back to encoding each word separately.
            return _encode_each(self._tokenizer, words, self._id_type)
        return ids, np.append(0, ends)


def _keys_and_slots(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's cache key (its leading bytes plus a final length byte) and cache slot."""
    keys = np.zeros((len(words.starts), _WORD_LANES), np.uint64)
    keys[:, 0] = words.lane(slice(None), 0)
    hashes = keys[:, 0] * GOLDEN_GAMMA
    for lane_idx in range(1, _WORD_LANES):
        long_words = np.flatnonzero(words.lengths > 8 * lane_idx)
        keys[long_words, lane_idx] = lanes = words.lane(long_words, lane_idx)
        hashes[long_words] = (
            hashes[long_words] ^ (hashes[long_words] >> np.uint64(32)) ^ lanes
        ) * GOLDEN_GAMMA
    keys.view(np.uint8)[:, -1] = np.minimum(words.lengths, 255)
    hashes ^= hashes >> np.uint64(32)
    return keys, (hashes * GOLDEN_GAMMA >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
