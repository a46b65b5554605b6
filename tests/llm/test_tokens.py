"""Tests that encoding with the word cache produces the same token IDs as the tokenizer."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from civiclake.llm.queries import VOCABULARY_FILE
from civiclake.llm.tokens import load_vocabulary

FRAGMENTS = st.sampled_from(
    [
        *" \n\t\x0b\x1c\x85\xa0\0~'.sΣİ\u0301",
        "ab" * 11,
        "1234567890123",
        "The",
        "!!",
        "=\u0338",
    ]
    + ["<|endoftext|>", "<|EndOfText|>"]
)


@pytest.mark.parametrize(
    ("file", "slot_bits"),
    [(VOCABULARY_FILE, 21), (VOCABULARY_FILE, 2), ("byte_bpe_50k.json", 21)],
)
def test_cached_encoding_matches_full_text_tokenization(
    spark, monkeypatch, file, slot_bits
):
    monkeypatch.setattr("civiclake.llm.tokens._SLOT_BITS", slot_bits)
    vocabulary = load_vocabulary(spark, file, end_id=2)
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file)))

    @settings(deadline=None, database=None, max_examples=200)
    @given(st.lists(st.lists(FRAGMENTS | st.text(max_size=3)).map("".join), min_size=1))
    def assert_matches_tokenizer(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]
        for _ in ("new", "cached"):
            token_ids, offsets = vocabulary.encode(pa.array(texts))
            assert [
                part.tolist() for part in np.split(token_ids, offsets[1:-1])
            ] == expected

    assert_matches_tokenizer()


def test_token_ids_over_16_bits_use_wider_dtype(spark):
    token_ids, _ = load_vocabulary(spark, VOCABULARY_FILE, end_id=70_000).encode(
        pa.array([""])
    )
    assert token_ids.tolist() == [70_000]
