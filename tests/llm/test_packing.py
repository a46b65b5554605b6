"""Tests that sequence packing round-trips every document and first-fit matches a linear scan."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from civiclake.llm.packing import first_fit, pack_documents, explode_pieces
from civiclake.llm.queries import VOCABULARY_FILE
from civiclake.llm.tokens import load_vocabulary
from civiclake.storage import materialize
from tests.llm.support import make_documents_df, make_edge_case_rows, random_text
from tests.support import collect_sorted_rows

RNG = random.Random(0)
ROWS = [(n, random_text(RNG, RNG.randint(1, 150))) for n in range(600)]
ROWS += [(600, "hot row")] * 300 + [
    row for row in make_edge_case_rows() if row != (None, None)
]


@pytest.fixture(scope="module")
def pack(spark):
    vocabulary = load_vocabulary(spark, VOCABULARY_FILE, end_id=2)
    return lambda rows, **options: pack_documents(
        make_documents_df(spark, rows), vocabulary, **options
    )


@pytest.fixture(scope="module")
def sequences(pack):
    return materialize(pack(ROWS, capacity=256, group_bytes=150_000, pad_id=9))


def test_pieces_reconstruct_all_rows_including_duplicates(sequences, encode):
    reconstructed = defaultdict(list)
    for piece in explode_pieces(sequences).orderBy("start").collect():
        token_ids = reconstructed[piece.doc_id, piece.copy, piece.doc_tokens]
        assert piece.start == len(token_ids) or piece.doc_id == -8
        token_ids.extend(np.frombuffer(piece.ids, "<u4").tolist())
    actual = Counter()
    for (doc_id, _, length), token_ids in reconstructed.items():
        actual.update(
            (doc_id, *token_ids[i : i + length])
            for i in range(0, len(token_ids), length)
        )
    assert actual == Counter((doc_id, *encode(text), 2) for doc_id, text in ROWS)


def test_sequences_are_contiguous_nearly_full_and_have_unique_ids(sequences):
    rows = sequences.collect()
    for row in rows:
        end_offsets = np.cumsum([piece.length for piece in row.pieces]).tolist()
        assert [piece.offset for piece in row.pieces] == [0, *end_offsets[:-1]]
        assert end_offsets[-1] == row.n_tokens <= 256
        assert set(np.frombuffer(row.ids, "<u4")[row.n_tokens :]) <= {9}
    assert len({row.sequence_id for row in rows}) == len(rows)
    assert sum(row.n_tokens for row in rows) > 0.98 * 256 * len(rows)


def test_packing_is_independent_of_row_order(pack, sequences):
    repacked_df = pack(ROWS[::-1], capacity=256, group_bytes=150_000, pad_id=9)
    assert collect_sorted_rows(explode_pieces(repacked_df)) == collect_sorted_rows(
        explode_pieces(sequences)
    )


@pytest.mark.parametrize(
    ("words", "stored"), [(3, [4]), (4, [16]), (15, [16]), (16, [1, 16])]
)
def test_pads_sequence_unless_length_is_power_of_two(pack, words, stored):
    sequences = pack([(1, "a " * words)], capacity=16).collect()
    assert sorted(len(row.ids) // 4 for row in sequences) == stored


@pytest.mark.parametrize("count", [1, 2, 37, 500])
def test_first_fit_tournament_tree_matches_linear_scan(count):
    lengths = random.Random(count).choices(range(1, 21), k=count)
    free_space = [20] * count
    expected = []
    for length in lengths:
        expected.append(
            next(i for i, available in enumerate(free_space) if available >= length)
        )
        free_space[expected[-1]] -= length
    assert list(first_fit(lengths, 20, count)) == expected
