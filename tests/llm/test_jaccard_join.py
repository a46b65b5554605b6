"""Tests for the Jaccard join and its helpers against a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civiclake.llm.arrays import mix64, run_indices
from civiclake.llm.jaccard_join import near_duplicates, find_similar_documents
from civiclake.llm.shared_keys import Keys, find_shared_keys
from civiclake.llm.shingles import Similarity, bitmap_signatures, shingle_sets
from civiclake.llm.tiles import TileSize
from tests.llm.support import (
    are_similar,
    max_text_by_id,
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    random_text,
    shingles_of,
)
from tests.support import sort_rows, reference_connected_components, collect_sorted_rows

FRAGMENTS = st.sampled_from([*"aAé \n\0", "long-word", "x" * 16])

fast_settings = settings(deadline=None, database=None, max_examples=200)


def expected_rows(rows, similarity):
    shingles_by_id = {
        id_: shingles_of(text, similarity.shingle_words)
        for id_, text in max_text_by_id(rows).items()
    }
    pairs = combinations(shingles_by_id, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if are_similar(shingles_by_id[a], shingles_by_id[b], similarity.percent)
    ]
    component_ids = reference_connected_components(edges)
    return sort_rows(
        (id_, len(shingles), component_ids.get(id_, id_))
        for id_, shingles in shingles_by_id.items()
    )


@pytest.fixture(scope="module")
def rows():
    """Build clusters on both sides of the threshold, a transitive chain, boilerplate and exact ties."""
    rng = random.Random(0)
    texts = []
    for length, num_copies in ((30, 6), (70, 8), (100, 60), (400, 12)):
        original = random_text(rng, length)
        texts += [
            replace_random_words(rng, original, rng.randint(0, length // 30))
            for _ in range(num_copies)
        ]
    chain = random_text(rng, 400).split()
    footer = random_text(rng, 80)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 12)]
    texts += [" ".join(chain[-length:]) for length in (7, 8, 16, 20, 25, 34, 45)]
    texts += [f"{random_text(rng, rng.randint(5, 60))}\n{footer}" for _ in range(60)]
    texts += [random_text(rng, 50)] * 40 + [
        "a b",
        "A\tB ",
        "b a",
        "a b c",
        "É",
        "é",
        "a " * 5,
        "a " * 90,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (-9, make_edge_case_rows()[3][1] + " and a little more"),
    ]


@pytest.mark.parametrize(
    ("similarity", "tile"),
    [
        (Similarity(), TileSize(texts=4)),
        (Similarity(percent=50, shingle_words=3), TileSize()),
    ],
    ids=["groups cut into tiles", "other threshold"],
)
def test_components_match_brute_force(spark, rows, similarity, tile):
    expected = expected_rows(rows, similarity)
    assert (
        collect_sorted_rows(
            near_duplicates(make_documents_df(spark, rows), similarity, tile)
        )
        == expected
    )
    assert 15 < len({row[2] for row in expected}) < len(expected) - 100


def test_components_are_unchanged_with_many_buckets(spark, rows, monkeypatch):
    monkeypatch.setattr("civiclake.llm.jaccard_join._BUCKET_BYTES", 2**15)
    assert collect_sorted_rows(
        near_duplicates(make_documents_df(spark, rows))
    ) == expected_rows(rows, Similarity())


def test_finds_exact_duplicates_and_all_similar_pairs_of_distinct_texts(spark, rows):
    texts = {
        doc_id: text
        for doc_id, text in max_text_by_id(rows).items()
        if shingles_of(text)
    }
    canonical_ids = {text: doc_id for doc_id, text in reversed(texts.items())}
    shingles = {doc_id: shingles_of(text) for text, doc_id in canonical_ids.items()}

    duplicates_df, pairs_df = find_similar_documents(
        make_documents_df(spark, rows), tile=TileSize(texts=9)
    )
    assert collect_sorted_rows(duplicates_df) == [
        (n, canonical_ids[text]) for n, text in texts.items() if n not in shingles
    ]
    assert collect_sorted_rows(pairs_df) == [
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in combinations(sorted(shingles), 2)
        if are_similar(shingles[a], shingles[b])
    ]


@pytest.mark.parametrize("buckets", [5, 10**8])
def test_shared_keys_report_min_doc_id_across_chunks_and_buckets(spark, buckets):
    def extract_keys(texts):
        parsed = [list(map(int, text.split())) for text in texts.to_pylist()]
        row_indices = run_indices([len(numbers) for numbers in parsed])
        return Keys(
            row_indices,
            np.full(len(row_indices), 7),
            mix64(np.array(sum(parsed, []), np.uint64)),
        )

    rng = random.Random(1)
    keys_by_id = {
        doc_id: {1, *rng.sample(range(2, 900), 6)} for doc_id in range(-50, 150)
    } | {999: set()}
    ids_by_key = defaultdict(list)
    for doc_id, keys in keys_by_id.items():
        for key in keys:
            ids_by_key[key].append(doc_id)
    expected = Counter(
        (doc_id, 7, min(ids), len(ids).bit_length() - 1)
        for ids in ids_by_key.values()
        for doc_id in ids
        if len(ids) > 1
    )

    docs_df = make_documents_df(
        spark, [(id_, " ".join(map(str, keys))) for id_, keys in keys_by_id.items()]
    )
    shared_df, totals_df = find_shared_keys(
        docs_df.select("doc_id", "text"), extract_keys, buckets, by_id=True
    )
    assert collect_sorted_rows(shared_df.drop("holder")) == sort_rows(
        (*row, n) for row, n in expected.items()
    )
    holder_id_pairs = set(collect_sorted_rows(shared_df.select("holder", "least_id")))
    assert (
        len(holder_id_pairs)
        == len(dict(holder_id_pairs))
        == len({row[2] for row in expected})
    )
    assert collect_sorted_rows(totals_df) == sort_rows(
        (doc_id, len(keys)) for doc_id, keys in keys_by_id.items()
    )


@fast_settings
@given(st.lists(st.lists(FRAGMENTS).map("".join), min_size=1))
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts):
    hashes, offsets = shingle_sets(pa.array(["skipped", *texts])[1:], 3)
    hashed_sets = [set(part) for part in np.split(hashes, offsets[1:-1])]
    reference_sets = [shingles_of(text, 3) for text in texts]
    assert np.diff(offsets).tolist() == [len(shingles) for shingles in reference_sets]
    assert [len(a & b) for a, b in combinations(hashed_sets, 2)] == [
        len(a & b) for a, b in combinations(reference_sets, 2)
    ]


@fast_settings
@given(*[st.sets(st.integers(0, 200), min_size=1)] * 2)
def test_signature_hamming_distance_is_bounded_by_symmetric_difference(left, right):
    a, b = bitmap_signatures(
        [mix64(np.array(list(numbers), np.uint64)) for numbers in (left, right)]
    )
    assert np.bitwise_count(a ^ b).sum() <= len(left ^ right)
