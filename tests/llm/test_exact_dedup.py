"""Test exact deduplication against a dictionary-based reference implementation."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from civiclake.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.support import (
    max_text_by_id,
    make_documents_df,
    lower_ascii,
    make_edge_case_rows,
    random_text,
)
from tests.support import sort_rows, collect_sorted_rows


def expected_rows(rows, choose_id, normalise):
    ids_by_text = defaultdict(list)
    for doc_id, text in max_text_by_id(rows).items():
        ids_by_text[normalise(text)].append(doc_id)
    return sort_rows(
        (
            doc_id,
            choose_id(ids),
            len(ids),
            doc_id == choose_id(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = [random_text(rng, 8) for _ in range(300)] + [
        "école",
        "École",
        "éCOLE",
        "école ",
    ]
    return [
        *enumerate(texts + rng.choices(texts, k=100) + ["hot"] * 200),
        *make_edge_case_rows(),
    ]


def test_keeps_smallest_id_of_identical_texts_despite_hash_collisions(spark, rows):
    actual = exact_duplicates(make_documents_df(spark, rows), hash_bits=8)
    assert collect_sorted_rows(actual) == expected_rows(rows, min, str)


def test_case_folding_is_ascii_only_with_shuffle_join_and_salting(
    spark, rows, monkeypatch
):
    monkeypatch.setattr("civiclake.llm.corpus.BROADCAST_IDS", 0)
    monkeypatch.setattr("civiclake.algorithms.joins.HOT_ROWS", 20)
    actual = exact_duplicates(
        make_documents_df(spark, rows), keep="largest", fold_case=True
    )
    assert collect_sorted_rows(actual) == expected_rows(rows, max, lower_ascii)


def test_drop_exact_duplicates_preserves_all_columns(spark):
    docs = make_documents_df(
        spark, [(3, "a"), (1, "a"), (1, "a"), (2, None), (4, ""), (None, "b")]
    )
    deduplicated = drop_exact_duplicates(docs)
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(
        make_documents_df(spark, [(1, "a"), (2, None)])
    )
    assert deduplicated.columns == docs.columns
