"""Tests that source mixing meets its target proportions with Poisson-distributed copy counts."""

import math
from collections import Counter
from statistics import mean, variance

import pytest

from civiclake.llm.mixing import mix_sources, compute_sampling_rates
from tests.llm.support import make_documents_df, make_edge_case_rows
from tests.support import collect_sorted_rows

SOURCES = ["hot"] * 6000 + [None] * 1500 + ["unwanted"] * 450 + ["rare"] * 50
WEIGHTS = {"hot": 3, None: 3, "rare": 2, "absent": 9}


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(
        spark, [(n, "abc", source) for n, source in enumerate(SOURCES)], "source"
    )


def test_computes_sampling_rates_from_weights_and_source_sizes(spark, docs):
    assert collect_sorted_rows(compute_sampling_rates(docs, WEIGHTS)) == [
        (None, 1500, 6000, 0.375, 2.0),
        ("hot", 6000, 24000, 0.375, 0.5),
        ("rare", 50, 200, 0.25, 40.0),
        ("unwanted", 450, 1800, 0.0, 0.0),
    ]
    skewed_df = make_documents_df(
        spark, [(1, "x" * 8, "long"), (2, None, "short")], "source"
    )
    rates_df = compute_sampling_rates(skewed_df, epochs=1.8).select(
        "source", "target", "rate"
    )
    assert collect_sorted_rows(rates_df) == [("long", 0.75, 1.5), ("short", 0.25, 4.5)]


def test_copies_are_poisson_distributed_and_shuffled(docs):
    mixed_df = mix_sources(docs, compute_sampling_rates(docs, WEIGHTS), numbered=True)
    rows = mixed_df.select("doc_id", "copy_id", "shuffle_key", "source").collect()
    copy_counts = Counter(row.doc_id for row in rows)

    hot_histogram = Counter(copy_counts[n] for n in range(6000))
    for count in range(4):
        expected = 6000 * math.exp(-0.5) * 0.5**count / math.factorial(count)
        assert abs(hot_histogram[count] - expected) < 4 * math.sqrt(expected)
    rare_counts = [copy_counts[n] for n in range(7950, 8000)]
    assert 37 < mean(rare_counts) < 43 and 20 < variance(rare_counts) < 70
    assert len({row[:2] for row in rows}) == len(rows)

    assert rows == sorted(rows, key=lambda row: row.shuffle_key)
    prefix_counts = Counter(row.source for row in rows[:1600])
    assert prefix_counts == pytest.approx(
        {"hot": 600, None: 600, "rare": 400}, rel=0.15
    )


def test_order_depends_on_seed_but_not_partitioning_or_join_strategy(docs, monkeypatch):
    def collect_mixed_ids(df, seed):
        return (
            mix_sources(df, compute_sampling_rates(df), seed).select("doc_id").collect()
        )

    baseline = collect_mixed_ids(docs, 0)
    assert collect_mixed_ids(docs, 1) != baseline
    monkeypatch.setattr("civiclake.llm.mixing.BROADCAST_SOURCES", 0)
    monkeypatch.setattr("civiclake.algorithms.joins.HOT_ROWS", 500)
    assert collect_mixed_ids(docs.repartition(7), 0) == baseline


def test_copies_edge_case_rows_unchanged(spark):
    docs_df = make_documents_df(
        spark, [(*row, None) for row in make_edge_case_rows()], "source"
    )
    mixed_df = mix_sources(docs_df, compute_sampling_rates(docs_df, epochs=15))
    assert mixed_df.columns == docs_df.columns
    assert set(collect_sorted_rows(mixed_df)) == set(collect_sorted_rows(docs_df))


def test_negative_weights_raise_and_zero_weights_return_no_rows(docs):
    with pytest.raises(ValueError):
        compute_sampling_rates(docs, {"hot": -1})
    assert mix_sources(docs, compute_sampling_rates(docs, {"hot": 0})).isEmpty()
