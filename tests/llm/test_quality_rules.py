"""Tests for the quality rules against reference counts and the likelihood ratio on synthetic junk."""

import random
import re
from collections import Counter

import pytest

from civiclake.algorithms.frames import create_local_dataframe
from civiclake.llm import quality_rules
from civiclake.llm.quality_rules import (
    LikelihoodRatio,
    Thresholds,
    drop_low_quality,
    fit_likelihood_ratio,
    evaluate_quality,
)
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    random_text,
    split_words,
)
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows

NEUTRAL_MODEL = LikelihoodRatio((0,))


def expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    counts = (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return (*counts, 0.0, failed, not failed)


def make_numbered_words(count):
    return " ".join(f"w{number}" for number in range(count))


def test_metrics_match_reference_counts(spark):
    rng = random.Random(0)
    fragments = ["a", "A", "b", "é#", "<|>", " ", " ", " ", "\n", "\r\n", "\t", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(150)]
    rows = [
        *enumerate([*texts, "a a a", "a a a a", "a\n\n \n \na\na\r\na"]),
        *make_edge_case_rows(),
    ]
    metrics_df = evaluate_quality(make_documents_df(spark, rows), NEUTRAL_MODEL)
    assert collect_sorted_rows(metrics_df) == sort_rows(
        (doc_id, *expected_metrics(text)) for doc_id, text in rows
    )


def test_thresholds_are_inclusive(spark):
    texts = [
        make_numbered_words(49),
        make_numbered_words(50),
        "a " * 30 + make_numbered_words(30),
        "a " * 31 + make_numbered_words(30),
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    filtered_df = drop_low_quality(docs_df, LikelihoodRatio((-150,)))
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [(1,), (2,)]
    assert drop_low_quality(docs_df, LikelihoodRatio((-151,))).isEmpty()


def test_drops_junk_and_keeps_untrusted_clean_text_without_udf_or_shuffle(spark):
    rng = random.Random(1)
    clean_rows = [(doc_id, random_text(rng, 120)) for doc_id in range(200)]
    # Synthetic junk: every word is followed by symbols.
    junk_rows = [
        (doc_id, random_text(rng, 120).replace(" ", "### "))
        for doc_id in range(200, 230)
    ]
    docs_df = make_documents_df(spark, clean_rows + junk_rows + [(None, None)])
    model = fit_likelihood_ratio(
        docs_df, create_local_dataframe(spark, zip([*range(80), None]), "doc_id long")
    )

    assert collect_sorted_rows(drop_low_quality(docs_df, model)) == collect_sorted_rows(
        make_documents_df(spark, clean_rows)
    )
    range_df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(evaluate_quality(range_df, model))
    )


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    # Trailing spaces keep the four texts distinct; duplicates would be counted only once.
    docs_df = make_documents_df(spark, [(1, "a"), (2, "a "), (3, "b"), (4, "b ")])
    model = fit_likelihood_ratio(docs_df, docs_df.filter("doc_id < 3"), smoothing=1)
    metrics_df = evaluate_quality(
        make_documents_df(spark, enumerate(["a", "b", "a b"])), model, Thresholds(1)
    )
    # The weights are log(3 / 2) for "a", log(1 / 2) for "b" and 0 for the unseen bigram.
    expected = [(0, 0.405, True), (1, -0.693, False), (2, -0.096, True)]
    assert (
        collect_sorted_rows(metrics_df.select("doc_id", "log_ratio", "kept"))
        == expected
    )


def get_kept_ids(spark, extra_texts):
    """Filter 200 clean texts, 30 junk texts and `extra_texts` (IDs from 1000); return the kept IDs."""
    rng = random.Random(2)
    clean_texts = [random_text(rng, 120) for _ in range(200)]
    # Synthetic junk: half of the words are followed by symbols.
    junk_texts = [random_text(rng, 120).replace(" ", "### ", 60) for _ in range(30)]
    docs_df = make_documents_df(
        spark, [*enumerate(clean_texts + junk_texts), *enumerate(extra_texts, 1000)]
    )
    model = fit_likelihood_ratio(docs_df, docs_df.filter("doc_id < 150"))
    return {
        row.doc_id
        for row in drop_low_quality(docs_df, model).select("doc_id").collect()
    }


@pytest.mark.parametrize("ending", ["", " {}"], ids=["exact", "near"])
def test_heavily_duplicated_junk_does_not_mask_other_junk(spark, ending):
    # Synthetic junk built from syllables that never occur in clean text.
    spam = random_text(random.Random(3), 400, "zz qx wv kq")
    assert get_kept_ids(spark, [spam + ending.format(n) for n in range(115)]) == set(
        range(200)
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0], ids=["broadcast", "shuffled"])
def test_keeps_clean_text_with_many_untrusted_duplicates(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("civiclake.algorithms.joins.BROADCAST_BYTES", broadcast_bytes)
    duplicates = [random_text(random.Random(4), 120)] * 50
    assert get_kept_ids(spark, duplicates) == {*range(200), *range(1000, 1050)}


def test_trusted_duplicates_do_not_change_weights_or_cutoff(spark):
    rng = random.Random(5)
    rows = [(doc_id, random_text(rng, 120)) for doc_id in range(60)]
    base_df, duplicated_df = (
        make_documents_df(spark, rows + rows[:1] * num_copies)
        for num_copies in (0, 300)
    )
    trusted_df = base_df.filter("doc_id < 40")
    assert fit_likelihood_ratio(duplicated_df, trusted_df, 256) == fit_likelihood_ratio(
        base_df, trusted_df, 256
    )


def test_weights_are_zero_without_trusted_documents(spark):
    docs_df = make_documents_df(spark, [(1, make_numbered_words(60))])
    assert not any(fit_likelihood_ratio(docs_df, docs_df.limit(0)).weights)


def test_held_out_scoring_plan_does_not_grow_with_bucket_count(spark, monkeypatch):
    monkeypatch.setattr(
        quality_rules, "_cut_below", lambda scores_df: len(get_physical_plan(scores_df))
    )
    docs_df = make_documents_df(
        spark, [(1, make_numbered_words(60)), (2, None)]
    ).repartition(2)
    base_plan_size, scaled_plan_size = (
        fit_likelihood_ratio(docs_df, docs_df, buckets).cut for buckets in (16, 2**16)
    )
    assert scaled_plan_size < 2 * base_plan_size
