"""Test the two compression-based classifiers on held-out documents. All texts are synthetic."""

import random

import numpy as np
import pytest

from civiclake.algorithms.frames import create_local_dataframe
from civiclake.llm.calibration import calibrate
from civiclake.llm.corpus import sample_per_class
from civiclake.llm.quality_classifier import fit_quality_classifier, score_quality
from civiclake.llm.toxicity import fit_toxicity_classifier, score_toxicity
from tests.llm.support import make_documents_df, make_edge_case_rows, random_text
from tests.support import collect_sorted_rows

# Made-up words used as placeholders for insults.
INSULTS = ("grobnik", "zwarfle", "plugh", "quaxxor")

CLASSIFIERS = {
    "toxicity": (fit_toxicity_classifier, score_toxicity),
    "quality": (fit_quality_classifier, score_quality),
}


def insulting(rng):
    words = random_text(rng, rng.randint(30, 300)).split()
    for _ in range(3):
        words.insert(
            rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(["", ",", "!"])
        )
    return " ".join(words)


def junk(rng):
    text = random_text(rng, rng.randint(30, 300))
    return rng.choice(
        [text.upper().replace(" ", "!! "), text.replace(" ", " | "), text[:9] * 80]
    )


def corpus(spark, rng, make_minority_text, minority_label):
    """Build documents and their labels, with every fourth document in the minority class."""
    rows = [
        (
            n,
            (
                random_text(rng, rng.randint(30, 300))
                if n % 4
                else make_minority_text(rng)
            ),
        )
        for n in range(600)
    ]
    labels = [(n, 1 - minority_label if n % 4 else minority_label) for n in range(600)]
    return make_documents_df(spark, rows), labels


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def toxicity(spark):
    docs, labels = corpus(spark, random.Random(0), insulting, 1)
    # Duplicates of one toxic text must not cause a benign word in it to be learned as toxic.
    duplicates = [(n, f"{INSULTS[0]} ba ke hollyhock mi to") for n in range(1000, 1040)]
    labels += [(n, 1) for n, _ in duplicates]
    return fit_toxicity_classifier(
        docs.union(make_documents_df(spark, duplicates)), make_labels_df(spark, labels)
    )


def test_detects_toxicity_in_held_out_documents(spark, toxicity):
    docs, labels = corpus(spark, random.Random(1), insulting, 1)
    predicted = collect_sorted_rows(
        score_toxicity(docs, toxicity).select("doc_id", "predicted")
    )
    assert len(set(predicted) & set(labels)) >= 0.98 * len(labels)
    assert b"hollyhock" not in toxicity.dictionaries.toxic


def test_detects_and_reports_insults_at_end_of_long_text(spark, toxicity):
    long_text = random_text(random.Random(2), 40_000)
    docs = make_documents_df(
        spark, [(1, long_text), (2, f"{long_text} GROBNIK, {'ba ' * 7} Quaxxor!")]
    )
    clean, toxic = collect_sorted_rows(score_toxicity(docs, toxicity))
    assert (clean[2:], toxic[2]) == ((0, None), 1)
    assert toxic[3] in ("grobnik" + " ba" * 7, "quaxxor")


def test_detects_low_quality_in_held_out_documents(spark):
    docs, labels = corpus(spark, random.Random(3), junk, 0)
    classifier = fit_quality_classifier(
        docs, make_labels_df(spark, labels), dictionary_bytes=2**14
    )
    docs, labels = corpus(spark, random.Random(4), junk, 0)
    predicted = collect_sorted_rows(
        score_quality(docs, classifier).select("doc_id", "predicted")
    )
    assert len(set(predicted) & set(labels)) >= 0.98 * len(labels)


@pytest.mark.parametrize("name", CLASSIFIERS)
@pytest.mark.parametrize(
    "labels",
    [
        [],
        [
            (-1, 1),
            (-2, 0),
            (-5, 0),
            (-6, 1),
            (-7, 1),
            (-7, 0),
            (-8, None),
            (None, 1),
            (5, 1),
        ],
    ],
    ids=["no labels", "odd labels"],
)
def test_scores_every_edge_case_row(spark, name, labels):
    (fit, score), docs = CLASSIFIERS[name], make_documents_df(
        spark, make_edge_case_rows()
    )
    scored_rows = score(docs, fit(docs, make_labels_df(spark, labels))).collect()
    scores = {row.doc_id: row.score for row in scored_rows}

    assert len(scored_rows) == len(make_edge_case_rows()) and scores[-1] == scores[-2]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert labels or set(scores.values()) == {0.5}


def test_stratified_sample_is_capped_and_weighted_to_class_sizes(spark):
    docs = make_documents_df(spark, [(n, "text") for n in range(100)])
    sample = sample_per_class(
        docs, make_labels_df(spark, [(n, int(n < 4)) for n in range(84)]), 10
    )
    assert collect_sorted_rows(sample.groupBy("label", "weight").count()) == [
        (0, 8.0, 10),
        (1, 1.0, 4),
    ]


def test_calibration_recovers_known_logistic_curve():
    rng = np.random.default_rng(0)
    features = rng.normal(5, 2, (20_000, 1))
    labels = rng.random(20_000) < 1 / (1 + np.exp(6 - 1.5 * features[:, 0]))
    curve = calibrate(features, labels, np.ones(20_000))
    assert (curve.slopes[0], curve.intercept) == pytest.approx((1.5, -6), rel=0.05)
