"""Tests for language identification on held-out texts in synthetic languages."""

import random

import numpy as np
import pytest

from civiclake.llm.language_id import (
    LanguageClassifier,
    choose_codewords,
    fit_language_classifier,
    identify_languages,
)
from tests.llm.support import make_documents_df, make_edge_case_rows, random_text
from tests.support import collect_sorted_rows

SYLLABLES = {
    "aa": "ba ke mi to ru sa ne lo vi da",
    "bb": "ba ke mi to sch ung ei ach pf tz",
    "cc": "é eau oi que ment ch ou ré le aux",
    "dd": "ción ñ ll rr os as ado mente í ja",
    "ee": "ка ло ми ще ну ря до жи пе ты",
    "ff": "山 川 日 月 木 水 火 土 人 口",
    "gg": "th ing wh sh ed ly er on nd ea",
}


@pytest.fixture(scope="module")
def code(spark):
    rng = random.Random(0)
    languages = ["aa"] * 200 + list(SYLLABLES) * 25
    rows = [
        (n, random_text(rng, 60, SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    rows += [(None, None, "aa"), (1000, random_text(rng, 50), None)]
    return fit_language_classifier(
        make_documents_df(spark, rows, "lang"), calibration_rows=30
    )


def test_classifies_unseen_texts_and_flags_mixed_languages(spark, code):
    rng = random.Random(1)
    languages = list(SYLLABLES) * 10
    texts = [random_text(rng, 40, SYLLABLES[lang]).upper() for lang in languages]
    mixed_texts = [
        f"{random_text(rng, num_words, SYLLABLES['cc'])} {random_text(rng, 200 - num_words, SYLLABLES['gg'])}"
        for num_words in range(40, 160, 4)
    ]
    predictions = collect_sorted_rows(
        identify_languages(
            make_documents_df(spark, enumerate(texts + mixed_texts)), code
        )
    )
    monolingual = predictions[: len(texts)]
    mixed = predictions[len(texts) :]

    assert [(lang, ambiguous) for _, lang, _, ambiguous in monolingual] == [
        (x, False) for x in languages
    ]
    assert {lang for _, lang, _, _ in mixed} == {"cc", "gg"}
    assert any(ambiguous for *_, ambiguous in mixed)


def test_texts_without_letters_are_undetermined_and_predictions_ignore_row_order(
    spark, code
):
    rows = [*make_edge_case_rows(), (1, "12 + 3 = 15 🚧")]
    predictions = collect_sorted_rows(
        identify_languages(make_documents_df(spark, rows), code)
    )
    assert len(predictions) == len(rows) and all(
        0 <= row[2] <= 1 for row in predictions
    )
    assert [row for row in predictions if row[1] not in SYLLABLES] == [
        (doc_id, "und", 0, True) for doc_id in (None, -3, -2, -1, 1)
    ]
    assert (
        collect_sorted_rows(
            identify_languages(make_documents_df(spark, rows[::-1]).coalesce(1), code)
        )
        == predictions
    )


@pytest.mark.parametrize(
    ("lang", "expected"), [("aa", ("aa", 1, False)), (None, ("und", 0, True))]
)
def test_handles_single_language_or_unlabeled_training_data(spark, lang, expected):
    docs_df = make_documents_df(spark, [(1, "some text", lang)], "lang")
    assert collect_sorted_rows(
        identify_languages(docs_df, fit_language_classifier(docs_df))
    ) == [(1, *expected)]


@pytest.mark.parametrize("count", [4, 5, 6, 40])
def test_decode_corrects_any_single_bit_error(count):
    codewords = choose_codewords(count)
    num_bits, unused = codewords.shape[1], np.empty(0)
    classifier = LanguageClassifier(
        (), codewords, np.full(codewords.shape, 1 / num_bits), unused, unused, unused
    )
    for language, codeword in enumerate(codewords):
        flipped_scores = 3.0 * codeword * (1 - 2 * np.eye(num_bits))
        assert (classifier.decode(flipped_scores).argmax(axis=1) == language).all()
