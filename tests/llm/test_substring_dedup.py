"""Tests for substring deduplication on synthetic text against a brute-force word window search."""

import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from civiclake import storage
from civiclake.algorithms.joins import salted_lookup
from civiclake.llm.arrays import get_bytes_and_offsets, run_indices, concat_ranges
from civiclake.llm.repeated_runs import find_repeated_runs
from civiclake.llm.shared_keys import Keys
from civiclake.llm.shingles import Similarity
from civiclake.llm.substring_dedup import (
    PassageConfig,
    passage_keys,
    remove_repeated_passages,
    tune_bands,
    window_keys,
)
from civiclake.llm.tiles import TileSize, similar_components
from tests.llm.support import (
    are_similar,
    max_text_by_id,
    make_documents_df,
    make_edge_case_rows,
    random_text,
    shingles_of,
    split_words,
)
from tests.support import collect_sorted_rows, settings

RNG = random.Random(0)
PARAGRAPH = random_text(RNG, 75).split()
SHORT_LINE = random_text(RNG, 39)
PASSAGES = [random_text(RNG, length) for length in (50, 50, 50, 51, 60, 200)]


def unique(doc_id, count, prefix="a"):
    return " ".join(f"{prefix}{doc_id}x{number}" for number in range(count))


def edit_paragraph(*positions):
    """Return PARAGRAPH as text with the words at the given positions replaced."""
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(PARAGRAPH)
    )


ROWS = [
    (1, f"first\n{edit_paragraph()}\nlast"),
    # Shares no 40-word window with document 1, so only LSH banding can match it.
    (2, f"before\r\n{edit_paragraph(36, 37, 38, 39).upper()}\nafter"),
    # Similar to the paragraph in document 2 but not to the one in document 1.
    (3, f"{edit_paragraph(15, 36, 37, 38, 39, 74)}\nend"),
    (4, edit_paragraph(10, 25, 45, 60)),
    (5, f"{SHORT_LINE}\n{unique(5, 60)}\n{unique(5, 60)}"),
    (6, f"{unique(6, 60)}\n{SHORT_LINE}"),
    (7, "again " * 300),
    (8, "start " + "again " * 170 + "stop"),
    *(
        (n, f"{unique(n, 90)} {PASSAGES[n % 6]} {unique(n, 70, 'z')}")
        for n in range(12, 60)
    ),
    (
        60,
        f"{unique(60, 9)} {PASSAGES[4].replace(' ', chr(10), 40)} {unique(60, 9, 'z')}",
    ),
    *((doc_id, unique(100, 45) + "\nshort end") for doc_id in range(100, 140)),
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = remove_repeated_passages(
        make_documents_df(spark, ROWS), tile=TileSize(texts=2)
    ).collect()
    assert len(rows) == len(max_text_by_id(ROWS))
    return {row.doc_id: row for row in rows}


def test_keeps_only_first_of_transitively_similar_paragraphs(cleaned):
    first, second, third = (
        shingles_of(max(text.split("\n"), key=len)) for _, text in ROWS[:3]
    )
    assert are_similar(first, second) and are_similar(second, third)
    assert not are_similar(first, third)
    assert [cleaned[doc_id].text for doc_id in (1, 2, 3)] == [
        ROWS[0][1],
        "before\r\nafter",
        "end",
    ]


def test_clean_texts_first_occurrences_and_edge_case_rows_are_unchanged(cleaned):
    unchanged_ids = {
        4,
        5,
        6,
        7,
        *range(12, 18),
        100,
        *max_text_by_id(make_edge_case_rows()),
    }
    assert {doc_id for doc_id, row in cleaned.items() if not row.n_removed_words} == {
        1,
        *unchanged_ids,
    }
    assert all(
        cleaned[doc_id][1:4] == (max_text_by_id(ROWS)[doc_id], 0, [])
        for doc_id in unchanged_ids
    )
    ids_without_repeats = {
        doc_id for doc_id, row in cleaned.items() if not row.has_repeats
    }
    assert ids_without_repeats == {4, 5, 6, *max_text_by_id(make_edge_case_rows())}


def test_removes_inline_and_multiline_passages_and_keeps_surrounding_text(cleaned):
    for doc_id in range(18, 61):
        remaining_words = split_words(cleaned[doc_id].text)
        unique_words = [
            word for word in split_words(max_text_by_id(ROWS)[doc_id]) if "x" in word
        ]
        assert [word for word in remaining_words if "x" in word] == unique_words
        assert remaining_words == unique_words and cleaned[doc_id].n_removed_words >= 40


def test_fully_removes_exact_duplicates_and_periodic_text(cleaned):
    assert {cleaned[doc_id].text for doc_id in range(101, 140)} == {""}
    assert cleaned[8].text == "start stop"


def test_deduplicated_documents_share_no_50_word_window(cleaned):
    windows = [
        shingles_of(row.text, 50) for row in cleaned.values() if len(row.text) > 99
    ]
    assert len(set().union(*windows)) == sum(map(len, windows))


def test_removed_spans_match_removed_text(cleaned):
    for doc_id, text in max_text_by_id(ROWS).items():
        row = cleaned[doc_id]
        num_words = len(split_words(text))
        for start, end in reversed(row.removed_spans):
            text = text[:start] + text[end:]
        assert (row.text, row.n_removed_words) == (
            text,
            num_words - len(split_words(text)),
        )


def make_multiline_passage(prefix, line_lengths, *edit_positions):
    """Build a passage with the given words per line, replacing the words at `edit_positions`."""
    words = iter(
        "other" if i in edit_positions else f"{prefix}{i}"
        for i in range(sum(line_lengths))
    )
    return "\n".join(
        " ".join(next(words) for _ in range(length)) for length in line_lengths
    )


def test_removes_near_duplicates_spanning_short_lines_and_keeps_adjacent_lines(spark):
    cases = [((35, 35), 35), ((35, 0, 35), 30), ((27, 27, 19), 38), ((3,) * 20, 30)]
    rows = [
        (100, make_multiline_passage("s", (20, 19))),
        (101, make_multiline_passage("s", (20, 19))),
    ]
    expected = {}
    for n, (line_lengths, edit_position) in enumerate(cases):
        rows.append(
            (n, f"a{n}\n{make_multiline_passage(f'p{n}w', line_lengths)}\nb{n}")
        )
        rows.append(
            (
                10 + n,
                f"c{n}\n{make_multiline_passage(f'p{n}w', line_lengths, edit_position)}\nd{n}",
            )
        )
        expected[10 + n] = f"c{n}\nd{n}"
    actual = remove_repeated_passages(make_documents_df(spark, rows)).collect()
    assert {row.doc_id: row.text for row in actual} == dict(rows) | expected
    assert {row.doc_id for row in actual if not row.has_repeats} == {100, 101}


@pytest.mark.parametrize(
    ("percent", "recall"), [(75, 0.995), (50, 0.9), (90, 0.9999), (100, 0.99)]
)
def test_tuned_bands_meet_target_recall_at_threshold(percent, recall):
    num_bands, rows_per_band = tune_bands(percent, recall)
    assert 1 - (1 - (percent / 100) ** rows_per_band) ** num_bands >= recall
    assert num_bands * rows_per_band <= 64


def colliding_key_tags(texts):
    """Return the tags of the first text's keys that also occur in the second text."""
    row_indices, tags, keys = passage_keys(pa.array(texts), PassageConfig())
    return tags[(row_indices == 0) & np.isin(keys, keys[row_indices == 1])]


def test_paragraphs_at_threshold_share_band_with_high_probability():
    def make_pair(pair_id):
        return [
            f"{unique(pair_id, 64)} {unique(pair_id, 10, prefix)}" for prefix in "yz"
        ]

    left, right = map(shingles_of, make_pair(0))
    assert 4 * len(left & right) == 3 * len(left | right)
    assert (
        sum(
            (colliding_key_tags(make_pair(pair_id)) < 0).any() for pair_id in range(600)
        )
        >= 0.985 * 600
    )


def common_windows(texts):
    """Return the start positions in the first text of windows shared by both texts' excerpts."""
    tags = colliding_key_tags(texts), colliding_key_tags(texts[::-1])
    excerpts = pa.array(
        [text_tags[text_tags >= 0] for text_tags in tags], pa.list_(pa.int64())
    )
    row_indices, starts, keys = window_keys(pa.array(texts), excerpts, PassageConfig())
    return starts[(row_indices == 0) & np.isin(keys, keys[row_indices == 1])].tolist()


def test_fully_matches_passages_of_at_least_40_words_and_ignores_shorter_ones():
    rng = random.Random(1)
    for length in (120, 50, 45, 40, 39) * 200:
        passage = random_text(
            rng, length, rng.choice(["a", "a b", "ba ke mi to ru"])
        ).split()
        passage = " ".join(
            (passage[: rng.choice([1, 3, 7, length, length])] * length)[:length]
        )
        offsets = rng.randrange(60), rng.randrange(60)
        texts = [
            f"{unique(n, offsets[n])} {passage} {unique(n, rng.randrange(60), 'z')}"
            for n in (0, 1)
        ]
        assert common_windows(texts) == list(
            range(offsets[0], offsets[0] + length - 39)
        )


def test_config_rejects_lengths_without_detection_guarantee():
    with pytest.raises(ValueError):
        PassageConfig(min_words=12, slack_words=10)


def test_long_repeat_yields_one_run_per_earliest_matching_document(spark):
    def extract_byte_keys(texts):
        data, offsets = get_bytes_and_offsets(texts)
        return Keys(
            run_indices(np.diff(offsets)),
            concat_ranges(0, np.diff(offsets)),
            data.astype("u8") << 59,
        )

    rows = [
        (9, "ab" * 500 + "cdxab"),
        (5, "cdcd"),
        (7, ""),
        (-2, "ba"),
        (6, "da"),
        (8, "yy"),
    ]
    runs_df = find_repeated_runs(
        make_documents_df(spark, rows).select("doc_id", "text"),
        extract_byte_keys,
        buckets=20,
    )
    assert set(collect_sorted_rows(runs_df)) == {
        *((6, 0, 0, 5), (6, 1, 1, -2)),
        *((9, 0, 999, -2), (9, 1000, 1001, 5), (9, 1003, 1004, -2)),
    }


def test_looks_up_each_distinct_paragraph_once(spark):
    rows = [
        (n, f"a{n}\n{edit_paragraph(36, 37, 38, 39) if n % 2 else edit_paragraph()}")
        for n in range(300)
    ]
    with patch("civiclake.llm.tiles.salted_lookup", wraps=salted_lookup) as lookup_spy:
        result_df = remove_repeated_passages(make_documents_df(spark, rows)).select(
            "doc_id", "text"
        )
    assert collect_sorted_rows(result_df) == [
        rows[0],
        *((n, f"a{n}\n") for n in range(1, 300)),
    ]
    lookup_dfs = (
        call.args[0].select("item").distinct() for call in lookup_spy.call_args_list
    )
    assert max(df.count() for df in lookup_dfs) == 2


def test_labeling_duplicate_texts_is_distributed_across_tasks(spark):
    items_df = spark.range(4000, numPartitions=16)
    texts_df = items_df.selectExpr(
        "id AS item", "'one and the same line' AS text", "array(0) AS groups"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        components_df = similar_components(texts_df, Similarity(), TileSize())
        rows = collect_sorted_rows(
            components_df.withColumn("task", spark_partition_id())
        )
    assert [row[:2] for row in rows] == [(item, 0) for item in range(4000)]
    assert max(Counter(row[2] for row in rows).values()) < 2000


def test_paragraph_and_window_matching_share_one_text_join(spark, monkeypatch):
    monkeypatch.setattr("civiclake.llm.corpus.BROADCAST_IDS", 0)
    rows = [*ROWS[:2], *((n, f"{unique(n, 90)} {PASSAGES[0]}") for n in (3, 4))]
    docs_df = storage.materialize(make_documents_df(spark, rows))
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        patch.object(storage, "_written", wraps=storage._written) as write_spy,
    ):
        actual = collect_sorted_rows(
            remove_repeated_passages(docs_df).select("doc_id", "text")
        )
    assert actual == [rows[0], (2, "before\r\nafter"), rows[2], (4, unique(4, 90))]
    # The documents are scanned four times: to check IDs, emit keys, find candidates and remove spans.
    source_file = docs_df.inputFiles()[0]
    assert (
        sum(
            source_file in call.args[0].inputFiles()
            for call in write_spy.call_args_list
        )
        == 4
    )
