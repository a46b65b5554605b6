"""Tests for binary record round trips, shuffled reads and corruption detection."""

import random
from io import BytesIO
from itertools import accumulate

import numpy as np
import pytest

from civiclake.llm import records
from civiclake.llm.queries import VOCABULARY_FILE
from civiclake.llm.tokens import load_vocabulary
from tests.llm.support import (
    max_text_by_id,
    make_documents_df,
    make_edge_case_rows,
    random_text,
)
from tests.support import collect_sorted_rows, settings

RNG = random.Random(0)
ROWS = [
    *((n, random_text(RNG, RNG.randint(1, 80))) for n in RNG.sample(range(5000), 400)),
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("records") / "corpus"
    vocabulary = load_vocabulary(spark, VOCABULARY_FILE, end_id=1)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        records.write_records(
            make_documents_df(spark, ROWS), vocabulary, str(path), shard_bytes=5000
        )
    return path


def test_records_round_trip_and_index_has_cumulative_token_offsets(
    spark, corpus, encode
):
    expected = {
        doc_id: [*encode(text), 1] for doc_id, text in max_text_by_id(ROWS).items()
    }
    assert collect_sorted_rows(records.read_records(spark, str(corpus))) == [
        (doc_id, len(ids), np.array(ids, "<u4").tobytes())
        for doc_id, ids in expected.items()
    ]
    offsets = accumulate(map(len, expected.values()), initial=0)
    index_df = records.read_index(spark, str(corpus))
    assert collect_sorted_rows(index_df.select("doc_id", "start")) == list(
        zip(expected, offsets, strict=False)
    )
    assert len(list(corpus.glob("shard=*"))) > 8


def test_reads_shard_in_shuffled_order_using_index(corpus, encode):
    index_path = max(
        corpus.glob("*/kind=index/part-*"), key=lambda path: path.stat().st_size
    )
    (records_path,) = index_path.parents[1].glob("kind=records/part-*")
    with records_path.open("rb") as stream:
        actual = list(
            records.iter_shuffled_records(stream, index_path.read_bytes(), seed=1)
        )
    doc_ids = [doc_id for doc_id, _ in actual]
    assert (
        doc_ids
        != sorted(doc_ids)
        == [n for n in max_text_by_id(ROWS) if min(doc_ids) <= n <= max(doc_ids)]
    )
    assert all(
        ids.tolist() == [*encode(max_text_by_id(ROWS)[doc_id]), 1]
        for doc_id, ids in actual
    )


def test_frame_matches_documented_layout_and_detects_any_bit_flip():
    frame = records.frame_record(5, np.array([1, 258], "<u2"))
    assert frame[:8] == (13).to_bytes(8, "little") and len(frame) == 29
    assert frame[12:25] == bytes([5, 0, 0, 0, 0, 0, 0, 0, 2, 1, 0, 2, 1])
    for bit in range(8 * len(frame)):
        # Flip one bit to simulate corruption.
        corrupted = bytearray(frame)
        corrupted[bit // 8] ^= 1 << bit % 8
        with pytest.raises(ValueError, match="corrupt"):
            records.read_record(BytesIO(corrupted))


def test_read_fails_on_file_truncated_at_record_boundary(spark, tmp_path):
    path = tmp_path / "shard=5" / "kind=records" / "part-0"
    path.parent.mkdir(parents=True)
    path.write_bytes(records.frame_record(5, np.array([1], "<u2")))
    with pytest.raises(Exception, match="truncated"):
        records.read_records(spark, str(tmp_path)).collect()
