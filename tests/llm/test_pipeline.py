"""End-to-end tests for the corpus pipeline with injected duplicates, junk and edge-case rows."""

import random
from collections import Counter

from pyspark import TaskContext

import corpus_pipeline
from civiclake.algorithms.frames import create_local_dataframe
from civiclake.storage import materialize
from tests.llm.support import (
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    random_text,
)
from tests.support import collect_sorted_rows


def test_removes_junk_and_duplicates_and_packs_all_mixed_rows(spark, tmp_path, encode):
    rng = random.Random(0)
    clean_texts = [random_text(rng, 150) for _ in range(120)]
    injected_texts = {
        200: clean_texts[0].replace("ba", "BA", 1),
        201: replace_random_words(rng, clean_texts[1], 2),
        202: "too short",
        # Synthetic junk: every word is followed by symbols.
        **{n: random_text(rng, 150).replace(" ", "$$$ ") for n in range(203, 220)},
    }
    rows = [
        *enumerate(clean_texts),
        *injected_texts.items(),
        *make_edge_case_rows(),
        (5, clean_texts[5]),
        (None, clean_texts[6]),
    ]
    sources = rng.choices(["web", "books", None], [8, 1, 1], k=len(rows))
    docs_df = make_documents_df(
        spark, [(*r, s) for r, s in zip(rows, sources, strict=True)], "source"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = create_local_dataframe(
        spark, [(n, 1) for n in range(60)], "doc_id long, quality int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    id_counts, columns = {}, docs_df.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        id_counts[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )
        assert docs_df.columns == columns
    assert id_counts["quality_rules"] == Counter([*range(120), 200, 201, -4, 5, None])
    assert id_counts["exact_dedup"] == Counter([*range(1, 120), 200, 201, -4])
    assert id_counts["jaccard_join"] == Counter([*range(1, 120), 200, -4])
    assert (
        set(id_counts["mixing"]) < set(id_counts["jaccard_join"])
        and max(id_counts["mixing"].values()) > 1
    )

    token_counts_df = (
        corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("length")
    )
    assert dict(collect_sorted_rows(token_counts_df)) == {
        doc_id: num_copies * (len(encode(dict(rows)[doc_id])) + 1)
        for doc_id, num_copies in id_counts["mixing"].items()
    }


def test_stages_handle_edge_case_rows_and_task_retries(spark, no_documents):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    docs_df = make_documents_df(
        spark, [(*row, None) for row in make_edge_case_rows()], "source"
    ).drop("a.b")
    flaky_df = docs_df.mapInArrow(fail_first_attempt, docs_df.schema)
    filtered, exact_deduped, near_deduped, mixed, packed = (
        stage(spark, flaky_df, no_documents).collect()
        for _, stage in corpus_pipeline.STAGES
    )
    assert [row.doc_id for row in filtered] == [-4]
    assert sorted(row.doc_id for row in exact_deduped) == [
        -8,
        -7,
        -6,
        -5,
        -4,
        -3,
        -1,
        2**63 - 1,
    ]
    assert sorted(row.doc_id for row in near_deduped) == [-(2**63), *range(-8, 0)]
    assert mixed == corpus_pipeline.mix(spark, docs_df, no_documents).collect()
    assert sum(row.start == 0 for row in packed) == len(make_edge_case_rows())


def test_empty_corpus_returns_no_sequences(spark, no_documents):
    assert corpus_pipeline.run(spark, no_documents).collect() == []
