"""Tests for the built-in corpus queries on generated and empty tables."""

import zlib

import duckdb
import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql.functions import col, count, count_if

from civiclake.llm import queries
from tests.support import assert_results_equal

LEADING_COLUMNS = {
    queries.exact_duplicates: "doc_id keep_id group_size kept text_sha256",
    queries.quality_verdicts: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words",
    queries.near_duplicates: "doc_id n_shingles component_id",
    queries.languages: "doc_id held_out lang_pred score",
    queries.packed_pieces: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    queries.mixed_documents: "doc_id text lang source n_chars copy_id shuffle_key",
    queries.toxicity_scores: "doc_id held_out score predicted",
    queries.quality_scores: "doc_id held_out score predicted",
    queries.token_records: "doc_id start n_tokens ids_crc32",
    queries.texts_without_repeats: "doc_id text n_removed_words removed_spans",
}


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
        (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL),
    ],
    ids=["exact", "near"],
)
def test_dedup_queries_match_reference_sql(spark, medium, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium}/documents.parquet").create_view("documents")
        assert_results_equal(
            query(spark, medium), connection.sql(statement).to_arrow_table()
        )


@pytest.mark.parametrize(
    ("query", "table", "truth", "guess", "folds", "fold", "accuracy"),
    [
        (queries.languages, "documents", "lang", "lang_pred", 4, 2, 0.98),
        (queries.toxicity_scores, "labels", "toxic", "predicted", 5, 0, 0.92),
        (queries.quality_scores, "labels", "quality", "predicted", 5, 0, 0.95),
    ],
    ids=["languages", "toxicity", "quality"],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium, tmp_path, query, table, truth, guess, folds, fold, accuracy
):
    for name in ("documents", "labels"):
        pandas_df = parquet.read_table(f"{medium}/{name}.parquet").to_pandas()
        if name == table:
            is_held_out = pandas_df.doc_id.map(
                lambda doc_id: zlib.crc32(b"%d" % doc_id) % folds == fold
            )
            pandas_df.loc[is_held_out, truth] = pandas_df[truth].max()
        pandas_df.to_parquet(tmp_path / f"{name}.parquet")
    result_df = query(spark, medium)
    assert_results_equal(query(spark, str(tmp_path)), result_df)

    labeled_df = result_df.where("held_out").join(
        spark.read.parquet(f"{medium}/{table}.parquet"), "doc_id"
    )
    total, correct = labeled_df.select(
        count("*"), count_if(col(truth) == col(guess))
    ).first()
    assert total == is_held_out.sum() and correct >= accuracy * total


@pytest.mark.parametrize("query", LEADING_COLUMNS, ids=lambda query: query.__name__)
def test_empty_tables_return_empty_result_with_expected_columns(
    spark, no_documents, query
):
    result_df = query(spark, no_documents)
    expected = LEADING_COLUMNS[query].split()
    assert (result_df.collect(), result_df.columns[: len(expected)]) == ([], expected)


@pytest.mark.parametrize("query", LEADING_COLUMNS, ids=lambda query: query.__name__)
def test_all_null_corpus_returns_one_row_per_document(spark, medium, tmp_path, query):
    for name in ("documents.parquet", "labels.parquet"):
        schema = parquet.read_schema(f"{medium}/{name}")
        rows = [{"doc_id": doc_id} for doc_id in range(20)]
        parquet.write_table(pa.Table.from_pylist(rows, schema), tmp_path / name)
    doc_ids = sorted(row.doc_id for row in query(spark, str(tmp_path)).collect())
    assert doc_ids == list(range(20)) or (
        query is queries.mixed_documents and 8 < len(doc_ids) < 35
    )
