"""Tests that published tables and releases remain queryable via SQL when a job is interrupted."""

import pytest
from pyspark.sql.types import StringType

from civiclake.jobs.releases import TABLES, Releases
from civiclake.jobs.warehouse import ReconciliationError
from civiclake.operators import reports
from civiclake.plans.inputs import AS_OF
from civiclake.sources.published import PublishedTable
from tests.support import get_file_mtimes, landing, collect_sorted_rows, stop_at_commit


def test_table_replace_is_atomic(spark, tmp_path):
    table = PublishedTable(spark, f"{tmp_path}/it's here", "numbers").replace(
        spark.range(3)
    )
    snapshot_df = table.read()
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id")
        )
    with stop_at_commit(1):
        table.replace(spark.range(7))
    assert collect_sorted_rows(spark.sql("SELECT * FROM numbers")) == [(0,), (1,), (2,)]

    table.replace(snapshot_df.filter("id > 1"))
    assert collect_sorted_rows(spark.sql("SELECT * FROM numbers")) == [(2,)]
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,), (2,)]
    assert [folder[-9:] for folder in table.superseded_folders()] == [
        "version=1",
        "version=2",
    ]


def test_added_column_defaults_to_null_without_rewriting_files(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path)).replace(spark.range(1))
    mtimes_before = get_file_mtimes(tmp_path)
    table.add_column("note", StringType()).add_column("note", StringType())
    assert collect_sorted_rows(spark.sql(f"SELECT id, note FROM {table.name}")) == [
        (0, None)
    ]
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_table_dropped_from_catalog_is_restored_at_latest_version(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path)).replace(spark.range(1))
    table.replace(spark.sql("SELECT 'new' AS shape"))
    spark.sql(f"DROP TABLE {table.name}")
    assert collect_sorted_rows(PublishedTable(spark, str(tmp_path)).read()) == [
        ("new",)
    ]


def test_managed_table_with_same_name_is_not_overwritten(spark, tmp_path):
    spark.range(1).write.saveAsTable("someone_elses")
    with pytest.raises(ValueError, match="not published by"):
        PublishedTable(spark, str(tmp_path), "someone_elses").replace(spark.range(5))
    assert spark.table("someone_elses").count() == 1


def test_release_reconciliation_resume_rollback_and_retention(
    spark, tmp_path, monkeypatch
):
    def publish(label, *boroughs):
        return releases.publish(
            label, landing(spark, *({"borough": b} for b in boroughs)), AS_OF
        )

    def get_published_boroughs():
        assert {table.name for table in spark.catalog.listTables("trusted")} >= set(
            TABLES
        )
        rows = collect_sorted_rows(spark.sql("SELECT bairro FROM trusted.fact_table"))
        return "".join(borough for (borough,) in rows)

    releases = Releases(spark, str(tmp_path), "trusted")
    publish("first", "A", "B")
    with monkeypatch.context() as patcher, pytest.raises(
        ReconciliationError, match="count_by_borough"
    ):
        patcher.setattr(
            reports, "count_by_borough", lambda df: reports.count_by(df.limit(0))
        )
        publish("faulty", "X")
    with stop_at_commit(1, after=True):
        publish("second", "A", "C")
    assert get_published_boroughs() == "AB"

    assert collect_sorted_rows(publish("second").changes("first", "second")) == [
        ("count_by_borough", "B", None, "removed", 1, 0, None, None),
        ("count_by_borough", "C", None, "added", 0, 1, None, None),
    ]
    assert get_published_boroughs() == "AC"
    releases.make_current("first")
    assert get_published_boroughs() == "AB"

    assert (publish("third", "D").labels, get_published_boroughs()) == (
        ["third", "first"],
        "D",
    )
    assert (len(list(tmp_path.glob("release-*"))), releases.superseded_folders()) == (
        2,
        [],
    )
