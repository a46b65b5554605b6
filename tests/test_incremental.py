"""Test that incremental loads match a full rebuild for split, replayed or interrupted batches."""

from datetime import date

import pytest

from civiclake.jobs.incremental import AgencyReport, MonthlyFacts, RequestStore
from civiclake.plans import inputs
from civiclake.plans.inputs import AS_OF
from tests.support import (
    assert_results_equal,
    make_updates_df,
    get_file_mtimes,
    landing,
    collect_sorted_rows,
    run_sql,
    stop_at_commit,
)


def test_merge_handles_out_of_order_replayed_and_interrupted_batches(
    spark, awkward, tmp_path
):
    def open_store():
        return RequestStore(spark, str(tmp_path)).seed(inputs.landing(spark, awkward))

    updates_df = inputs.read_updates(spark, awkward)
    store = open_store().merge(updates_df.filter("update_id % 2 = 0"))
    with stop_at_commit(2):
        store.merge(updates_df)
    open_store().merge(updates_df.filter("update_id % 2 <> 0")).merge(
        updates_df.filter("update_id < 200")
    )

    assert_results_equal(open_store().read(), run_sql(awkward, "{{upsert_requests}}"))
    null_key_sql = (
        "SELECT update_id FROM {{staged_deliveries}} WHERE chave_unica IS NULL"
    )
    assert_results_equal(
        open_store().quarantine.read().select("update_id"),
        run_sql(awkward, null_key_sql),
    )


def test_single_upsert_leaves_most_files_and_rows_untouched(spark, awkward, tmp_path):
    store = RequestStore(spark, str(tmp_path)).seed(inputs.landing(spark, awkward))
    files_before = set(store.read().inputFiles())
    store.merge(make_updates_df(spark, (1, "2024-01-01", {"unique_key": 7})))
    files_after = set(store.read().inputFiles())
    assert len(files_before & files_after) >= 0.8 * len(files_before)
    assert (
        spark.read.parquet(*files_after - files_before).count()
        <= 0.2 * store.read().count()
    )


def test_refresh_moves_corrected_request_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    landing_df = landing(
        spark,
        {"unique_key": 1, "created_date": "2024-01-10"},
        {"unique_key": 2, "created_date": "2024-02-10"},
        {"unique_key": 3},
    )
    corrected_record = {
        "unique_key": 1,
        "created_date": "2024-03-01",
        "closed_date": "2024-04-10",
    }
    updates_df = make_updates_df(
        spark, (8, "2024-10-05", corrected_record), (9, "2024-10-02", {"unique_key": 1})
    )
    facts = MonthlyFacts(spark, f"{tmp_path}/a", AS_OF).rebuild(
        landing_df, make_updates_df(spark)
    )
    before_df = facts.read()
    unaffected_dirs = facts.table.folders(["2024-02", "undated"])

    assert collect_sorted_rows(facts.refresh(updates_df).compare_with(before_df)) == [
        (None, False, 1, 1, 0, 0),
        (date(2024, 1, 1), True, 1, 0, 0, 0),
        (date(2024, 2, 1), False, 1, 1, 0, 0),
        (date(2024, 3, 1), True, 0, 1, 1, 40),
    ]
    assert facts.table.folders(["2024-01", "2024-02", "undated"]) == unaffected_dirs
    assert facts.table.properties["applied_through"].startswith("2024-10-05")
    rebuilt_facts = MonthlyFacts(spark, f"{tmp_path}/b", AS_OF).rebuild(
        landing_df, updates_df
    )
    assert_results_equal(facts.read(), rebuilt_facts.read())

    mtimes_before = get_file_mtimes(tmp_path)
    MonthlyFacts(spark, f"{tmp_path}/a", AS_OF).refresh(updates_df)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_reassigned_request_is_counted_once_when_interrupted_batch_is_replayed(
    spark, tmp_path
):
    landing_df = landing(
        spark, {"unique_key": 1, "agency": "A"}, {"unique_key": 2, "agency": "B"}
    )
    closed_by_b = {"unique_key": 1, "agency": "B", "status": "Closed"}
    reassignment_df = make_updates_df(spark, (5, "2024-02-01", closed_by_b))
    stale_update_df = make_updates_df(
        spark, (6, "2024-01-01", {"unique_key": 1, "agency": "C"})
    )

    def open_report():
        return AgencyReport(spark, str(tmp_path), AS_OF).seed(landing_df)

    report = open_report()
    with stop_at_commit(2):
        report.apply(1, reassignment_df)
    with pytest.raises(ValueError, match="batch 1 was interrupted"):
        open_report().apply(2, stale_update_df)

    assert collect_sorted_rows(
        open_report()
        .apply(1, reassignment_df)
        .apply(1, reassignment_df)
        .apply(2, stale_update_df)
        .read()
    ) == [
        (0, "A", 1, 0, 0, 0),
        (0, "B", 1, 0, 0, 0),
        (1, "B", 2, 1, 0, 0),
        (2, "B", 2, 1, 0, 0),
    ]
