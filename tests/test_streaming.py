"""Tests that streaming results are independent of ordering, batching and failures at any commit."""

import random
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyarrow import parquet

from civiclake.algorithms.frames import create_local_dataframe
from civiclake.jobs.ingest import write_landing
from civiclake.plans import inputs
from civiclake.plans.inputs import AS_OF
from civiclake.plans.sql import load_statement
from civiclake.sources.extract import stream_table
from civiclake.sources.folders import restore_files, stream_files
from civiclake.sources.landing import LandingZone
from civiclake.streaming.alerts import OverdueAlerts
from civiclake.streaming.bursts import LotBursts
from civiclake.streaming.deliveries import CurrentFacts, DeliveryLog, LateDeliveries
from civiclake.streaming.landing import LandingToStaging
from civiclake.streaming.transitions import StatusTransitions
from civiclake.streaming.volume import RollingVolume
from tests.support import (
    assert_results_equal,
    make_updates_df,
    landing,
    collect_sorted_rows,
    run_sql,
    stop_at_commit,
)

JOBS = {
    "stream_dedupe_deliveries": (DeliveryLog, "request_updates"),
    "stream_late_deliveries": (LateDeliveries, "request_updates"),
    "stream_upsert_fact": (partial(CurrentFacts, as_of=AS_OF), "request_updates"),
    "stream_status_transitions": (StatusTransitions, "request_updates"),
    "stream_overdue_alerts": (OverdueAlerts, "request_updates"),
    "stream_rolling_volume": (RollingVolume, "service_requests"),
    "stream_lot_bursts": (LotBursts, "service_requests"),
}


def make_micro_batches(table, in_id_order):
    """Split the table into three batches, either shuffled or ordered by id with redeliveries."""
    indices = list(range(len(table)))
    batch_size = len(table) // 3
    if in_id_order:
        table = table.sort_by("update_id")
        return [
            table.take(chunk)
            for chunk in (
                indices[:batch_size],
                indices[9 : 2 * batch_size],
                indices[batch_size:],
            )
        ]
    random.Random(0).shuffle(indices)
    return [table.take(indices[start::3]) for start in range(3)]


def apply_then_stop(apply, last_id, batch, batch_id):
    """Apply the batch, failing after `last_id` is fully written but before Spark commits it."""
    apply(batch, batch_id)
    if batch_id == last_id:
        raise InterruptedError("stopped for the test")


def run_batches(job, *batches):
    for batch_id, batch in batches:
        job.apply(job.prepare(batch), batch_id)
    return collect_sorted_rows(job.read())


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_reference_sql_with_out_of_order_batches_and_restarts(
    spark, awkward, tmp_path, name
):
    job_factory, table_name = JOBS[name]
    folder = tmp_path / f"{table_name}.parquet"
    folder.mkdir()
    source_table = parquet.read_table(f"{awkward}/{table_name}.parquet")
    first_batch, second_batch, third_batch = make_micro_batches(
        source_table, in_id_order=job_factory is LateDeliveries
    )

    def catch_up():
        stream = stream_table(spark, str(tmp_path), table_name, bytes_per_batch=1)
        return job_factory(spark, f"{tmp_path}/job").catch_up(stream)

    parquet.write_table(first_batch, folder / "1.parquet")
    catch_up()
    parquet.write_table(second_batch, folder / "2.parquet")
    with stop_at_commit(1, after=True):
        catch_up()
    parquet.write_table(third_batch, folder / "3.parquet")
    failing_job = job_factory(spark, f"{tmp_path}/job")
    failing_job.apply = partial(apply_then_stop, failing_job.apply, 2)
    with pytest.raises(Exception, match="for the test"):
        failing_job.catch_up(stream_table(spark, str(tmp_path), table_name))
    assert_results_equal(catch_up().read(), run_sql(awkward, load_statement(name)))


def test_landed_files_are_staged_exactly_once_across_restarts(spark, awkward, tmp_path):
    def catch_up():
        file_stream = stream_files(spark, f"{tmp_path}/in")
        return LandingToStaging(spark, f"{tmp_path}/job").catch_up(file_stream)

    archived_df = inputs.landing_files(spark, awkward)
    restore_files(archived_df.filter("file_name LIKE '%2022%'"), f"{tmp_path}/in")
    for after_commit in (False, True):
        with stop_at_commit(1, after_commit):
            catch_up()
    restore_files(archived_df, f"{tmp_path}/in")
    job = catch_up()

    assert_results_equal(job.read(), run_sql(awkward, "{{stream_landing_to_staging}}"))
    rejected_sql = (
        "SELECT file_name, rejected AS count FROM {{ingest_audit}} WHERE rejected > 0"
    )
    assert_results_equal(
        job.quarantined().groupBy("file_name").count(), run_sql(awkward, rejected_sql)
    )


def test_staging_stream_reflects_new_and_overwritten_months(spark, tmp_path):
    def open_zone():
        return LandingZone(spark, f"{tmp_path}/zone")

    def ingest_and_get_staged_keys(*records):
        rows = ({"unique_key": key, "created_date": day} for key, day in records)
        write_landing(landing(spark, *rows), open_zone())
        job = LandingToStaging(spark, f"{tmp_path}/job", open_zone()).catch_up(
            open_zone().stream()
        )
        return sorted(row.chave_unica for row in job.read().collect())

    existing_files = [
        (f"requests_2024_0{month}_offset_0.csv", f"header\n{month}0")
        for month in (2, 3)
    ]
    restore_files(
        create_local_dataframe(
            spark, existing_files, "file_name string, content string"
        ),
        open_zone().path,
    )
    assert ingest_and_get_staged_keys((1, "2024-01-05")) == [1, 20, 30]
    assert ingest_and_get_staged_keys((2, "2024-01-06"), (3, "2024-02-06")) == [
        2,
        3,
        30,
    ]


def test_late_request_merges_two_bursts(spark, tmp_path):
    def make_requests_df(*times):
        return landing(
            spark, *({"bbl": 1, "created_date": f"2024-01-{t}:00:00"} for t in times)
        )

    job = LotBursts(spark, str(tmp_path))
    assert (
        run_batches(job, (0, make_requests_df("01 00", "01 00", "02 00", "02 12")))
        == []
    )
    assert run_batches(job, (1, make_requests_df("01 12"))) == [
        (1, datetime(2024, 1, 1), datetime(2024, 1, 2, 12), 5)
    ]


def test_burst_extends_across_month_boundary_without_rewriting_older_partitions(
    spark, tmp_path
):
    def make_requests_df(*times):
        return landing(
            spark, *({"bbl": 1, "created_date": f"2024-{t}:00:00"} for t in times)
        )

    job = LotBursts(spark, str(tmp_path))
    run_batches(job, (0, make_requests_df("01-10 00", "02-29 10", "02-29 20")))
    january_folders = job.runs.folders(["2024-01"])
    expected_burst = (1, datetime(2024, 2, 29, 10), datetime(2024, 3, 1, 8), 3)
    assert run_batches(
        job, (1, make_requests_df("03-01 08")), (2, make_requests_df())
    ) == [expected_burst]
    assert job.runs.folders(["2024-01", "2024-02"]) == january_folders


def test_advancing_event_time_raises_alert_and_late_update_retracts_it(spark, tmp_path):
    request = {"unique_key": 1, "agency": "A", "created_date": "2024-01-01"}
    open_update = (1, "2024-01-02", request)
    heartbeat = (2, "2024-02-01", {})
    close_update = (3, "2024-01-31", request | {"status": "Closed"})
    job = OverdueAlerts(spark, str(tmp_path))

    assert run_batches(job, (0, make_updates_df(spark, open_update))) == []
    assert run_batches(job, (1, make_updates_df(spark, heartbeat))) == [
        (1, "A", datetime(2024, 2, 1), None)
    ]
    assert run_batches(job, (2, make_updates_df(spark, close_update))) == []


def test_alerts_read_only_deadline_partitions_in_elapsed_event_time_range(
    spark, tmp_path
):
    open_updates = [
        (n, "2024-01-02", {"unique_key": n, "created_date": f"2024-0{n}-10"})
        for n in (1, 5)
    ]
    job = OverdueAlerts(spark, str(tmp_path))
    run_batches(job, (0, make_updates_df(spark, *open_updates)))
    # Corrupt the partitions that should be pruned, so reading either one fails the test.
    for folder in job.deadlines.folders(["2024-06"]) + job.requests.folders(["5"]):
        next(Path(folder).glob("*.parquet")).write_text("unreadable")
    assert [
        row[0]
        for row in run_batches(job, (1, make_updates_df(spark, (9, "2024-03-01", {}))))
    ] == [1]


def test_interrupted_backlog_preserves_committed_id_ranges(spark, tmp_path):
    backlog_df = make_updates_df(
        spark, *((n, f"2024-0{2 - n % 2}-01", {}) for n in range(12))
    )
    with stop_at_commit(4):
        run_batches(LateDeliveries(spark, str(tmp_path), range_rows=5), (0, backlog_df))
    job = LateDeliveries(spark, str(tmp_path))
    assert 0 < job.on_time.read().count() < 6
    assert [row[0] for row in run_batches(job, (0, backlog_df))] == [1, 3, 5, 7, 9, 11]
    assert collect_sorted_rows(job.on_time.read().select("update_id")) == list(
        zip(range(0, 12, 2))
    )


def test_out_of_order_delivery_id_raises_error(spark, tmp_path):
    job = LateDeliveries(spark, str(tmp_path))
    run_batches(job, (0, make_updates_df(spark, (5, "2024-01-01", {}))))
    with pytest.raises(ValueError, match="delivery 4"):
        run_batches(
            job,
            (1, make_updates_df(spark, (4, "2024-01-01", {}), (5, "2024-01-01", {}))),
        )
