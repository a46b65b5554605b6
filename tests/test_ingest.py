"""Tests for landing zone ingestion: round trips, reruns, range extension, resume and failures."""

import re
from contextlib import nullcontext
from datetime import date
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr

from civiclake.algorithms.frames import create_local_dataframe
from civiclake.functions.csv_text import READ_OPTIONS
from civiclake.jobs.curation import compact_landing, read_landing
from civiclake.jobs.ingest import ingest_range, ingest_runs, write_landing
from civiclake.operators.landing_audits import ingest_audit
from civiclake.operators.pages import accepted
from civiclake.plans import ingestion
from civiclake.plans.sql import load_statement
from civiclake.schema import LANDING_COLUMNS
from civiclake.sources.folders import list_files, restore_files
from civiclake.sources.landing import LandingZone
from civiclake.sources.portal import Portal, PortalError, http_get
from civiclake.sources.table import Table
from tests.extracts import EDGE_CASE_TEXTS
from tests.support import (
    HEADER,
    RUNS_DDL,
    assert_results_equal,
    get_file_mtimes,
    landing,
    collect_sorted_rows,
    run_sql,
    settings,
)

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))
# This optimizer rule evaluates a column for all local rows before any filter is applied.
CONVERT_TO_LOCAL_RELATION_RULE = (
    "org.apache.spark.sql.catalyst.optimizer.ConvertToLocalRelation"
)


@pytest.fixture
def zone(spark, tmp_path):
    """Return a factory that reopens the same landing zone, simulating a job restart."""
    return lambda: LandingZone(spark, str(tmp_path / "zone"))


def make_landing_with_created_dates(spark, *timestamps):
    return landing(
        spark,
        *({"unique_key": key, "created_date": ts} for key, ts in enumerate(timestamps)),
    )


def collect_accepted_keys(zone):
    return sorted(row.unique_key for row in accepted(zone.read()).collect())


def collect_window_actions(months_df):
    return collect_sorted_rows(months_df.select("window_start", "window_end", "action"))


def make_portal_stub(records_per_day, broken_day=None):
    """Return a paginated portal GET stub that times out on the second page of `broken_day`."""

    def get(url, timeout):
        query = dict(parse_qsl(urlsplit(url).query))
        day = re.search(r">= '(.{10})", query["$where"])[1]
        offset = int(query["$offset"])
        if day == broken_day and offset:
            raise TimeoutError("no answer")
        records = [
            f"{day}#{n},{day}T10:00:00" for n in range(records_per_day.get(day, 0))
        ]
        return "\n".join(
            [query["$select"], *records[offset : offset + int(query["$limit"])]]
        )

    return get


def test_edge_case_strings_round_trip_in_every_column(spark, zone):
    texts = [*EDGE_CASE_TEXTS * 2, 'a\0"b', READ_OPTIONS["nullValue"], "%00+\0"]
    records = [dict.fromkeys(LANDING_COLUMNS, text) for text in texts]
    source_df = landing(
        spark, *(record | {"created_date": "2024-01-05"} for record in records)
    )
    write_landing(source_df, zone(), page_size=7)
    assert_results_equal(zone().read().select(*LANDING_COLUMNS), source_df)


def test_rewriting_a_month_overwrites_only_that_month(spark, zone):
    write_landing(
        make_landing_with_created_dates(
            spark, "2024-01-05", "2024-01-06", "2024-02-05", "never"
        ),
        zone(),
    )
    write_landing(make_landing_with_created_dates(spark, "2024-01-07"), zone())
    assert collect_sorted_rows(zone().read().select("created_date")) == [
        ("2024-01-07",),
        ("2024-02-05",),
    ]
    assert zone().superseded_folders() == []

    write_landing(make_landing_with_created_dates(spark, "2024-02-07"), zone())
    assert len(zone().superseded_folders()) == 1


def test_identical_records_are_split_into_full_pages_with_headers(
    spark, zone, tmp_path
):
    duplicates = [{"created_date": "2024-01-10"}] * 23 + [
        {"created_date": "2024-03-01"}
    ] * 10
    source_df = landing(spark, *duplicates).repartition(7)
    ingest_range(source_df, zone(), "1/1/2024", "1/4/2024", page_size=10)
    assert collect_sorted_rows(zone().page_report()) == [
        (2024, 1, 0, 10, 23),
        (2024, 1, 10, 10, 23),
        (2024, 1, 20, 3, 23),
        (2024, 3, 0, 10, 10),
    ]
    assert [page.read_text().splitlines()[0] for page in tmp_path.rglob("*.csv")] == [
        HEADER
    ] * 4


def test_task_retries_do_not_drop_or_duplicate_records(spark, zone):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    source_df = make_landing_with_created_dates(
        spark, *["2024-01-10", "2024-02-10"] * 20
    ).repartition(3)
    write_landing(
        source_df.mapInArrow(fail_first_attempt, source_df.schema), zone(), page_size=8
    )
    assert_results_equal(zone().read().select(*LANDING_COLUMNS), source_df)
    assert sorted(row.records for row in zone().page_report().collect()) == [
        4,
        4,
        8,
        8,
        8,
        8,
    ]


def test_date_range_is_half_open_and_rerun_is_a_noop(spark, zone, tmp_path):
    source_df = make_landing_with_created_dates(
        spark, "2024-01-14T23:59:59", "2024-01-15", "2024-02-09", "2024-02-10", ""
    )
    ingest_range(source_df, zone(), "15/01/2024", "10/02/2024")
    assert collect_accepted_keys(zone()) == ["1", "2"]

    mtimes_before = get_file_mtimes(tmp_path)
    failing_df = source_df.filter("raise_error('fetched') IS NULL")
    rerun_df = ingest_range(failing_df, zone(), "15/01/2024", "10/02/2024")
    assert [action for *_, action in collect_window_actions(rerun_df)] == [
        "kept",
        "kept",
    ]
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_extended_and_forced_months_are_reloaded_over_the_merged_range(spark, zone):
    source_df = make_landing_with_created_dates(
        spark, "2024-01-20", "2024-02-20", "2024-03-05", "2024-03-12", "2024-03-25"
    )
    ingest_range(source_df.filter("unique_key <> '1'"), zone(), "1/1/2024", "10/3/2024")
    months_df = ingest_range(
        source_df, zone(), "20/3/2024", "1/4/2024", force=[date(2024, 2, 14)]
    )
    assert collect_window_actions(months_df) == [
        (JANUARY, FEBRUARY, "kept"),
        (FEBRUARY, MARCH, "replaced"),
        (MARCH, APRIL, "replaced"),
    ]
    assert collect_accepted_keys(zone()) == list("01234")


def test_resume_keeps_loose_pages_of_complete_months_and_ignores_incomplete_ones(
    spark, zone
):
    pages = {
        "01_offset_0": "stale",
        "01_offset_2": "",
        "02_offset_2": "torn",
        "03_offset_1": "old",
    }
    files = [
        (f"requests_2024_{suffix}.csv", key and f"{HEADER}\n{key}")
        for suffix, key in pages.items()
    ]
    restore_files(
        create_local_dataframe(spark, files, "file_name string, content string"),
        zone().path,
    )
    source_df = make_landing_with_created_dates(spark, "2024-01-20", "2024-02-20")

    for expected in (["kept", "replaced", "replaced"], ["kept", "kept", "kept"]):
        months_df = ingest_range(
            source_df, zone(), "1/1/2024", "1/4/2024", loose_page_size=2
        )
        assert [action for *_, action in collect_window_actions(months_df)] == expected
        assert collect_accepted_keys(zone()) == ["1", "stale"]

    assert collect_sorted_rows(ingest_audit(zone().files())) == [
        ("requests_2024_01_offset_0.csv", 2024, 1, 0, 1, 0, 2, 1),
        ("requests_2024_01_offset_2.csv", 2024, 1, 2, 0, 0, 2, 1),
        ("requests_2024_02_offset_0.csv", 2024, 2, 0, 1, 0, 1, 1),
    ]


@pytest.mark.parametrize(
    "end", ["2024-02-01", "31/02/2024", "1/2/24", "1/2/2024\n", "31/12/2023"]
)
def test_rejects_malformed_or_reversed_date_range_before_writing(
    spark, zone, tmp_path, end
):
    with pytest.raises(ValueError):
        ingest_range(
            make_landing_with_created_dates(spark, "2024-01-20"),
            zone(),
            "1/1/2024",
            end,
        )
    assert get_file_mtimes(tmp_path) == {}


def test_failed_page_leaves_month_pending_until_restart(zone):
    def backfill(get):
        portal = Portal(
            "https://portal.invalid/x.csv", 2, first_pause=0, connections=2, get=get
        )
        return ingest_range(
            portal, zone(), "30/1/2024", "3/2/2024", months_per_commit=1
        )

    records_per_day = {
        "2024-01-29": 9,
        "2024-01-31": 4,
        "2024-02-02": 5,
        "2024-02-03": 9,
    }
    with pytest.raises(Exception, match="gave up"):
        backfill(make_portal_stub(records_per_day, broken_day="2024-02-02"))
    assert list(zone().months) == [JANUARY]

    backfill(make_portal_stub(records_per_day, broken_day="2024-01-31"))
    assert (
        len(set(collect_accepted_keys(zone())))
        == len(collect_accepted_keys(zone()))
        == 9
    )


def test_failure_preserves_previously_committed_years_by_default(spark, zone):
    source_df = make_landing_with_created_dates(
        spark, "2022-05-01", "2023-05-01", "2024-05-01"
    ).withColumn(
        "agency", expr("if(created_date LIKE '2024%', raise_error('source gone'), 'A')")
    )
    with settings(
        spark, {"spark.sql.optimizer.excludedRules": CONVERT_TO_LOCAL_RELATION_RULE}
    ):
        with pytest.raises(Exception, match="source gone"):
            ingest_range(source_df, zone(), "1/1/2022", "1/1/2025")
    assert (collect_accepted_keys(zone()), max(zone().months)) == (
        ["0", "1"],
        date(2023, 12, 1),
    )


def test_source_is_read_once(spark, zone):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    source_df = make_landing_with_created_dates(spark, *["2024-01-10"] * 30)
    instrumented_df = source_df.mapInArrow(count_rows, source_df.schema)
    ingest_range(instrumented_df, zone(), "1/1/2024", "1/2/2024", page_size=8)
    assert rows_read.value == len(collect_accepted_keys(zone())) == 30


def test_date_range_pushdown_handles_utc_offsets_and_whitespace(spark, zone):
    in_range = "2023-12-31T19:00:00-05:00", "2024-02-01T17:59:59+18:00", "  2024-01-15"
    out_of_range = (
        "2023-12-31T18:59:59-05:00",
        "2024-01-31T23:00:00-01:00",
        " 2024-02-01",
    )
    ingest_range(
        make_landing_with_created_dates(spark, *in_range, *out_of_range),
        zone(),
        "1/1/2024",
        "1/2/2024",
    )
    assert collect_accepted_keys(zone()) == ["0", "1", "2"]


def test_fetches_only_requested_days_and_quarantines_records_with_extra_fields(
    spark, zone
):
    malformed_record = "9" + "," * 42 + "x"

    def backfill(get, *runs):
        portal = Portal(
            "https://portal.invalid/x.csv", 2, attempts=1, connections=2, get=get
        )
        return ingest_runs(
            portal, zone(), create_local_dataframe(spark, runs, RUNS_DDL)
        )

    base_get = make_portal_stub(
        {f"2024-01-{day:02}": 1 for day in range(1, 32)}, broken_day="2024-01-15"
    )

    def get(url, timeout):
        page = base_get(url, timeout)
        return f"{page}\n{malformed_record}" if "01-02#" in page else page

    backfill(get, (1, "1/1/2024", "3/1/2024"), (2, "28/1/2024", "30/1/2024"))
    assert [key[8:10] for key in collect_accepted_keys(zone())] == [
        "01",
        "02",
        "28",
        "29",
    ]
    assert (
        collect_window_actions(backfill(get, (3, "10/1/2024", "11/1/2024")))[0][2]
        == "replaced"
    )
    assert [key[8:10] for key in collect_accepted_keys(zone())] == [
        "01",
        "02",
        "10",
        "28",
        "29",
    ]
    assert collect_sorted_rows(zone().quarantined()) == [
        (date(2024, 1, 2), malformed_record)
    ]


def test_overlapping_runs_fetch_each_record_once(spark, awkward):
    portal = Portal(
        "https://portal.invalid/x.csv",
        get=make_portal_stub({"2024-01-10": 3, "2019-01-01": 1}),
    )
    assert collect_sorted_rows(
        ingestion.live_portal_backfill(spark, awkward, portal)
    ) == [(2024, 1, 0, 3, 3)]


def test_page_requests_specify_columns_order_and_bounds_and_are_retried():
    responses = [TimeoutError(), "<html>\nBack soon", f"{HEADER}\n1", HEADER]
    requests = []

    def get(url, timeout):
        requests.append((dict(parse_qsl(urlsplit(url).query)), timeout))
        if isinstance(response := responses.pop(0), Exception):
            raise response
        return response

    portal = Portal("https://portal.invalid/x.csv", first_pause=0, get=get)
    assert list(portal.pages(date(2024, 2, 29))) == [f"{HEADER}\n1"]
    assert [query.pop("$offset") for query, _ in requests] == ["0", "0", "0", "50000"]
    where = (
        "created_date >= '2024-02-29T00:00:00' AND created_date < '2024-03-01T00:00:00'"
    )
    query = {"$select": HEADER, "$where": where, "$order": ":id", "$limit": "50000"}
    assert requests[0] == (query, 120)


def test_error_page_raises_instead_of_ending_pagination():
    portal = Portal(
        "https://portal.invalid/x.csv", first_pause=0, get=lambda url, timeout: "busy"
    )
    with pytest.raises(PortalError, match="header"):
        list(portal.pages(JANUARY))


@pytest.mark.parametrize("status", [200, 202])
def test_http_get_accepts_only_status_200(status):
    response = SimpleNamespace(status=status, read=lambda: "\ufeffé".encode())
    with patch(
        "civiclake.sources.portal.urlopen", return_value=nullcontext(response)
    ) as urlopen:
        with (
            nullcontext() if status == 200 else pytest.raises(PortalError, match="202")
        ):
            assert http_get("https://portal.invalid/x.csv", 120) == "é"
    urlopen.assert_called_once_with("https://portal.invalid/x.csv", timeout=120)


def test_records_with_extra_fields_are_quarantined_with_file_name(
    spark, zone, tmp_path
):
    malformed_record = "3" + "," * 42 + "x"
    content = f'any,header\r\n"1","a\r\n""b""",,""\n\n2{"," * 45}\r\n{malformed_record}'
    files = [("a.csv", content), ("a.csv.tmp", content)]
    restore_files(
        create_local_dataframe(spark, files, "file_name string, content string"),
        zone().path,
    )
    landed = read_landing(zone(), str(tmp_path / "records"))

    records = [row[:5] for row in collect_sorted_rows(landed.accepted())]
    assert records == [
        ("a.csv", "1", 'a\r\n"b"', None, ""),
        ("a.csv", "2", None, None, None),
    ]
    assert collect_sorted_rows(landed.quarantined()) == [("a.csv", malformed_record)]


def test_restored_file_names_round_trip_without_path_traversal(spark, tmp_path):
    names = sorted(
        ["../up.csv", "/root.csv", "_hidden.csv", ".dot.csv", "a b+%41é.csv"]
    )
    files_df = create_local_dataframe(
        spark, [(name, "") for name in names], "file_name string, content string"
    )
    restore_files(files_df, str(tmp_path / "in"))
    assert {path.parent for path in get_file_mtimes(tmp_path)} == {tmp_path / "in"}
    assert collect_sorted_rows(list_files(spark, str(tmp_path / "in"))) == list(
        zip(names)
    )


def test_backfill_resumes_on_hadoop_file_system(spark, awkward, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lake.link./data", tmp_path.as_uri()
    )
    for query in (ingestion.read_landing, ingestion.ingest_resume):
        result_df = query(spark, awkward, "viewfs://lake/data/job")
        assert_results_equal(
            result_df, run_sql(awkward, load_statement(query.__name__))
        )


def test_compaction_deduplicates_records_without_modifying_source_pages(
    spark, zone, tmp_path
):
    source_df = make_landing_with_created_dates(
        spark, "2024-01-05", "2024-01-06", "2024-02-05"
    )
    write_landing(source_df.union(source_df), zone(), page_size=1)
    mtimes_before = get_file_mtimes(tmp_path / "zone")
    target_path = str(tmp_path / "compact")
    for _ in range(2):
        report_df = compact_landing(accepted(zone().read()), target_path)
    assert collect_sorted_rows(report_df) == [(JANUARY, 4, 4, 2), (FEBRUARY, 2, 2, 1)]
    assert_results_equal(Table(spark, target_path).read(), source_df)
    assert len(Table(spark, target_path).read().inputFiles()) == 2
    assert get_file_mtimes(tmp_path / "zone") == mtimes_before


def test_runs_with_unparseable_dates_are_reported(spark, awkward, tmp_path):
    ingestion.month_windows(spark, awkward, str(tmp_path))
    invalid_runs_df = (
        spark.read.parquet(str(tmp_path)).filter("run_id >= 1000").select("start_text")
    )
    assert collect_sorted_rows(invalid_runs_df) == [
        (" 1/1/2024",),
        ("01/01/0000",),
        ("29/02/2023",),
    ]


def test_windows_with_responses_are_complete_or_reported_as_pending(
    spark, awkward, tmp_path
):
    ingestion.paged_source(spark, awkward, str(tmp_path))
    incomplete_windows_sql = """
        SELECT run_id, load_month FROM page_replies
        EXCEPT SELECT run_id, load_month FROM {{reply_chains}}
        WHERE http_status = 200 AND records IS NULL
    """
    pending_df = spark.read.parquet(str(tmp_path)).select("run_id", "load_month")
    assert_results_equal(pending_df, run_sql(awkward, incomplete_windows_sql))
