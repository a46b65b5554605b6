"""Tests for landing responses verbatim and repairing schema drift, using synthetic pages."""

from pathlib import Path

from civiclake.algorithms.frames import create_local_dataframe
from civiclake.jobs.curation import read_landing, repair_landing
from civiclake.jobs.replies import LandedReplies
from civiclake.operators.landing_audits import header_drift_audit
from civiclake.operators.planning import month_windows
from civiclake.sources.landing import LandingZone
from civiclake.sources.table import Table
from tests.support import (
    FILES_DDL,
    HEADER,
    REPLIES_DDL,
    RUNS_DDL,
    get_file_mtimes,
    collect_sorted_rows,
)


def test_failed_window_retains_pages_and_rerun_writes_only_missing_pages(
    spark, tmp_path
):
    malformed_record = "2" + "," * 42 + "x"
    first_page = f'\ufeffany\r\n"1","é\n"\r\n{malformed_record}'
    second_page = "any\n3\n"
    responses = [
        (0, 200, first_page),
        (2, 503, "busy"),
        (2, 200, second_page),
        (4, 200, "any\n"),
    ]
    rows = [
        (n, 7, "2024-01", offset, 2, *response)
        for n, (offset, *response) in enumerate(responses)
    ]
    windows_df = month_windows(
        create_local_dataframe(spark, [(7, "1/1/2024", "2/2/2024")], RUNS_DDL)
    )

    def land_responses(response_rows):
        responses_df = create_local_dataframe(spark, response_rows, REPLIES_DDL)
        return LandedReplies(spark, str(tmp_path)).land(windows_df, responses_df)

    landed = land_responses(rows[:2])
    folder = Path(landed.folder(7))
    assert collect_sorted_rows(
        landed.pending().select("load_month", "outcome", "pages")
    ) == [
        ("2024-01", "failed", 1),
        ("2024-02", "not_started", 0),
    ]
    mtimes_before = get_file_mtimes(folder)
    assert [page.read_bytes() for page in mtimes_before] == [first_page.encode()]

    landed = land_responses(rows)
    assert mtimes_before.items() < get_file_mtimes(folder).items()
    assert collect_sorted_rows(landed.pages()) == [
        (7, "requests_2024_01_offset_0.csv", first_page, 1, 1, True),
        (7, "requests_2024_01_offset_2.csv", second_page, 1, 0, True),
    ]
    assert collect_sorted_rows(landed.quarantine.read()) == [
        (7, "requests_2024_01_offset_0.csv", malformed_record)
    ]
    accepted_df = read_landing(
        LandingZone(spark, str(folder)), f"{tmp_path}/records"
    ).accepted()
    assert collect_sorted_rows(accepted_df.select("unique_key")) == [("1",), ("3",)]


def test_repairs_reordered_renamed_dropped_and_added_columns(spark, tmp_path):
    drifted_csv = 'CREATED_DATE,unique_key,shut,unique_key\nd,1,"",twice\n"a,""b""",2\nd,3,c,,over\n'
    pages = [("drifted.csv", drifted_csv), ("fine.csv", f"{HEADER}\n9")]
    zone = repair_landing(
        create_local_dataframe(spark, pages, FILES_DDL), str(tmp_path)
    )

    columns = ("file_name", "unique_key", "created_date", "closed_date", "agency")
    assert collect_sorted_rows(zone.read().select(*columns)) == [
        ("drifted.csv", "1", "d", "", None),
        ("drifted.csv", "2", 'a,"b"', None, None),
    ]
    assert header_drift_audit(zone.files()).isEmpty()
    unmapped_table, quarantine_table = (
        Table(spark, f"{tmp_path}/{name}") for name in ("unplaced", "quarantine")
    )
    assert collect_sorted_rows(unmapped_table.read()) == [
        ("drifted.csv", 1, "unique_key", "twice")
    ]
    assert collect_sorted_rows(quarantine_table.read()) == [
        ("drifted.csv", "d,3,c,,over")
    ]
