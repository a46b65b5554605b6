"""Edge-case query tests using small synthetic datasets and hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest
from pyarrow import parquet

from civiclake.algorithms.frames import create_local_dataframe
from civiclake.plans.catalog import QUERIES
from civiclake.schema import LANDING_COLUMNS
from tests.support import (
    FILES_DDL,
    HEADER,
    REPLIES_DDL,
    RUNS_DDL,
    make_updates_df,
    landing,
    collect_sorted_rows,
)

JAN, FEB, MAR, APR = (datetime(2024, month, 1) for month in range(1, 5))
COLUMN_ALIASES = {
    "key": "unique_key",
    "created": "created_date",
    "closed": "closed_date",
    "due": "due_date",
    "type": "complaint_type",
    "channel": "open_data_channel_type",
    "x": "x_coordinate_state_plane",
    "y": "y_coordinate_state_plane",
}


def request(created="2024-01-01", days=None, **values):
    """Build a request record (default agency A, borough B), closed after `days` days if given."""
    if days is not None:
        values["closed"] = datetime.fromisoformat(created) + timedelta(days)
    values = {
        "created": created,
        "agency": "A",
        "borough": "B",
        "type": "Noise",
    } | values
    return {COLUMN_ALIASES.get(name, name): value for name, value in values.items()}


def add_row_ids(rows):
    return [(row_id, *row) for row_id, row in enumerate(rows)]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, requests=(), updates=(), files=(), runs=(), replies=()):
        def write_input_table(table_name, df):
            parquet.write_table(df.toArrow(), tmp_path / f"{table_name}.parquet")

        if requests:
            write_input_table("service_requests", landing(spark, *requests))
        if updates:
            write_input_table(
                "request_updates", make_updates_df(spark, *add_row_ids(updates))
            )
        if files:
            write_input_table(
                "landing_files", create_local_dataframe(spark, files, FILES_DDL)
            )
        if runs:
            write_input_table(
                "backfill_runs", create_local_dataframe(spark, runs, RUNS_DDL)
            )
        if replies:
            write_input_table(
                "page_replies",
                create_local_dataframe(spark, add_row_ids(replies), REPLIES_DDL),
            )
        return collect_sorted_rows(QUERIES[query_name](spark, str(tmp_path)))

    return run_query


def test_pending_work(run):
    suffixes = [
        "01_offset_0",
        "01_offset_25",
        "02_offset_0",
        "02_offset_50",
        "03_offset_00",
    ]
    files = [(f"requests_2024_{suffix}.csv", "") for suffix in suffixes]
    assert run("pending_work", files=files, runs=[(1, "15/1/2024", "1/4/2024")]) == [
        (1, FEB, MAR, "broken", 2, 25),
        (1, MAR, APR, "absent", 0, 0),
    ]


def test_paging_outcomes(run):
    responses = [
        (1, "2024-01", 0, 2, 500, "error"),
        (1, "2024-01", 0, 2, 200, 'header\n1\n"2\n2"'),
        (1, "2024-01", 2, 2, 200, "header\n"),
        (2, "2024-01", 0, 2, 200, "header\n1"),
        (2, "2024-01", 4, 2, 200, "header"),
        (3, "2024-01", 0, 2, None, None),
        (4, "2024-01", 0, 2, 503, "header"),
        (5, "2024-01", 2, 2, 200, "header"),
        (5, "2024-02", 0, 2, 200, "header"),
    ]
    runs = [(run_id, "1/1/2024", "1/2/2024") for run_id in range(1, 6)]
    assert run("paging_outcomes", runs=runs, replies=responses) == [
        (1, JAN, "complete", 1, 2, 3),
        (2, JAN, "stopped", 1, 1, 2),
        (3, JAN, "timed_out", 0, 0, 1),
        (4, JAN, "failed", 0, 0, 1),
        (5, JAN, "not_started", 0, 0, 1),
    ]


def test_coverage_gaps(run):
    runs = [(1, "1/1/2024", "2/2/2024"), (2, "10/1/2024", "31/1/2024")]
    responses = [(1, "2024-01", 0, 2, 500, None), (2, "2024-01", 0, 2, 200, "header")]
    assert run("coverage_gaps", runs=runs, replies=responses) == [
        (date(2024, 1, 1), date(2024, 1, 10)),
        (date(2024, 1, 31), date(2024, 2, 1)),
        (date(2024, 2, 1), date(2024, 2, 2)),
    ]


def test_window_volumes(run):
    timestamps = [
        "2024-01-01",
        "2024-01-01",
        "2024-01-31T23:00:00-01:00",
        "2024-04-01",
        "soon",
    ]
    runs = [(1, "1/1/2024", "1/4/2024"), (2, "1/2/2024", "1/3/2024")]
    assert run("window_volumes", [request(ts) for ts in timestamps], runs=runs) == [
        (1, JAN, FEB, 2, 1),
        (1, FEB, MAR, 1, 1),
        (1, MAR, APR, 0, 0),
        (2, FEB, MAR, 1, 1),
    ]


def test_header_drift_audit(run):
    files = [
        ("a.csv", ",".join(["created_date", "Created_Date", *LANDING_COLUMNS[2:40]])),
        ("b.csv", f"\r\n{HEADER},\n1"),
        ("c.csv", HEADER.replace("bbl", '"bbl"')),
        ("d.csv", ""),
        ("e.CSV", "other"),
    ]
    assert run("header_drift_audit", files=files) == [
        ("a.csv", 1, "unique_key", "created_date", "moved"),
        ("a.csv", 2, "created_date", "Created_Date", "renamed"),
        ("a.csv", 41, "location", None, "missing"),
        ("b.csv", 42, None, "", "extra"),
    ]


def test_source_landing_reconciliation(run):
    source_records = [
        {"unique_key": key, "created_date": "2024-01-05"} for key in (1, 2, 4, 5, 6, 6)
    ]
    source_records.append({"unique_key": 7, "created_date": "2024-02-01"})
    lines = [
        "header",
        *(f"{key},2024-01-05" for key in (1, 3, 5, 5, 6)),
        '4,2024-01-05,""',
    ]
    files = [("requests_2024_01_offset_0.csv", "\n".join(lines))]
    assert run("source_landing_reconciliation", source_records, files=files) == [
        (2, "missing", 1, 0),
        (3, "withdrawn", 0, 1),
        (4, "different", 1, 1),
        (5, "repeated", 1, 2),
    ]


def test_volume_over_time(run):
    timestamps = [
        "2023-12-31T23:59:59",
        "2023-12-31T23:30:00-01:00",
        "2024-03-01",
        None,
    ]
    assert run("volume_over_time", [request(ts) for ts in timestamps]) == [
        ("month", None, 1),
        ("month", date(2023, 12, 1), 1),
        ("month", date(2024, 1, 1), 1),
        ("month", date(2024, 3, 1), 1),
        ("year", None, 1),
        ("year", date(2023, 1, 1), 1),
        ("year", date(2024, 1, 1), 2),
    ]


def test_resolution_summary(run):
    requests = [request(days=days) for days in (3.9, 9, -1, None)]
    requests += [
        request(None, closed="2024-01-05"),
        request(None, closed="2024-01-05", type="a/b"),
    ]
    assert run("resolution_summary", requests) == [
        (None, 1, None, 0, None),
        ("Noise", 5, 3, 2, 6),
    ]


def test_dashboard_cube(run):
    requests = [
        request(days=31, key=1, status="Closed", channel="PHONE"),
        request(None, key=2, agency="C"),
    ]
    cube = run("dashboard_cube", requests)
    assert len(cube) == 30
    assert [row for row in cube if row[0] in (0, 7, 11, 15)] == [
        (0, None, "B", "C", None, 1, 0, 0, 0),
        (0, 2024, "B", "A", "Phone", 1, 1, 1, 31),
        (7, None, None, None, None, 1, 0, 0, 0),
        (7, 2024, None, None, None, 1, 1, 1, 31),
        (11, None, "B", None, None, 2, 1, 1, 15.5),
        (15, None, None, None, None, 2, 1, 1, 15.5),
    ]


def test_agency_scorecard(run):
    requests = [request(days=30, status="Closed"), request(days=32), request(None)]
    requests += [
        request(days=days, agency=agency)
        for agency, days in (("C", 31), ("D", None), ("E", 40))
    ]
    assert run("agency_scorecard", requests) == [
        (2024, "A", 2, 0.5, 2, 31, 0.5, 1, 1),
        (2024, "C", 1, 0, 1, 31, 1, 2, 1),
        (2024, "D", 1, 0, 0, None, None, 2, None),
        (2024, "E", 1, 0, 1, 40, 1, 2, 3),
    ]


def test_borough_adjusted_speed(run):
    requests = [
        request(days=0.25),
        request(days=0.75, borough="C"),
        request(days=9, type=None),
    ]
    requests += [request(days=0, borough="D", type="Gas"), request(days=-1)]
    assert run("borough_adjusted_speed", requests) == [
        ("A", "B", 1, 6, 12, 0.5),
        ("A", "C", 1, 18, 12, 1.5),
        ("A", "D", 1, 0, 0, None),
    ]


def test_closure_survival_curve(run):
    requests = [
        request(days=1),
        request(days=5),
        request("2024-12-31"),
        request("2024-12-27"),
    ]
    requests += [
        request(status="Cancelled"),
        request("2025-01-02"),
        request("2024-12-31T00:00:01"),
    ]
    assert run("closure_survival_curve", requests) == [
        ("A", 1, 4, 1, 0.75),
        ("A", 5, 2, 1, 0.375),
    ]


def test_due_date_compliance(run):
    requests = [request(days=days, due="2024-01-03") for days in (2, 2.5, None, -1)]
    requests += [
        request(due="2024-01-01", status="Cancelled"),
        request(days=0, due="2023-12-31"),
    ]
    requests += [request("2023-01-01", due="2025-01-01")]
    assert run("due_date_compliance", requests) == [
        ("A", 2023, 1, 0, 0, 0, None),
        ("A", 2024, 5, 1, 1, 2, 0.25),
    ]


def test_repeat_after_closure(run):
    requests = [request(days=1, bbl=bbl) for bbl in (1, 2, 3, 4, None)]
    requests += [request("2024-02-01", bbl=1, agency="C")] * 2
    requests += [request("2024-02-01T00:00:01", bbl=2), request("2024-01-02", bbl=3)]
    requests += [request("2024-01-03", bbl=4, type="Gas")]
    assert run("repeat_after_closure", requests) == [("A", "Noise", 4, 1, 0.25)]


def test_daily_volume_spikes(run):
    # Two requests every other day give a baseline with mean 1 and standard deviation 1.
    baseline_dates = [f"2024-01-{day:02}" for day in range(1, 29, 2)] * 2
    requests = [
        request(day, agency=agency)
        for day in baseline_dates + ["2024-01-29"] * 4
        for agency in "AC"
    ]
    requests += [request("2024-01-29")] + [request("2024-01-28", agency="D")] * 9
    requests += [request("2024-01-29", agency=agency) for agency in "EEFFF"]
    assert run("daily_volume_spikes", requests) == [
        ("A", date(2024, 1, 29), 5, 1, 1),
        ("F", date(2024, 1, 29), 3, 0, 0),
    ]


def test_monthly_type_trend(run):
    timestamps = ["2023-01-31"] * 2 + ["2023-12-01", "2024-01-01", "2024-03-01", None]
    assert run(
        "monthly_type_trend", [*map(request, timestamps), request(type=None)]
    ) == [
        ("Noise", date(2023, 1, 1), 2, 0, 0, 2, None),
        ("Noise", date(2023, 12, 1), 1, 0, 0, 3, None),
        ("Noise", date(2024, 1, 1), 1, 1, 2, 1, 0.5),
        ("Noise", date(2024, 3, 1), 1, 0, 0, 2, None),
    ]


def test_backlog_aging(run):
    timestamps = [
        "2024-12-24T00:00:01",
        "2024-12-24",
        "2024-12-02",
        "2024-12-01",
        "2024-01-02",
    ]
    requests = [*map(request, [*timestamps, "2025-01-01", "2025-01-02", None])]
    requests += [request(days=1), request(status="Closed")]
    assert [row[2:] for row in run("backlog_aging", requests)] == [
        ("0-7", 2, datetime(2024, 12, 24, 0, 0, 1)),
        ("31-365", 2, datetime(2024, 1, 2)),
        ("8-30", 2, datetime(2024, 12, 2)),
        ("over 365", 1, JAN),
        ("unknown", 2, datetime(2025, 1, 2)),
    ]


def test_month_end_snapshots(run):
    updates = [
        ("2024-10-31T23:59:59", request(key=1)),
        ("2024-12-01", request(key=1, status="Cancelled")),
        ("2024-12-01", request(key=1, status="Closed", agency="C")),
        ("2025-01-01", request(key=2)),
        ("2024-01-01", request()),
    ]
    assert run("month_end_snapshots", updates=updates) == [
        (date(2024, 10, 1), "A", "Em andamento", 1),
        (date(2024, 11, 1), "A", "Em andamento", 1),
        (date(2024, 12, 1), "C", "Resolvido", 1),
    ]


def test_late_arrival_profile(run):
    fetch_timestamps = {
        1: "2024-01-01T01:59:59",
        2: "2024-01-02",
        3: "2024-02-01",
        4: "2024-01-01",
    }
    updates = [(ts, request(key=key)) for key, ts in fetch_timestamps.items()]
    updates += [("2024-06-01", request(key=key)) for key in (1, 7)]
    updates += [("2023-12-31", request(key=8))]
    assert run("late_arrival_profile", [request(key="007")], updates) == [
        ("A", 4, 1, 1, 744, 744)
    ]


def test_map_grid_density(run):
    requests = [request(x=499, y=1), request(x=500, y=1, type="Gas", status="Closed")]
    requests += [request(x=2000, y=1, type=None), request(x=0, y=1)]
    assert run("map_grid_density", requests) == [
        (500, 0, 0, 1, 1, "Noise"),
        (500, 1, 0, 1, 0, "Gas"),
        (500, 4, 0, 1, 1, None),
        (2000, 0, 0, 2, 1, "Gas"),
        (2000, 1, 0, 1, 1, None),
        (8000, 0, 0, 3, 2, "Gas"),
    ]


def test_hotspot_regions(run):
    cells = [(9, 1), (10, 0), (12, 0)] * 2 + [(10, 0), (11, 0), (20, 0), (30, 0)]
    requests = [request(x=2000 * x + 1, y=2000 * y + 1) for x, y in cells]
    assert run("hotspot_regions", requests) == [
        (9, 1, 2, 9, 1, 2, 5),
        (10, 0, 3, 9, 1, 2, 5),
        (12, 0, 2, 12, 0, 1, 2),
    ]


def test_closure_audit(run):
    closed_dates = [None, "1900-12-31T23:59:59", "2025-01-01T00:00:01", "1901-01-01"]
    closed_dates += ["2025-01-01"] * 5 + ["2024-01-01"] * 4
    requests = [request(closed=closed_date) for closed_date in closed_dates]
    requests += [request(None, closed="2024-01-01"), request(days=0, agency="C")]
    assert run("closure_audit", requests) == [
        ("A", 1, 1, 1, 1, 1, 9, 5),
        ("C", 0, 0, 0, 0, 0, 1, 0),
    ]


def test_column_profile(run):
    cities = [None, "", "N/A", "n/a", "b", "b", "🚧🚧🚧🚧", "🚧🚧🚧🚧"]
    requests = [{"city": city} for city in cities]
    profile = {row[0]: row[1:] for row in run("column_profile", requests)}
    assert profile.pop("city") == (1, 1, 1, 5, 4, "b", 2)
    assert list(profile.values()) == [(8, 0, 0, 0, None, None, 0)] * 40


def test_duplicate_key_audit(run):
    requests = [request(key=7)] * 2 + [request(key="007", agency="a", channel="PHONE")]
    requests += [request(key=7, status="Closed", channel="phone")]
    requests += [request(key=8), request(), request()]
    assert run("duplicate_key_audit", requests) == [(7, 4, 3, 2, 1, 1)]


def test_reopen_rates(run):
    next_statuses = {1: "Open", 2: "CLOSED", 3: None, 4: "Cancelled"}
    updates = [
        ("2024-01-02", request(key=key, status="Closed")) for key in next_statuses
    ]
    updates += [
        ("2024-01-03", request(key=key, status=status))
        for key, status in next_statuses.items()
    ]
    assert run("reopen_rates", updates=updates) == [("A", 4, 1, 0.25)]


def test_agency_handoffs(run):
    agencies = ["A", "A ", "N/A", None, " unknown", "a", "C", "", "C"]
    updates = [
        (f"2024-01-0{day}", request(key=1, agency=agency))
        for day, agency in enumerate(agencies, start=1)
    ]
    assert run("agency_handoffs", updates=updates) == [("A", "C", 1, 1, 144)]
