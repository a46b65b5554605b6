"""Backfill a landing zone month by month, in runs that can be repeated, resumed or extended."""

import logging
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    spark_partition_id,
    to_date,
)

from civiclake.algorithms.frames import create_local_dataframe, with_column_barrier
from civiclake.functions.casts import DAY_MONTH_YEAR_PATTERN, to_timestamp
from civiclake.functions.numbers import div
from civiclake.operators.pages import PAGE_SIZE, accepted, rejected
from civiclake.operators.planning import (
    filter_created_between,
    requested_days,
    summarize_stored_months,
)
from civiclake.schema import LANDING_COLUMNS, require_columns
from civiclake.session import iter_parallel_results, tuned
from civiclake.sources.landing import LandedMonth, LandingZone
from civiclake.sources.portal import Portal, read_portal
from civiclake.storage import (
    make_folder,
    materialize,
    materialize_with_count,
    unique_name,
)

log = logging.getLogger(__name__)

MONTHS_PER_COMMIT = 12
# Concurrency limit for table sources. Portal sources are loaded one step at a time.
_MAX_CONCURRENT_STEPS = 4

_PLAN_SCHEMA = "window_start date, window_end date, action string, pages_before bigint, records_before bigint"


class IncompleteLoadError(RuntimeError):
    """Raised when the record counts of the written pages do not match the source."""


@dataclass(frozen=True)
class _MonthPlan:
    period: LandedMonth
    action: str
    pages_before: int
    records_before: int | None


def parse_day(text: str) -> date:
    """Parse a day/month/year date, raising `ValueError` for any other input."""
    match = re.fullmatch(DAY_MONTH_YEAR_PATTERN, text)
    if match is None:
        raise ValueError(f"expected a date as day/month/year, got {text!r}")
    day, month, year = map(int, match.groups())
    return date(year, month, day)


def ingest_range(
    source: DataFrame | Portal, zone: LandingZone, start: str, end: str, **options
) -> DataFrame:
    """Ingest requests created from `start` (inclusive) to `end` (exclusive), both day/month/year.

    See `ingest_runs` for the options and the return value.
    """
    if parse_day(end) < parse_day(start):
        raise ValueError(f"the period ends on {end}, before its start on {start}")
    schema = "run_id bigint, start_text string, end_text string"
    return ingest_runs(
        source,
        zone,
        create_local_dataframe(zone.spark, [(1, start, end)], schema),
        **options,
    )


def ingest_runs(
    source: DataFrame | Portal,
    zone: LandingZone,
    runs: DataFrame,
    *,
    force: Collection[date] = (),
    page_size: int = PAGE_SIZE,
    loose_page_size: int = PAGE_SIZE,
    months_per_commit: int = MONTHS_PER_COMMIT,
) -> DataFrame:
    """Ingest every day requested by `runs`, fetching overlaps once, and return a summary.

    A month is `kept` if the ledger already covers its window, or if its loose pages are contiguous
    from offset 0 in steps of `loose_page_size`. If it is partially stored, or any of its days is in
    `force`, it is `replaced` over the union of its old and new date ranges. Otherwise it is
    `loaded`. Requests without a parseable creation time are skipped.

    Months are committed to the ledger after their pages are read back and verified, in order and
    `months_per_commit` at a time, so a failure leaves only the later ones pending. Overlong records
    from a portal go to the zone's quarantine. The summary has one row per month now in the ledger:
    its bounds, its `action`, and its previous loose page count (`pages_before`) and ledger record
    count (`records_before`).
    """
    make_folder(zone.spark, zone.path)
    plans = _plan_months(
        zone, runs, {day.replace(day=1) for day in force}, loose_page_size
    )
    zone.record(plan.period for plan in plans if plan.action == "kept")
    pending = [plan.period for plan in plans if plan.action != "kept"]
    log.info("%d of %d months are pending", len(pending), len(plans))
    steps = [
        partial(
            _load_periods,
            source,
            zone,
            pending[offset : offset + months_per_commit],
            page_size,
        )
        for offset in range(0, len(pending), months_per_commit)
    ]
    concurrency = 1 if isinstance(source, Portal) else _MAX_CONCURRENT_STEPS
    with tuned(zone.spark):
        for entries in iter_parallel_results(zone.spark, steps, concurrency):
            zone.record(entries)
            record_count = sum(entry.records for entry in entries)
            log.info(
                "landed %d records from %s to %s",
                record_count,
                entries[0].start,
                entries[-1].end,
            )
    summary_rows = [
        (
            plan.period.start,
            plan.period.end,
            plan.action,
            plan.pages_before,
            plan.records_before,
        )
        for plan in plans
    ]
    return create_local_dataframe(zone.spark, summary_rows, _PLAN_SCHEMA)


def write_landing(
    requests: DataFrame, zone: LandingZone, page_size: int = PAGE_SIZE
) -> None:
    """Write requests as pages partitioned by creation month, replacing only those months."""
    make_folder(zone.spark, zone.path)
    load_id, counts = _write_and_verify(
        _add_date_columns(requests).filter(col("day").isNotNull()), zone, page_size
    )
    zone.record(
        LandedMonth(month, _next_month(month), load_id, count)
        for month, count in counts.items()
    )


def _plan_months(
    zone: LandingZone, runs: DataFrame, forced_months: set[date], loose_page_size: int
) -> list[_MonthPlan]:
    """Build one plan per calendar month, collecting only month-level rows to the driver."""
    ledger = zone.months
    days_by_month = requested_days(runs).collect()
    periods = ledger | {
        month: _build_period(month, days) for month, days in days_by_month
    }
    loose_files, loose_stats = zone.loose_files(), {}
    if not loose_files.isEmpty():
        loose_stats = {
            row.month: row
            for row in summarize_stored_months(loose_files, loose_page_size).collect()
        }
    return [
        _plan_month(
            periods[month],
            ledger.get(month),
            loose_stats.get(month),
            month in forced_months,
        )
        for month in sorted(periods)
    ]


def _build_period(month: date, days: list[int]) -> LandedMonth:
    skipped = tuple(day for day in range(min(days), max(days)) if day not in days)
    return LandedMonth(
        month.replace(day=min(days)), month + timedelta(max(days)), skipped=skipped
    )


def _plan_month(
    requested: LandedMonth,
    entry: LandedMonth | None,
    loose_stats: Row | None,
    is_forced: bool,
) -> _MonthPlan:
    page_count = loose_stats.stored_pages if loose_stats else 0
    if entry and requested.days <= entry.days and not is_forced:
        return _MonthPlan(entry, "kept", page_count, entry.records)
    if entry:
        bounds = min(requested.start, entry.start), max(requested.end, entry.end)
        skipped = {*requested.skipped, *entry.skipped} - {
            day.day for day in requested.days | entry.days
        }
        merged_period = LandedMonth(*bounds, skipped=tuple(sorted(skipped)))
        return _MonthPlan(merged_period, "replaced", page_count, entry.records)
    if loose_stats:
        # Loose page file names do not encode a date range, so assume they cover the whole month.
        action = "kept" if loose_stats.finished and not is_forced else "replaced"
        return _MonthPlan(
            LandedMonth(loose_stats.month, _next_month(loose_stats.month)),
            action,
            page_count,
            None,
        )
    return _MonthPlan(requested, "loaded", 0, 0)


def _load_periods(
    source: DataFrame | Portal,
    zone: LandingZone,
    periods: Sequence[LandedMonth],
    page_size: int,
) -> list[LandedMonth]:
    """Write the periods' pages as one load and return the ledger entries to commit."""
    day_rows = [(day,) for period in periods for day in period.days]
    days = create_local_dataframe(zone.spark, day_rows, "day date")
    if isinstance(source, Portal):
        parsed = read_portal(source, days)
        candidates = accepted(parsed)
    else:
        parsed = None
        candidates = filter_created_between(source, periods[0].start, periods[-1].end)
    records = _add_date_columns(candidates).join(broadcast(days), "day", "left_semi")
    load_id, counts = _write_and_verify(records, zone, page_size)
    if parsed is not None:
        zone.quarantine(load_id, rejected(parsed))
    return [
        replace(period, load=load_id, records=counts.get(period.month, 0))
        for period in periods
    ]


def _add_date_columns(requests: DataFrame) -> DataFrame:
    require_columns(requests, LANDING_COLUMNS)
    with_day = with_column_barrier(
        requests, "day", to_date(to_timestamp(col("created_date")))
    )
    return with_day.withColumns({"year": F.year("day"), "month": F.month("day")})


def _write_and_verify(
    records: DataFrame, zone: LandingZone, page_size: int
) -> tuple[str, dict[date, int]]:
    """Write a load, verify its counts against the source, and return its ID and monthly counts.

    Each month's pages are filled sequentially without shuffling the month into a single task. In
    one pass over the source, each partition numbers its own records, and a cumulative sum of the
    partition counts gives each partition's offset within the month. The numbering is materialized
    so that a retried task assigns the same records to the same pages.
    """
    numbered, record_count = materialize_with_count(
        records.selectExpr("year", "month", *LANDING_COLUMNS)
        .sortWithinPartitions("year", "month")
        .withColumns(
            {"split": spark_partition_id(), "row": monotonically_increasing_id()}
        )
    )
    if not record_count:
        return unique_name(), {}
    split_keys = ["year", "month", "split"]
    month_window = Window.partitionBy("year", "month")
    split_stats = materialize(
        numbered.groupBy(*split_keys)
        .agg(F.count("*").alias("size"), F.max("row").alias("last_row"))
        .withColumn("end", F.sum("size").over(month_window.orderBy("split")))
    )
    row_index = col("row") - col("last_row") + col("end") - 1
    page_offset = div(row_index, page_size) * page_size
    load_id = zone.write_load(
        numbered.join(split_stats, split_keys).withColumn("page_offset", page_offset)
    )

    actual_counts = (
        zone.load_index(load_id).groupBy("year", "month").sum("records").collect()
    )
    expected_counts = split_stats.groupBy("year", "month").sum("size").collect()
    if sorted(actual_counts) != sorted(expected_counts):
        raise IncompleteLoadError(f"load {load_id} does not hold the source's records")
    return load_id, {
        date(year, month, 1): count for year, month, count in expected_counts
    }


def _next_month(month: date) -> date:
    if month == date.max.replace(day=1):
        return date.max
    return date(month.year + month.month // 12, month.month % 12 + 1, 1)
