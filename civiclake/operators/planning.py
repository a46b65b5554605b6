"""Backfill planning: monthly windows, their volumes, and pages missing from the landing folder."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    aggregate,
    broadcast,
    col,
    collect_list,
    collect_set,
    date_sub,
    day,
    explode,
    expr,
    greatest,
    least,
    lit,
    make_date,
    sequence,
    struct,
    to_date,
    when,
)

from civiclake.algorithms.chains import find_first_gap
from civiclake.algorithms.frames import select_with_barrier
from civiclake.functions.casts import day_month_year, to_timestamp
from civiclake.functions.numbers import div
from civiclake.functions.times import timestamp_literal, truncate_to_month
from civiclake.operators.pages import PAGE_SIZE, filter_page_files


def month_windows(runs: DataFrame) -> DataFrame:
    """Split each run's period into half-open calendar-month windows, clipped at both ends.

    Runs with an invalid date (see `find_invalid_runs`) or an empty period produce no windows.
    """
    periods = _parse_run_periods(runs).filter(col("start") < col("end"))
    months = sequence(
        truncate_to_month("start"), date_sub("end", 1), expr("INTERVAL 1 MONTH")
    )
    return periods.withColumn("month", explode(months)).select(
        "run_id",
        greatest("month", "start").cast("timestamp").alias("window_start"),
        least(add_months("month", 1), "end").cast("timestamp").alias("window_end"),
    )


def requested_days(runs: DataFrame) -> DataFrame:
    """Return, for each `month`, the distinct `days` of the month requested by any run."""
    days = sequence(day("window_start"), day(date_sub("window_end", 1)))
    return (
        month_windows(runs)
        .select(
            truncate_to_month("window_start").alias("month"), explode(days).alias("day")
        )
        .groupBy("month")
        .agg(collect_set("day").alias("days"))
    )


def find_invalid_runs(runs: DataFrame) -> DataFrame:
    """Return the runs whose start or end is not a valid day/month/year date."""
    is_invalid = col("start").isNull() | col("end").isNull()
    return (
        _parse_run_periods(runs)
        .filter(is_invalid)
        .select("run_id", "start_text", "end_text")
    )


def window_filter(
    df: DataFrame, time_col: Column, start: date | datetime, end: date | datetime
) -> DataFrame:
    """Keep rows with `start <= time_col < end`. On a stored time column this prunes the scan."""
    return df.filter(
        (time_col >= timestamp_literal(start)) & (time_col < timestamp_literal(end))
    )


def filter_created_between(landing: DataFrame, start: date, end: date) -> DataFrame:
    """Return the landing records created from `start` (inclusive) to `end` (exclusive).

    A parseable timestamp starts with its date or with padding, and a UTC offset shifts it by less
    than a day. A string range filter is therefore applied first for Parquet predicate pushdown.
    """
    created_text = col("created_date")
    lower_bound = date.fromordinal(max(start.toordinal() - 1, 1))
    prefilter = (
        (created_text >= str(lower_bound)) & (created_text < f"{end}~")
    ) | created_text.startswith(" ")
    return window_filter(
        landing.filter(prefilter), to_timestamp(created_text), start, end
    )


def window_volumes(
    windows: DataFrame, raw: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Count the requests created in each month window and the pages needed to hold them.

    Windows begin and end at midnight, so requests are pre-aggregated by day once and each window
    sums the daily counts in its range, however many runs overlap.
    """
    daily_counts = raw.groupBy(to_date("data_criacao").alias("day")).count()
    months = (
        select_with_barrier(daily_counts, "day", "count")
        .groupBy(truncate_to_month("day").alias("month"))
        .agg(collect_list(struct("day", "count")).alias("days"))
    )

    def add_if_in_window(acc: Column, entry: Column) -> Column:
        in_window = (entry["day"] >= col("window_start")) & (
            entry["day"] < col("window_end")
        )
        return acc + when(in_window, entry["count"]).otherwise(0)

    zero = lit(0).cast("bigint")
    return (
        _join_months(windows, months)
        .select(
            *windows.columns, aggregate("days", zero, add_if_in_window).alias("records")
        )
        .fillna(0, "records")
        .withColumn("pages", div(col("records") + (page_size - 1), page_size))
    )


def summarize_stored_months(files: DataFrame, page_size: int) -> DataFrame:
    """Summarize each `month` that has stored pages, based on the file names.

    `resume_offset` is the first multiple of `page_size` without a page. A month is `finished` if
    its `stored_pages` are exactly those before that offset.
    """
    pages = filter_page_files(files.select("file_name"))
    return find_first_gap(
        pages, ["year", "month"], "page_offset", lit(page_size)
    ).select(
        make_date("year", "month", lit(1)).alias("month"),
        col("count").alias("stored_pages"),
        col("gap").alias("resume_offset"),
        (col("gap") == col("count") * page_size).alias("finished"),
    )


def pending_work(
    windows: DataFrame, files: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the planned windows whose month is `absent` or `broken`, with their resume offsets."""
    return (
        _join_months(windows, summarize_stored_months(files, page_size))
        .filter(~col("finished").eqNullSafe(True))
        .withColumn(
            "state", when(col("finished").isNull(), "absent").otherwise("broken")
        )
        .select(*windows.columns, "state", "stored_pages", "resume_offset")
        .fillna(0, ["stored_pages", "resume_offset"])
    )


def _parse_run_periods(runs: DataFrame) -> DataFrame:
    start = day_month_year(col("start_text"))
    end = day_month_year(col("end_text"))
    return select_with_barrier(
        runs, "run_id", "start_text", "end_text", start.alias("start"), end.alias("end")
    )


def _join_months(windows: DataFrame, months: DataFrame) -> DataFrame:
    # Safe to broadcast: four-digit years limit `months` to 120,000 rows.
    windows_with_month = windows.withColumn("month", truncate_to_month("window_start"))
    return windows_with_month.join(broadcast(months), "month", "left")
