"""Pagination tracking per load window, based on the portal's response log.

A window is one run's load of one month. Its pages form a chain from offset 0, and it is complete
only if that chain ends in a successful, empty response. An error is never treated as end of data.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    date_add,
    date_format,
    datediff,
    day,
    explode,
    getbit,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    try_add,
    when,
)

from civiclake.algorithms.chains import filter_reachable_steps
from civiclake.functions.csv_text import has_data_records
from civiclake.functions.times import truncate_to_month
from civiclake.operators.pages import accepted, count_records, parse_pages
from civiclake.storage import materialize

WINDOW_KEYS = ["run_id", "load_month"]


def build_reply_chains(replies: DataFrame) -> DataFrame:
    """Return the latest response for each offset in a window's pagination chain.

    `outcome` is what the window's outcome would be if the chain ended at this response. Response
    bodies are dropped, so traversing the chains shuffles only a few values per page.
    """
    status = col("http_status")
    outcome = (
        when(status.isNull(), "timed_out")
        .when(status != 200, "failed")
        .when(has_data_records(col("body")), "stopped")
        .otherwise("complete")
    )
    latest = (
        replies.groupBy(*WINDOW_KEYS, col("page_offset").alias("position"))
        .agg(
            F.max(struct("reply_id", "page_limit", outcome.alias("outcome"))).alias(
                "reply"
            )
        )
        .select(*WINDOW_KEYS, "position", "reply.*")
    )
    has_next_page = (col("outcome") == "stopped") & (col("page_limit") >= 1)
    steps = latest.withColumn(
        "successor", when(has_next_page, try_add("position", "page_limit"))
    )
    chains = filter_reachable_steps(materialize(steps.drop("page_limit")), WINDOW_KEYS)
    return materialize(chains.drop("successor"))


def window_outcomes(chains: DataFrame) -> DataFrame:
    """Return the final outcome and the number of non-empty pages for each started window."""
    return chains.groupBy(*WINDOW_KEYS).agg(
        max_by("outcome", "position").alias("outcome"),
        count_if(col("outcome") == "stopped").alias("pages"),
    )


def parse_complete_windows(replies: DataFrame, chains: DataFrame) -> DataFrame:
    """Return the accepted records of every complete window, with their page offset."""
    complete = chains.filter(col("outcome") == "complete").select(*WINDOW_KEYS)
    pages = chains.filter(col("outcome") == "stopped").join(
        complete, WINDOW_KEYS, "left_semi"
    )
    bodies = replies.join(pages.select("reply_id"), "reply_id", "left_semi")
    return accepted(parse_pages(bodies, "body", [*WINDOW_KEYS, "page_offset"]))


def pending_windows(replies: DataFrame, chains: DataFrame) -> DataFrame:
    """Return the windows that have responses but are incomplete and must be retried."""
    windows = (
        replies.select(*WINDOW_KEYS)
        .distinct()
        .join(window_outcomes(chains), WINDOW_KEYS, "left")
    )
    outcomes = windows.fillna({"outcome": "not_started", "pages": 0})
    return outcomes.filter(col("outcome") != "complete")


def paging_outcomes(
    windows: DataFrame, replies: DataFrame, chains: DataFrame
) -> DataFrame:
    """Report each planned window's outcome, page and record counts, and total response count."""
    pages = chains.filter(col("outcome") == "stopped").select("reply_id")
    record_counts = count_records(
        replies.join(pages, "reply_id", "left_semi"), "body", WINDOW_KEYS
    )
    window_metrics = (
        replies.groupBy(*WINDOW_KEYS)
        .agg(count("*").alias("replies"))
        .join(window_outcomes(chains), WINDOW_KEYS, "left")
        .join(record_counts, WINDOW_KEYS, "left")
    )
    return (
        with_load_month(windows)
        .join(window_metrics, WINDOW_KEYS, "left")
        .select("run_id", "window_start", "outcome", "pages", "records", "replies")
        .fillna({"outcome": "not_started", "pages": 0, "records": 0, "replies": 0})
    )


def coverage_gaps(windows: DataFrame, chains: DataFrame) -> DataFrame:
    """Find the date ranges in each month that were requested but never fully fetched by any run.

    These are the ranges to backfill. A month's days are encoded as a bitmask, so any number of
    overlapping runs can be merged with a bitwise OR aggregation.
    """
    complete = chains.filter(col("outcome") == "complete").select(
        *WINDOW_KEYS, "outcome"
    )
    day_count = datediff("window_end", "window_start")
    start_offset = day("window_start") - 1
    requested_mask = ((F.pow(2, day_count) - 1) * F.pow(2, start_offset)).cast("bigint")
    fetched_mask = when(col("outcome").isNull(), 0).otherwise(requested_mask)
    months = (
        with_load_month(windows)
        .join(complete, WINDOW_KEYS, "left")
        .groupBy(truncate_to_month("window_start").alias("month"))
        .agg((bit_or(requested_mask) - bit_or(fetched_mask)).alias("lacking"))
    )
    # Gaps and islands: index minus rank is constant over consecutive days, so it identifies a range.
    rank = row_number().over(Window.partitionBy("month").orderBy("index"))
    return (
        months.withColumn("index", explode(sequence(lit(0), lit(30))))
        .filter(getbit("lacking", "index") == 1)
        .withColumns(
            {"day": date_add("month", "index"), "stretch": col("index") - rank}
        )
        .groupBy("month", "stretch")
        .agg(
            F.min("day").alias("gap_start"), date_add(F.max("day"), 1).alias("gap_end")
        )
        .select("gap_start", "gap_end")
    )


def with_load_month(windows: DataFrame) -> DataFrame:
    """Add the `load_month` join key used to match planned windows to responses."""
    return windows.withColumn("load_month", date_format("window_start", "yyyy-MM"))
