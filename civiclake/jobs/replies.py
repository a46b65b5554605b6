"""Write the portal's recorded replies verbatim to landing folders as flat CSV pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, month, size, year

from civiclake.algorithms.frames import with_column_barrier
from civiclake.functions.csv_text import data_records, is_overlong
from civiclake.operators import paging
from civiclake.operators.pages import page_month, page_name
from civiclake.sources.folders import read_files, restore_files
from civiclake.sources.table import Table


class LandedReplies:
    """One landing folder per run under `path`, directly readable with a `*.csv` glob."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._pages = f"{path}/pages"
        self._windows = Table(spark, f"{path}/windows")
        self.quarantine = Table(spark, f"{path}/quarantine")

    def folder(self, run_id: int) -> str:
        """Return the path of a run's landing folder."""
        return f"{self._pages}/run_id={run_id}"

    def land(self, windows: DataFrame, replies: DataFrame) -> "LandedReplies":
        """Write the non-empty pages of each planned window's reply chain, even if it is incomplete.

        Each page is durable as soon as it is written, and a rerun adds only the missing ones.
        Overlong records stay in their pages and are also listed in `quarantine`.
        """
        planned = paging.with_load_month(windows)
        chains = paging.build_reply_chains(replies)
        non_empty_replies = chains.filter(col("outcome") == "stopped").join(
            planned, paging.WINDOW_KEYS
        )
        reply_months = non_empty_replies.select(
            "reply_id",
            year("window_start").alias("year"),
            month("window_start").alias("month"),
        )
        pages = replies.join(reply_months, "reply_id").select(
            "run_id", page_name().alias("file_name"), col("body").alias("content")
        )
        restore_files(pages, self._pages, by="run_id")

        overlong = explode("overlong").alias("rejected_record")
        rejected = self._records().select("run_id", "file_name", overlong)
        self.quarantine.replace(rejected.hint("rebalance"))
        outcomes = planned.join(
            paging.window_outcomes(chains), paging.WINDOW_KEYS, "left"
        )
        self._windows.replace(outcomes.fillna({"outcome": "not_started", "pages": 0}))
        return self

    def pending(self) -> DataFrame:
        """Return the incomplete planned windows with their outcomes and page counts."""
        return self._windows.read().filter(col("outcome") != "complete")

    def pages(self) -> DataFrame:
        """Return each stored page's content, record counts and window completion flag."""
        page_stats = self._records().select(
            "run_id",
            "file_name",
            "content",
            (size("records") - size("overlong")).cast("bigint").alias("records"),
            size("overlong").cast("bigint").alias("rejected"),
        )
        return (
            page_stats.withColumn("load_month", page_month())
            .join(self._windows.read(), paging.WINDOW_KEYS, "left")
            .withColumn("window_complete", col("outcome").eqNullSafe("complete"))
            .select(*page_stats.columns, "window_complete")
        )

    def _records(self) -> DataFrame:
        files = read_files(self.spark, self._pages, by="run_id")
        with_records = with_column_barrier(
            files, "records", data_records(col("content"))
        )
        return with_records.withColumn("overlong", F.filter("records", is_overlong))
