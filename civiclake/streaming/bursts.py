"""Detect bursts of complaints per tax lot."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, timestamp_micros, unix_micros

from civiclake.algorithms.frames import select_with_barrier
from civiclake.functions.times import HOUR, elapsed_micros, time_bucket
from civiclake.operators.layers import raw_table
from civiclake.sources.table import partition_by_month
from civiclake.storage import materialize
from civiclake.streaming.job import StreamJob, is_applied


class LotBursts(StreamJob):
    """Sessionizes each lot's requests into runs and reports those with at least `min_requests`.

    Consecutive requests in a run are at most `hours` apart. Shorter runs are also stored, because
    a late-arriving request may extend one or merge two. Runs are partitioned by end month, so a
    batch reads only as far back as its oldest request requires.
    """

    def __init__(
        self, spark: SparkSession, path: str, hours: int = 12, min_requests: int = 3
    ):
        super().__init__(spark, path)
        self.runs = self.table("runs", partition_by_month("last_created"))
        self._gap = hours * HOUR
        self._min_requests = min_requests

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_with_barrier(raw_table(stream), "bbl", "data_criacao").dropna()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if is_applied(self.runs, batch_id):
            return
        # Requests in the same gap-sized time bucket always belong to the same run. Pre-aggregating
        # them limits even the busiest lot to one row per bucket.
        intervals = (
            batch.groupBy("bbl", time_bucket("data_criacao", self._gap).alias("slot"))
            .agg(
                F.min("data_criacao").alias("first_created"),
                F.max("data_criacao").alias("last_created"),
                count("*").alias("requests"),
            )
            .drop("slot")
        )
        if not self.runs.exists:
            self.runs.upsert(self._joined(intervals), "bbl", batch_id=batch_id)
            return
        intervals = materialize(intervals)
        affected_runs = materialize(self._runs_in_reach(intervals))
        merged_runs = materialize(self._joined(intervals.union(affected_runs)))
        self.runs.upsert(merged_runs, "bbl", outdated=affected_runs, batch_id=batch_id)

    def read(self) -> DataFrame:
        return self.runs.read().filter(col("requests") >= self._min_requests)

    def _runs_in_reach(self, intervals: DataFrame) -> DataFrame:
        """Read stored runs for the intervals' lots, from the earliest month they could affect."""
        lookback_start = timestamp_micros(
            unix_micros(F.min("first_created")) - self._gap
        )
        first_month = intervals.select(partition_by_month(lookback_start).name).first()[
            0
        ]
        recent_runs = self.runs.read(
            [month for month in self.runs.partitions if month >= first_month]
        )
        return recent_runs.join(intervals.select("bbl").distinct(), "bbl", "left_semi")

    def _joined(self, intervals: DataFrame) -> DataFrame:
        """Merge each lot's intervals that overlap or are within the session gap of each other."""
        lot_window = Window.partitionBy("bbl").orderBy("first_created")
        max_prior_end = F.max("last_created").over(
            lot_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "starts_run", elapsed_micros(max_prior_end, "first_created") > self._gap
            )
            .withColumn("run", count_if("starts_run").over(lot_window))
            .groupBy("bbl", "run")
            .agg(
                F.min("first_created").alias("first_created"),
                F.max("last_created").alias("last_created"),
                F.sum("requests").alias("requests"),
            )
            .drop("run")
        )
