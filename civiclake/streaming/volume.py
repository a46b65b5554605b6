"""Streaming request counts per borough over a sliding window of days."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    sequence,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from civiclake import labels
from civiclake.algorithms.frames import select_with_barrier
from civiclake.operators.layers import landing_to_staging
from civiclake.streaming.job import StreamJob

_STATE_PARTITIONS = 4


class RollingVolume(StreamJob):
    """Counts requests per borough in sliding windows of `days` days, one starting each midnight.

    The state store holds one row per borough and day. It grows only with the date range, so it
    needs no watermark. Only these daily counts are exploded into the overlapping windows.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, path: str, days: int = 7):
        super().__init__(spark, path)
        self.windows = self.table("windows")
        self._days = days

    def start(self, stream: DataFrame, **trigger_options: Any) -> StreamingQuery:
        # A query's state partition count is fixed at first start, and each partition adds overhead
        # to every batch. This state needs only a few, whatever the session uses for large shuffles.
        conf = stream.sparkSession.conf
        conf_key = "spark.sql.shuffle.partitions"
        original_partitions = conf.get(conf_key)
        conf.set(conf_key, _STATE_PARTITIONS)
        try:
            return super().start(stream, **trigger_options)
        finally:
            conf.set(conf_key, original_partitions)

    def prepare(self, stream: DataFrame) -> DataFrame:
        day = to_date("data_criacao").alias("day")
        return (
            select_with_barrier(
                landing_to_staging(stream), day, "bairro", "status_analise"
            )
            .dropna(subset="day")
            .groupBy("day", "bairro")
            .agg(
                count("*").alias("requests"),
                count_if(col("status_analise") == labels.IN_PROGRESS).alias(
                    "in_progress"
                ),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        window_starts = sequence(date_sub("day", self._days - 1), "day")
        window_counts = (
            batch.withColumn("start", explode(window_starts))
            .groupBy(
                col("start").cast("timestamp").alias("window_start"),
                date_add("start", self._days).cast("timestamp").alias("window_end"),
                "bairro",
            )
            .agg(
                F.sum("requests").alias("requests"),
                F.sum("in_progress").alias("in_progress"),
            )
        )
        self.windows.replace(window_counts)

    def read(self) -> DataFrame:
        return self.windows.read()
