"""Streaming metrics for request status transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from civiclake.algorithms import ordered
from civiclake.functions.numbers import widen_integer
from civiclake.functions.times import HOUR
from civiclake.operators.versions import VERSION_SEQUENCES, moves, stage_versions
from civiclake.schema import KEY
from civiclake.sources.table import KeyRanges
from civiclake.storage import materialize
from civiclake.streaming.job import StreamJob, is_applied

_MOVE = ("from_status", "to_status")
_FIGURES = ("moves", "requests", "micros")


class StatusTransitions(StreamJob):
    """Tracks each transition's count, distinct requests and mean time in the previous status.

    A late-arriving version can split or merge earlier status periods, so all versions are kept.
    The metrics are sums over keys: a batch retracts the previous contributions of the affected
    keys and adds the recomputed ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        version_window: ordered.RangePartitionedWindow = VERSION_SEQUENCES,
    ):
        super().__init__(spark, path)
        self.versions = self.table("versions", KeyRanges(KEY))
        self.figures = self.table("figures")
        self._histories = version_window

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stage_versions(stream, "status")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if is_applied(self.versions, batch_id):
            return
        new_versions = materialize(batch.distinct())
        existing_versions = new_versions.limit(0)
        if self.versions.exists:
            existing_versions = materialize(self.versions.matching(new_versions, KEY))
            new_versions = new_versions.subtract(existing_versions)
        # Write the metrics first, since they need the versions table as it was before this batch.
        if not is_applied(self.figures, batch_id):
            metrics = self._moves_per_key(existing_versions.union(new_versions))
            if self.figures.exists:
                negated_metrics = (-col(name) for name in _FIGURES)
                retractions = self._moves_per_key(existing_versions).select(
                    *_MOVE, *negated_metrics
                )
                metrics = metrics.union(retractions).union(self.figures.read())
            totals = metrics.groupBy(*_MOVE).agg(
                *(F.sum(name).alias(name) for name in _FIGURES)
            )
            self.figures.replace(totals.filter(col("moves") > 0), batch_id=batch_id)
        self.versions.append(new_versions, batch_id=batch_id)

    def read(self) -> DataFrame:
        mean_hours = col("micros").cast("double") / col("moves") / HOUR
        return self.figures.read().withColumn("mean_hours", mean_hours).drop("micros")

    def _moves_per_key(self, versions: DataFrame) -> DataFrame:
        return (
            moves(versions, "status", self._histories)
            .groupBy(
                KEY, col("old").alias("from_status"), col("new").alias("to_status")
            )
            .agg(
                count("*").alias("moves"),
                lit(1).alias("requests"),
                widen_integer(F.sum("micros")).alias("micros"),
            )
            .drop(KEY)
        )
