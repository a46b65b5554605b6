"""Base class and shared helpers for the streaming jobs."""

from abc import ABC, abstractmethod
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from civiclake.sources.table import Partitioning, Table


class StreamJob(ABC):
    """A streaming job that merges each micro-batch into tables stored under `path`.

    No job drops late data, so none can use a watermark to evict state. State that grows with the
    data is therefore stored in partitioned tables. Each batch is aggregated before it is merged
    with that state, and reads and rewrites only the affected partitions.

    After a restart, Spark replays the unfinished batch. `apply` must be idempotent, either
    inherently or by checking `is_applied`.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._tables: list[Table] = []

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream ahead of `foreachBatch`. This determines which columns are read."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one prepared micro-batch into the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, stream: DataFrame, **trigger_options: Any) -> StreamingQuery:
        """Start from the last checkpoint, passing the options to `DataStreamWriter.trigger`."""
        writer = self.prepare(stream).writeStream.outputMode(self.output_mode)
        writer = writer.option("checkpointLocation", f"{self.path}/_checkpoint")
        return writer.foreachBatch(self.apply).trigger(**trigger_options).start()

    def catch_up(self, stream: DataFrame) -> Self:
        """Process everything that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()
        if not any(table.exists for table in self._tables):
            # No data has arrived yet. Create the tables with an empty batch that precedes batch 0.
            self.apply(self.spark.createDataFrame([], self.prepare(stream).schema), -1)
        return self

    def table(self, name: str, partitioning: Partitioning | None = None) -> Table:
        """Open and register one of the job's tables."""
        self._tables.append(Table(self.spark, f"{self.path}/{name}", partitioning))
        return self._tables[-1]


def is_applied(table: Table, batch_id: int) -> bool:
    """Return whether the table's `batch_id` property records this batch or a later one."""
    return table.exists and table.properties["batch_id"] >= batch_id
