"""Clean incoming CSV pages and load them into staging."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from civiclake.operators.layers import landing_to_staging
from civiclake.operators.pages import (
    PARSE_STATUSES,
    accepted,
    page_month,
    parse_files,
    parse_status,
)
from civiclake.session import tuned
from civiclake.sources.landing import LandingZone
from civiclake.sources.table import Partitioning
from civiclake.streaming.job import StreamJob, is_applied


class LandingToStaging(StreamJob):
    """Stages each file's records once, quarantining those with too many fields in the same write.

    Consumes the stream from `sources.folders.stream_files`. Given a `zone` and its `stream()`, it
    also stages each month ingested into that zone, replacing the month's previous pages.
    """

    def __init__(self, spark: SparkSession, path: str, zone: LandingZone | None = None):
        super().__init__(spark, path)
        partition = concat_ws("_", parse_status(), page_month())
        self.records = self.table("records", Partitioning(partition, clustered=False))
        self._zone_path = zone and zone.path

    def catch_up(self, stream: DataFrame) -> Self:
        """Stage the files added since the last run, listing and reading many pages per task."""
        with tuned(self.spark):
            return super().catch_up(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if is_applied(self.records, batch_id):
            return
        loads, updated_months = self.records.properties.get("loads", {}), {}
        if self._zone_path:
            zone = LandingZone(self.spark, self._zone_path)
            months = {str(month)[:7]: entry for month, entry in zone.months.items()}
            updated_months = {
                month: e for month, e in months.items() if e.load != loads.get(month)
            }
            batch = zone.still_current(batch).union(
                zone.loaded_files(updated_months.values())
            )
        loads = loads | {month: entry.load for month, entry in updated_months.items()}
        stale_partitions = {
            f"{status}_{month}" for month in updated_months for status in PARSE_STATUSES
        }
        records = landing_to_staging(parse_files(batch), "file_name", "rejected_record")
        self.records.append(
            records, replacing=stale_partitions, batch_id=batch_id, loads=loads
        )

    def read(self) -> DataFrame:
        return accepted(self._side("accepted"))

    def quarantined(self) -> DataFrame:
        """Return the `file_name` and `rejected_record` of every record with too many fields."""
        return self._side("rejected").select("file_name", "rejected_record")

    def _side(self, status: str) -> DataFrame:
        return self.records.read(
            {p for p in self.records.partitions if p.startswith(status)}
        )
