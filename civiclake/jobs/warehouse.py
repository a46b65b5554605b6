"""Rebuild the warehouse from a landing zone: raw, staging, eight trusted tables and checks."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from civiclake.jobs.curation import LandedRecords
from civiclake.jobs.ingest import ingest_range
from civiclake.operators import layers, reports
from civiclake.schema import KEY
from civiclake.session import run_in_parallel, tuned
from civiclake.sources.landing import LandingZone
from civiclake.sources.portal import Portal
from civiclake.sources.published import PublishedTable, create_database

log = logging.getLogger(__name__)

ROW_LEVEL_TABLES = ("raw_table", "staging_table", "resolution_table", "fact_table")

# Maps each warehouse table to an aggregate used to detect changes in its contents.
CONTROL_TOTALS = {
    "raw_table": "count(chave_unica)",
    "staging_table": "count(tipo_reclamacao)",
    "resolution_table": "sum(dias_para_resolver)",
    "fact_table": "sum(dias_para_resolver)",
    "count_by_type": "sum(total_reclamacoes)",
    "count_by_borough": "sum(total_reclamacoes)",
    "count_by_status": "sum(total)",
    "count_by_agency": "sum(total_reclamacoes)",
    "agency_volume_and_time": "sum(total_reclamacoes)",
    "agency_slow_cases": "sum(casos_lentos)",
}


class ReconciliationError(RuntimeError):
    """Raised when a layer has missing or extra rows relative to the landing pages."""


class Warehouse:
    """Warehouse tables stored under `path`, one folder per table.

    With a `database`, the ten tables and the data quality tables are registered in the session
    catalog as `<database>.<table>`. Otherwise, all but the raw layer are registered under the
    default `name` of the `PublishedTable` that `table` returns.
    """

    def __init__(self, spark: SparkSession, path: str, database: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self._database = database
        if database:
            create_database(spark, database, self.path)

    def table(self, name: str) -> PublishedTable:
        catalog_name = self._database and f"{self._database}.{name}"
        return PublishedTable(self.spark, f"{self.path}/{name}", catalog_name)

    def read(self, name: str) -> DataFrame:
        if name == "raw_table":
            return self._raw_layer().accepted().drop("file_name")
        if name == "rejected_records":
            return self._raw_layer().quarantined()
        return self.table(name).read()

    def create_views(self) -> None:
        """Register the current snapshot of each of the ten tables as a temp view of the same name."""
        for name in CONTROL_TOTALS:
            self.read(name).createOrReplaceTempView(name)

    def refresh(self, zone: LandingZone, as_of: datetime | None = None) -> "Warehouse":
        """Rebuild every table from the landing zone, using one `as_of` timestamp (default: now).

        Each table is replaced atomically, so an interrupted run can be recovered by rerunning it.
        Besides the ten tables, this writes `rejected_records`, the `agency_totals` shared by two
        reports, and the data quality tables `landing_profile`, `missing_type_audit` and
        `distinct_types`.
        """
        with tuned(self.spark):
            self._rebuild(zone, as_of or datetime.now(UTC))
        return self

    def check_load(self, zone: LandingZone) -> None:
        """Log the loaded date range and record count, and raise if they conflict with the ledger.

        Validation is skipped if the zone has loose files, whose contents the ledger does not track.
        """
        min_date, max_date, actual_count = (
            self.read("landing_profile")
            .selectExpr(
                "date(min_created_date)", "date(max_created_date)", "total_registros"
            )
            .first()
        )
        log.info(
            "read %d records created from %s to %s", actual_count, min_date, max_date
        )
        if not zone.loose_files().isEmpty():
            return
        months = zone.months.values()
        expected_count = sum(month.records or 0 for month in months)
        if actual_count != expected_count:
            raise ReconciliationError(
                f"the ledger records {expected_count} records, but {actual_count} were read"
            )
        if actual_count and not all(
            any(m.start <= day < m.end for m in months) for day in (min_date, max_date)
        ):
            raise ReconciliationError(
                f"records from {min_date} to {max_date} lie outside the ledger's bounds"
            )

    def check_row_counts(self) -> None:
        """Raise unless every layer's row count matches the landing record count."""
        expected_count = (
            self.read("landing_profile").select("total_registros").first()[0]
        )
        counts = run_in_parallel(
            self.spark, *(self.read(name).count for name in ROW_LEVEL_TABLES)
        )
        mismatches = {
            name: n
            for name, n in zip(ROW_LEVEL_TABLES, counts, strict=True)
            if n != expected_count
        }
        if mismatches:
            raise ReconciliationError(
                f"{expected_count} records landed, but the row counts are {mismatches}"
            )

    def summary(self) -> DataFrame:
        """Return the row count, column count and control total of each of the ten stored tables."""

        def summarize_table(name: str) -> DataFrame:
            table = self.read(name)
            return table.selectExpr(
                f"'{name}' AS table_name",
                "count(*) AS row_count",
                f"bigint({len(table.columns)}) AS column_count",
                f"coalesce({CONTROL_TOTALS[name]}, 0) AS control_total",
            )

        return reduce(DataFrame.union, map(summarize_table, CONTROL_TOTALS))

    def _rebuild(self, zone: LandingZone, as_of: datetime) -> None:
        self._raw_layer().replace(
            layers.raw_table(zone.read(), "file_name", "rejected_record")
        )
        if self._database:
            self._raw_layer().publish(f"{self._database}.raw_table")
        raw = self.read("raw_table")
        self.table("landing_profile").replace(reports.landing_profile(raw))
        self.check_load(zone)
        self._store(
            staging_table=lambda: layers.staging_table(raw),
            # Staging leaves the key and both timestamps unchanged, so build from raw in parallel.
            resolution_table=lambda: layers.build_resolution_table(raw, as_of),
        )
        staging = self.read("staging_table")
        resolution = self.read("resolution_table")
        self._store(
            fact_table=lambda: layers.fact_table(staging, as_of),
            agency_totals=lambda: reports.agency_totals(resolution, staging),
            count_by_type=lambda: reports.count_by_type(staging),
            count_by_borough=lambda: reports.count_by_borough(staging),
            count_by_status=lambda: reports.count_by_status(staging),
            count_by_agency=lambda: reports.count_by_agency(staging),
        )
        fact = self.read("fact_table")
        totals = self.read("agency_totals")
        self._store(
            agency_volume_and_time=lambda: reports.agency_volume_and_time(totals),
            agency_slow_cases=lambda: reports.agency_slow_cases(totals),
            missing_type_audit=lambda: reports.missing_type_audit(fact),
            distinct_types=lambda: reports.distinct_types(fact),
        )
        self.check_row_counts()

    def _raw_layer(self) -> LandedRecords:
        return LandedRecords(self.spark, f"{self.path}/raw_table")

    def _store(self, **builders: Callable[[], DataFrame]) -> None:
        def write_table(name: str) -> None:
            self.table(name).replace(builders[name]())

        run_in_parallel(self.spark, *(partial(write_table, name) for name in builders))


def run_pipeline(
    spark: SparkSession,
    source: DataFrame | Portal,
    target_path: str,
    start: str,
    end: str,
    as_of: datetime | None = None,
    **options,
) -> Warehouse:
    """Ingest a date range under `target_path`, then rebuild the warehouse once all months are stored.

    A restart skips months that are already ingested. `options` are passed to `ingest_runs`.
    """
    zone = LandingZone(spark, f"{target_path}/landing")
    ingest_range(source, zone, start, end, **options)
    return Warehouse(spark, f"{target_path}/warehouse").refresh(zone, as_of)


def backfill_channel(fact: PublishedTable, staging: DataFrame) -> PublishedTable:
    """Add the intake channel column to a stored fact table and backfill it by key from staging.

    Both steps are atomic and idempotent, so a failure between them causes no data loss.
    """
    fact.add_column(layers.CHANNEL, StringType())
    return fact.replace(
        layers.backfill_column(fact.read(), staging, KEY, layers.CHANNEL)
    )
