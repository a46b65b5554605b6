"""Jobs that write a validated, repaired or compacted copy of the requests.

Rows are never dropped silently: invalid rows are written to a quarantine table.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, inline, when

from civiclake.algorithms.joins import lookup_join
from civiclake.functions.casts import to_timestamp
from civiclake.functions.times import truncate_to_month
from civiclake.operators import consistency, drift, versions
from civiclake.operators.pages import parse_status
from civiclake.schema import LANDING_COLUMNS
from civiclake.session import run_in_parallel
from civiclake.sources.folders import restore_files
from civiclake.sources.landing import LandingZone
from civiclake.sources.published import PublishedTable, point_table_at
from civiclake.sources.table import Partitioning, Table, partition_by_month
from civiclake.storage import make_folder, materialize, temporary_copy


class LandedRecords:
    """Parsed landing records stored at `path`, with records that have extra fields quarantined.

    Accepted and rejected records are partitions of one table, so each page is parsed once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, Partitioning(parse_status(), clustered=False))

    def replace(self, records: DataFrame) -> "LandedRecords":
        """Overwrite the table with any layer's rows that have `file_name` and `rejected_record`."""
        self._table.replace(records)
        return self

    def accepted(self) -> DataFrame:
        return self._table.read(["accepted"]).drop("rejected_record")

    def publish(self, table_name: str) -> None:
        """Register the accepted records, without `file_name`, in the catalog as `table_name`."""
        spark = self._table.spark
        folders = self._table.folders(["accepted"])
        location = folders[0] if folders else f"{self._table.path}/nothing"
        make_folder(spark, location)
        point_table_at(
            spark, table_name, location, self.accepted().drop("file_name").schema
        )

    def quarantined(self) -> DataFrame:
        """Return the `file_name` and `rejected_record` of every record with extra fields."""
        return self._table.read(["rejected"]).select("file_name", "rejected_record")


def read_landing(zone: LandingZone, target: str) -> LandedRecords:
    """Write the landing zone's records to `target` as strings, with their source file names."""
    records = zone.read().selectExpr("file_name", *LANDING_COLUMNS, "rejected_record")
    return LandedRecords(zone.spark, target).replace(records)


def repair_landing(files: DataFrame, target: str) -> LandingZone:
    """Repair pages with schema drift and write them to `target/pages` under their original names.

    Unmapped values go to the `target/unplaced` table, and records with more fields than their
    header go to `target/quarantine`. The source files are not modified.
    """
    spark = files.sparkSession
    side_tables = {
        "unplaced": inline("unplaced"),
        "quarantine": explode("rejected").alias("rejected_record"),
    }
    with temporary_copy(drift.repair_drifted_pages(files)) as repaired:
        restore_files(repaired, f"{target}/pages")
        for name, generator in side_tables.items():
            Table(spark, f"{target}/{name}").replace(
                repaired.select("file_name", generator)
            )
    return LandingZone(spark, f"{target}/pages")


def compact_landing(records: DataFrame, target: str) -> DataFrame:
    """Overwrite `target` with deduplicated landing records, compacted and partitioned by month.

    Returns the number of source files, input records and stored records per creation month.
    """
    spark = records.sparkSession
    created_at = to_timestamp(col("created_date"))
    table = Table(spark, target, partition_by_month(created_at))
    month = truncate_to_month(created_at).alias("month_start")
    with temporary_copy(records) as parsed:
        counts = (
            parsed.groupBy(month, "file_name")
            .count()
            .groupBy("month_start")
            .agg(count("*").alias("source_files"), F.sum("count").alias("records"))
        )
        deduped = parsed.selectExpr(*LANDING_COLUMNS).distinct()
        input_counts, _ = run_in_parallel(
            spark, lambda: materialize(counts), lambda: table.replace(deduped)
        )
    output_counts = table.read().groupBy(month).agg(count("*").alias("stored_records"))
    return lookup_join(input_counts, output_counts, ["month_start"])


def dedupe_requests(landing: DataFrame, target: str) -> PublishedTable:
    """Write the latest record per key to `target/requests`, keyless ones to `target/quarantine`."""
    spark = landing.sparkSession
    requests = PublishedTable(spark, f"{target}/requests")
    quarantine = PublishedTable(spark, f"{target}/quarantine")
    run_in_parallel(
        spark,
        lambda: requests.replace(versions.get_latest_records(landing)),
        lambda: quarantine.replace(versions.keyless(landing).hint("rebalance")),
    )
    return requests


def repair_boroughs(staging: DataFrame, target: str) -> DataFrame:
    """Write staging rows with missing boroughs imputed by postal code; return the lookup table."""
    zip_lookup = materialize(consistency.build_zip_borough_lookup(staging))
    repaired = consistency.fill_boroughs(staging, zip_lookup)
    PublishedTable(staging.sparkSession, target).replace(repaired)
    return zip_lookup


class QualityGate:
    """Staging rows split into passed and quarantined by consistency checks, stored under `path`.

    Both sets are partitions of one table, so they are written in one pass and updated together.
    """

    def __init__(self, spark: SparkSession, path: str):
        check_status = when(col("reasons") == "", "passed").otherwise("quarantined")
        self._rows = Table(
            spark, f"{path}/rows", Partitioning(check_status, clustered=False)
        )
        self._failures = Table(spark, f"{path}/failures")

    def run(self, staging: DataFrame, as_of: datetime) -> "QualityGate":
        """Run the consistency checks and overwrite the stored results."""
        self._rows.replace(consistency.with_failed_checks(staging, as_of))
        self._failures.replace(consistency.count_failures_by_check(self.quarantined()))
        return self

    def passed(self) -> DataFrame:
        return self._rows.read(["passed"]).drop("reasons")

    def quarantined(self) -> DataFrame:
        """Return the failed rows with all their columns and their failure `reasons`."""
        return self._rows.read(["quarantined"])

    def failures(self) -> DataFrame:
        """Return the number of failures per check."""
        return self._failures.read()
