"""Queries for the warehouse layers and trusted reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from civiclake.jobs import warehouse
from civiclake.operators import layers, reports
from civiclake.plans import inputs
from civiclake.plans.ingestion import END_DAY, FIRST_DAY
from civiclake.plans.inputs import AS_OF
from civiclake.schema import KEY
from civiclake.sources.published import PublishedTable


def warehouse_refresh(
    spark: SparkSession,
    extract: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild all ten tables from the archived landing zone and return their summary metrics."""
    target = inputs.folder(spark, target)
    zone = inputs.restore_landing_zone(spark, extract, target)
    return (
        warehouse.Warehouse(spark, f"{target}/warehouse").refresh(zone, as_of).summary()
    )


def source_to_dashboard(
    spark: SparkSession,
    extract: str,
    target: str | None = None,
    start: str = FIRST_DAY,
    end: str = END_DAY,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Ingest a date range, rebuild the warehouse from it, and return the dashboard extract."""
    source = inputs.landing(spark, extract)
    target = inputs.folder(spark, target)
    refreshed_warehouse = warehouse.run_pipeline(
        spark, source, target, start, end, as_of
    )
    return reports.dashboard_extract(refreshed_warehouse.read("fact_table"))


def landing_profile(spark: SparkSession, extract: str) -> DataFrame:
    """Return the date range and record count of the loaded data."""
    return reports.landing_profile(inputs.read_raw(spark, extract))


def replace_table(
    spark: SparkSession,
    extract: str,
    target: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Atomically point the catalog table `name` at a new snapshot of the landing records."""
    table = PublishedTable(spark, inputs.folder(spark, target), name)
    return table.replace(inputs.landing(spark, extract)).read()


def cast_columns(spark: SparkSession, extract: str) -> DataFrame:
    """Cast landing columns to their warehouse types, keeping the portal's column names."""
    return layers.cast_columns(inputs.landing(spark, extract))


def rename_columns(spark: SparkSession, extract: str) -> DataFrame:
    """Rename landing columns to their warehouse names, leaving the string values unchanged."""
    return layers.rename_columns(inputs.landing(spark, extract))


def raw_table(
    spark: SparkSession, extract: str, target: str | None = None
) -> DataFrame:
    """Write the raw layer, with columns cast and renamed."""
    return inputs.write_and_read_back(inputs.read_raw(spark, extract), target)


def staging_table(
    spark: SparkSession, extract: str, target: str | None = None
) -> DataFrame:
    """Write the staging layer, with records cleaned and classified."""
    return inputs.write_and_read_back(inputs.read_staging(spark, extract), target)


def resolution_days(
    spark: SparkSession, extract: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count requests by resolution days, showing how many zero values are placeholders."""
    return reports.days_distribution(inputs.facts(spark, extract, as_of), as_of)


def speed_bucket(
    spark: SparkSession, extract: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count fast, medium and slow requests per year."""
    return reports.count_by_speed(inputs.facts(spark, extract, as_of))


def resolution_table(
    spark: SparkSession,
    extract: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write each request's resolution days and speed class."""
    return inputs.write_and_read_back(
        layers.build_resolution_table(inputs.read_staging(spark, extract), as_of),
        target,
    )


def fact_table(
    spark: SparkSession,
    extract: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write the dashboard's twelve-column fact table."""
    return inputs.write_and_read_back(
        inputs.read_facts_with_channel(spark, extract, as_of), target
    )


def one_value_per_key(spark: SparkSession, extract: str) -> DataFrame:
    """Select one intake channel per key by taking the minimum value."""
    return layers.min_value_per_key(
        inputs.read_staging(spark, extract), KEY, layers.CHANNEL
    )


def add_column(
    spark: SparkSession,
    extract: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish the eleven-column fact table and add an empty channel column with `ALTER TABLE`."""
    table = PublishedTable(spark, inputs.folder(spark, target))
    table.replace(inputs.facts(spark, extract, as_of))
    return table.add_column(layers.CHANNEL, StringType()).read()


def backfill_channel(
    spark: SparkSession,
    extract: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Add and backfill the channel in the fact table at `target`, creating the table if needed."""
    staging = inputs.read_staging(spark, extract)
    table = PublishedTable(spark, inputs.folder(spark, target))
    if not table.exists:
        table.replace(layers.build_fact_rows(staging, as_of))
    return warehouse.backfill_channel(table, staging).read()


def missing_type_audit(spark: SparkSession, extract: str) -> DataFrame:
    """Count fact rows with a missing complaint type."""
    return reports.missing_type_audit(inputs.facts(spark, extract))


def distinct_types(spark: SparkSession, extract: str) -> DataFrame:
    """Return the distinct complaint types after cleaning."""
    return reports.distinct_types(inputs.facts(spark, extract))


def count_by_type(
    spark: SparkSession, extract: str, target: str | None = None
) -> DataFrame:
    """Write request counts per complaint type."""
    return _publish_report(
        reports.count_by_type(inputs.read_staging(spark, extract)), target
    )


def count_by_borough(
    spark: SparkSession, extract: str, target: str | None = None
) -> DataFrame:
    """Write request counts per borough."""
    return _publish_report(
        reports.count_by_borough(inputs.read_staging(spark, extract)), target
    )


def count_by_status(
    spark: SparkSession, extract: str, target: str | None = None
) -> DataFrame:
    """Write request counts per status group."""
    return _publish_report(
        reports.count_by_status(inputs.read_staging(spark, extract)), target, "total"
    )


def count_by_agency(
    spark: SparkSession, extract: str, target: str | None = None
) -> DataFrame:
    """Write request counts per agency code and name."""
    return _publish_report(
        reports.count_by_agency(inputs.read_staging(spark, extract)), target
    )


def resolution_with_agency(
    spark: SparkSession, extract: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each join key's contribution to the two agency reports."""
    staging = inputs.read_staging(spark, extract)
    joined = reports.resolution_with_agency(
        layers.build_resolution_table(staging, as_of), staging
    )
    return joined.withColumn("total_days", joined["total_days"].cast("double"))


def agency_volume_and_time(
    spark: SparkSession,
    extract: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write each agency's request volume and mean resolution days."""
    staging = inputs.read_staging(spark, extract)
    totals = reports.agency_totals(
        layers.build_resolution_table(staging, as_of), staging
    )
    return _publish_report(reports.agency_volume_and_time(totals), target)


def agency_slow_cases(
    spark: SparkSession,
    extract: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write slow-case counts per agency."""
    staging = inputs.read_staging(spark, extract)
    slow_cases = reports.filter_slow_cases(
        layers.build_resolution_table(staging, as_of)
    )
    report = reports.agency_slow_cases(reports.agency_totals(slow_cases, staging))
    return _publish_report(report, target, "casos_lentos")


def count_by_channel(spark: SparkSession, extract: str) -> DataFrame:
    """Count requests per intake channel."""
    return reports.count_by_channel(inputs.read_facts_with_channel(spark, extract))


def volume_over_time(spark: SparkSession, extract: str) -> DataFrame:
    """Count requests per year and per month."""
    return reports.volume_over_time(inputs.facts(spark, extract))


def resolution_summary(
    spark: SparkSession, extract: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute mean resolution days per complaint type, as published and for valid closures only."""
    return reports.resolution_summary(inputs.facts(spark, extract, as_of), as_of)


def volume_by_borough_year(spark: SparkSession, extract: str) -> DataFrame:
    """Count requests per year and borough."""
    return reports.volume_by_borough_year(inputs.facts(spark, extract))


def dashboard_cube(
    spark: SparkSession,
    extract: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write pre-aggregated dashboard metrics for every filter combination."""
    cube = reports.dashboard_cube(inputs.read_facts_with_channel(spark, extract, as_of))
    return inputs.write_and_read_back(cube, target)


def _publish_report(
    report: DataFrame, target: str | None, count: str = reports.TOTAL_COLUMN
) -> DataFrame:
    return reports.sort_by_count_desc(inputs.write_and_read_back(report, target), count)
