"""Shared inputs and defaults for the built-in queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from civiclake.operators import layers
from civiclake.sources.extract import read_table
from civiclake.sources.folders import restore_files
from civiclake.sources.landing import LandingZone
from civiclake.sources.published import PublishedTable
from civiclake.storage import materialize, scratch_folder

# Default reference timestamp that reports use as the current time.
AS_OF = datetime(2025, 1, 1, tzinfo=UTC)


def landing(spark: SparkSession, extract: str) -> DataFrame:
    return read_table(spark, extract, "service_requests")


def read_updates(spark: SparkSession, extract: str) -> DataFrame:
    return read_table(spark, extract, "request_updates")


def landing_files(spark: SparkSession, extract: str) -> DataFrame:
    return read_table(spark, extract, "landing_files")


def read_raw(spark: SparkSession, extract: str) -> DataFrame:
    return layers.raw_table(landing(spark, extract))


def read_staging(spark: SparkSession, extract: str) -> DataFrame:
    """Return staging as an unmaterialized view, so unused columns are pruned before cleaning."""
    return layers.landing_to_staging(landing(spark, extract))


def facts(spark: SparkSession, extract: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return the fact table without the channel, the only column that requires a shuffle."""
    return layers.build_fact_rows(read_staging(spark, extract), as_of)


def read_facts_with_channel(
    spark: SparkSession, extract: str, as_of: datetime = AS_OF
) -> DataFrame:
    return layers.fact_table(read_staging(spark, extract), as_of)


def restore_landing_zone(spark: SparkSession, extract: str, target: str) -> LandingZone:
    """Restore the extract's archived files to a landing zone under `target`."""
    restore_files(landing_files(spark, extract), f"{target}/landing")
    return LandingZone(spark, f"{target}/landing")


def folder(spark: SparkSession, target: str | None) -> str:
    return target or scratch_folder(spark, "output")


def write_and_read_back(df: DataFrame, target: str | None) -> DataFrame:
    """Replace the published table at `target` with `df` and read it back.

    If `target` is None, materialize `df` in scratch storage without registering it in the catalog.
    """
    if target is None:
        return materialize(df)
    return PublishedTable(df.sparkSession, target).replace(df).read()
