"""Performance, trend and geospatial analytics queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from civiclake.operators import (
    addresses,
    incidents,
    lots,
    maps,
    outcomes,
    performance,
    reports,
    sketches,
    spellings,
    trends,
)
from civiclake.plans import inputs
from civiclake.plans.inputs import AS_OF


def agency_scorecard(
    spark: SparkSession, extract: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank agencies by request volume and resolution time for each year."""
    return performance.agency_scorecard(inputs.facts(spark, extract, as_of), as_of)


def borough_adjusted_speed(
    spark: SparkSession, extract: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each agency's resolution time across boroughs, adjusted for complaint mix."""
    return performance.borough_adjusted_speed(
        inputs.facts(spark, extract, as_of), as_of
    )


def resolution_percentiles(
    spark: SparkSession, extract: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the exact median and tail percentiles of resolution time per complaint type."""
    return performance.resolution_percentiles(
        inputs.facts(spark, extract, as_of), as_of
    )


def closure_survival_curve(
    spark: SparkSession, extract: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each agency's survival curve: the share of requests still open after N days."""
    return performance.closure_survival_curve(
        inputs.facts(spark, extract, as_of), as_of
    )


def due_date_compliance(
    spark: SparkSession, extract: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each agency's on-time closure rate."""
    return performance.due_date_compliance(inputs.read_staging(spark, extract), as_of)


def repeat_after_closure(
    spark: SparkSession, extract: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the rate at which closed complaints recur at the same tax lot within 30 days."""
    return performance.repeat_after_closure(inputs.read_staging(spark, extract), as_of)


def top_types_per_borough(spark: SparkSession, extract: str) -> DataFrame:
    """Return the ten most frequent complaint types per borough and year."""
    return trends.top_types_per_borough(inputs.facts(spark, extract))


def monthly_type_trend(spark: SparkSession, extract: str) -> DataFrame:
    """Compare each complaint type's monthly volume month over month and year over year."""
    return trends.monthly_type_trend(inputs.facts(spark, extract))


def daily_volume_spikes(spark: SparkSession, extract: str) -> DataFrame:
    """Detect spikes in each agency's daily volume against a trailing four-week baseline."""
    return trends.daily_volume_spikes(inputs.facts(spark, extract))


def hour_weekday_profile(spark: SparkSession, extract: str) -> DataFrame:
    """Profile each intake channel's usage by day of week and hour."""
    return trends.hour_weekday_profile(inputs.read_facts_with_channel(spark, extract))


def open_backlog_daily(
    spark: SparkSession, extract: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each agency's daily inflow, outflow and backlog."""
    return trends.open_backlog_daily(inputs.facts(spark, extract, as_of), as_of)


def backlog_aging(
    spark: SparkSession, extract: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the age distribution of in-progress requests."""
    return trends.backlog_aging(inputs.facts(spark, extract, as_of), as_of)


def chronic_lots(spark: SparkSession, extract: str) -> DataFrame:
    """Find tax lots with at least five complaints in a 30-day window."""
    return lots.chronic_lots(inputs.read_staging(spark, extract))


def type_cooccurrence(spark: SparkSession, extract: str) -> DataFrame:
    """Find complaint types that co-occur at the same tax lots."""
    return lots.type_cooccurrence(inputs.read_staging(spark, extract))


def map_grid_density(spark: SparkSession, extract: str) -> DataFrame:
    """Count requests per grid cell at three zoom levels."""
    return maps.map_grid_density(inputs.read_staging(spark, extract))


def hotspot_regions(spark: SparkSession, extract: str) -> DataFrame:
    """Find contiguous regions with unusually high request volume."""
    return maps.hotspot_regions(inputs.read_staging(spark, extract))


def duplicate_incident_clusters(spark: SparkSession, extract: str) -> DataFrame:
    """Cluster requests that report the same incident."""
    return incidents.duplicate_incident_clusters(inputs.read_staging(spark, extract))


def type_spelling_groups(spark: SparkSession, extract: str) -> DataFrame:
    """Group misspelled and padded complaint types under their most common spelling."""
    return spellings.type_spelling_groups(
        reports.count_by_type(inputs.read_staging(spark, extract))
    )


def address_matching(spark: SparkSession, extract: str) -> DataFrame:
    """Count requests per normalized address or intersection."""
    return addresses.count_requests_by_place(inputs.read_staging(spark, extract))


def resolution_text_topics(spark: SparkSession, extract: str) -> DataFrame:
    """Summarize each agency's outcome categories, derived from resolution descriptions."""
    return outcomes.outcomes_by_agency(inputs.read_raw(spark, extract))


def approx_distinct_addresses(
    spark: SparkSession, extract: str, target: str | None = None
) -> DataFrame:
    """Write monthly address sketches and use them to estimate distinct addresses per period."""
    monthly_sketches = sketches.monthly_address_sketches(
        inputs.read_staging(spark, extract)
    )
    return sketches.distinct_addresses(
        inputs.write_and_read_back(monthly_sketches, target)
    )


def approx_resolution_quantiles(
    spark: SparkSession, extract: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate the median and tail quantiles of resolution time per agency and year."""
    return sketches.resolution_quantiles(inputs.facts(spark, extract, as_of), as_of)


def approx_frequent_street_problems(spark: SparkSession, extract: str) -> DataFrame:
    """Return the most frequent (street, complaint type) pairs with approximate counts."""
    return sketches.frequent_street_problems(inputs.read_staging(spark, extract))
