"""Streaming jobs that run until all available data in the extract is processed.

Rerunning a job with the same `target` processes only the files added since the previous run.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from civiclake.plans import inputs
from civiclake.plans.inputs import AS_OF
from civiclake.sources.extract import stream_table
from civiclake.streaming.alerts import OverdueAlerts
from civiclake.streaming.bursts import LotBursts
from civiclake.streaming.deliveries import CurrentFacts, DeliveryLog, LateDeliveries
from civiclake.streaming.landing import LandingToStaging
from civiclake.streaming.transitions import StatusTransitions
from civiclake.streaming.volume import RollingVolume


def stream_landing_to_staging(
    spark: SparkSession, extract: str, target: str | None = None
) -> DataFrame:
    """Stream landing files into staging, processing each file exactly once."""
    target = inputs.folder(spark, target)
    zone = inputs.restore_landing_zone(spark, extract, target)
    return LandingToStaging(spark, target, zone).catch_up(zone.stream()).read()


def stream_dedupe_deliveries(
    spark: SparkSession, extract: str, target: str | None = None
) -> DataFrame:
    """Deduplicate deliveries in the request update stream."""
    updates = stream_table(spark, extract, "request_updates")
    return DeliveryLog(spark, inputs.folder(spark, target)).catch_up(updates).read()


def stream_late_deliveries(
    spark: SparkSession, extract: str, target: str | None = None
) -> DataFrame:
    """Find deliveries that arrived more than a week behind the stream's latest event time."""
    # A table's files are not necessarily ordered by ID, so read all available files in one
    # micro-batch and let the job split the backlog into ID ranges.
    updates = stream_table(spark, extract, "request_updates", bytes_per_batch=None)
    return LateDeliveries(spark, inputs.folder(spark, target)).catch_up(updates).read()


def stream_upsert_fact(
    spark: SparkSession,
    extract: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Upsert the latest fact row for each request in the update stream."""
    updates = stream_table(spark, extract, "request_updates")
    return (
        CurrentFacts(spark, inputs.folder(spark, target), as_of)
        .catch_up(updates)
        .read()
    )


def stream_status_transitions(
    spark: SparkSession, extract: str, target: str | None = None
) -> DataFrame:
    """Compute the frequency and duration of each status transition."""
    updates = stream_table(spark, extract, "request_updates")
    return (
        StatusTransitions(spark, inputs.folder(spark, target)).catch_up(updates).read()
    )


def stream_overdue_alerts(
    spark: SparkSession, extract: str, target: str | None = None
) -> DataFrame:
    """Flag requests that crossed the slow-case threshold with no resolution observed."""
    updates = stream_table(spark, extract, "request_updates")
    return OverdueAlerts(spark, inputs.folder(spark, target)).catch_up(updates).read()


def stream_rolling_volume(
    spark: SparkSession, extract: str, target: str | None = None
) -> DataFrame:
    """Compute rolling seven-day request counts per borough."""
    requests = stream_table(spark, extract, "service_requests")
    return RollingVolume(spark, inputs.folder(spark, target)).catch_up(requests).read()


def stream_lot_bursts(
    spark: SparkSession, extract: str, target: str | None = None
) -> DataFrame:
    """Detect bursts of complaints at the same tax lot."""
    requests = stream_table(spark, extract, "service_requests")
    return LotBursts(spark, inputs.folder(spark, target)).catch_up(requests).read()
