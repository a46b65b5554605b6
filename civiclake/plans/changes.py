"""Deduplication, change history and incremental refresh queries."""

from collections.abc import Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from civiclake.functions.times import timestamp_literal
from civiclake.jobs import curation, incremental
from civiclake.jobs.releases import Releases
from civiclake.operators import layers, versions
from civiclake.operators.planning import window_filter
from civiclake.plans import inputs
from civiclake.plans.inputs import AS_OF
from civiclake.schema import KEY

# Fetch dates that mark the start of a new update batch.
YEARLY_CUTOFFS = (date(2023, 1, 1), date(2024, 1, 1))
LAST_QUARTER = date(2024, 10, 1)


def dedupe_requests(
    spark: SparkSession, extract: str, target: str | None = None
) -> DataFrame:
    """Deduplicate requests and write the latest record for each key."""
    landing = inputs.landing(spark, extract)
    return curation.dedupe_requests(landing, inputs.folder(spark, target)).read()


def upsert_requests(
    spark: SparkSession,
    extract: str,
    target: str | None = None,
    cuts: Sequence[date] = (LAST_QUARTER,),
) -> DataFrame:
    """Seed the request store with the current records, then upsert each batch of updates."""
    landing = inputs.landing(spark, extract)
    store = incremental.RequestStore(spark, inputs.folder(spark, target)).seed(landing)
    for batch in _split_into_batches(inputs.read_updates(spark, extract), cuts):
        store.merge(batch)
    return store.read()


def publish_release(
    spark: SparkSession,
    extract: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
    database: str | None = None,
) -> DataFrame:
    """Publish the trusted tables before and after the updates and return the changed metrics."""
    target = inputs.folder(spark, target)
    store = incremental.RequestStore(spark, target).seed(inputs.landing(spark, extract))
    releases = Releases(spark, f"{target}/trusted", database)
    releases.publish("landed", store.read(), as_of)
    releases.publish(
        "updated", store.merge(inputs.read_updates(spark, extract)).read(), as_of
    )
    return releases.changes("landed", "updated")


def incremental_fact_refresh(
    spark: SparkSession,
    extract: str,
    target: str | None = None,
    since: date = LAST_QUARTER,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build the monthly fact table as known before `since`, refresh it, and diff it by month."""
    prior_updates, new_updates = _split_into_batches(
        inputs.read_updates(spark, extract), [since]
    )
    facts = incremental.MonthlyFacts(spark, inputs.folder(spark, target), as_of)
    baseline = facts.rebuild(inputs.landing(spark, extract), prior_updates).read()
    return facts.refresh(new_updates).compare_with(baseline)


def incremental_report_refresh(
    spark: SparkSession,
    extract: str,
    target: str | None = None,
    cuts: Sequence[date] = YEARLY_CUTOFFS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the agency report after the initial load and after each batch of updates."""
    landing = inputs.landing(spark, extract)
    report = incremental.AgencyReport(spark, inputs.folder(spark, target), as_of).seed(
        landing
    )
    for batch_id, batch in enumerate(
        _split_into_batches(inputs.read_updates(spark, extract), cuts), start=1
    ):
        report.apply(batch_id, batch)
    return report.read()


def request_status_history(
    spark: SparkSession, extract: str, target: str | None = None
) -> DataFrame:
    """Write each request's status and agency history as validity intervals."""
    return inputs.write_and_read_back(
        versions.status_history(inputs.read_updates(spark, extract)), target
    )


def agency_handoffs(spark: SparkSession, extract: str) -> DataFrame:
    """Report request handoffs between agencies and the time to handoff."""
    return versions.agency_handoffs(inputs.read_updates(spark, extract))


def reopen_rates(spark: SparkSession, extract: str) -> DataFrame:
    """Compute the reopen rate of each agency's resolved requests."""
    return versions.reopen_rates(inputs.read_updates(spark, extract))


def backfill_column(
    spark: SparkSession, extract: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the fact rows with their status backfilled from each key's latest version."""
    staged = versions.stage_versions(
        inputs.read_updates(spark, extract), "status_analise"
    )
    status_col = "status_reclamacao"
    latest = versions.get_latest_versions(staged).withColumnRenamed(
        "status_analise", status_col
    )
    return layers.backfill_column(
        inputs.facts(spark, extract, as_of), latest, KEY, status_col
    )


def month_end_snapshots(
    spark: SparkSession,
    extract: str,
    first_month: date = date(2022, 1, 1),
    last_month: date = date(2024, 12, 1),
) -> DataFrame:
    """Return a point-in-time snapshot of the status report for each month end."""
    return versions.month_end_snapshots(
        inputs.read_updates(spark, extract), first_month, last_month
    )


def late_arrival_profile(spark: SparkSession, extract: str) -> DataFrame:
    """Profile the arrival delay of requests missing from the initial load."""
    updates = inputs.read_updates(spark, extract)
    landing = inputs.landing(spark, extract)
    return versions.late_arrival_profile(updates, landing)


def field_change_audit(spark: SparkSession, extract: str) -> DataFrame:
    """Report which fields the portal modifies after the first fetch."""
    return versions.field_change_audit(inputs.read_updates(spark, extract))


def _split_into_batches(updates: DataFrame, cuts: Sequence[date]) -> list[DataFrame]:
    """Split updates into batches by fetch time. Requires at least one cutoff date."""
    fetched_at = col("fetched_at")
    return [
        updates.filter(fetched_at < timestamp_literal(cuts[0])),
        *(
            window_filter(updates, fetched_at, start, end)
            for start, end in pairwise(cuts)
        ),
        updates.filter(fetched_at >= timestamp_literal(cuts[-1])),
    ]
