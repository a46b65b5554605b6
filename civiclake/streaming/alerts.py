"""Alerts for requests that become overdue before they are seen as resolved or cancelled."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from civiclake import labels
from civiclake.functions.durations import MEDIUM_DAYS
from civiclake.functions.times import DAY
from civiclake.operators.layers import landing_to_staging
from civiclake.operators.versions import VERSION_COLUMNS
from civiclake.schema import KEY
from civiclake.sources.table import KeyRanges, partition_by_month
from civiclake.storage import materialize
from civiclake.streaming.job import StreamJob


class OverdueAlerts(StreamJob):
    """Raises an alert for each request not seen as resolved or cancelled within `days` of creation.

    The event-time clock is the feed's latest fetch time, so a request triggers an alert even if it
    is never fetched again, and a late-arriving version can retract an alert. All state consists of
    min/max aggregates, so replaying a batch is idempotent. Pending deadlines are partitioned by
    month, so a batch reads only the months between the previous and the current clock.
    """

    def __init__(self, spark: SparkSession, path: str, days: int = MEDIUM_DAYS + 1):
        super().__init__(spark, path)
        self.requests = self.table("requests", KeyRanges(KEY))
        self.deadlines = self.table("deadlines", partition_by_month("deadline"))
        self.alerts = self.table("alerts", KeyRanges(KEY))
        self._allowance = days * DAY

    def prepare(self, stream: DataFrame) -> DataFrame:
        deadline = timestamp_micros(unix_micros("data_criacao") + self._allowance)
        is_settled = col("status_analise").isin(labels.RESOLVED, labels.CANCELLED)
        return landing_to_staging(stream, *VERSION_COLUMNS).select(
            KEY,
            struct(*VERSION_COLUMNS, "agencia", deadline.alias("deadline")).alias(
                "first"
            ),
            when(is_settled, col("fetched_at")).alias("settled_at"),
            col("fetched_at").alias("last_seen"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_states = materialize(_merge_states_by_key(batch))
        # Deliveries with a null key raise no alert, but they still advance the clock.
        previous_clock = _timestamp(self.alerts.properties.get("clock"))
        max_fetched_at = greatest(F.max("last_seen"), previous_clock)
        clock_micros, first_month, last_month = batch_states.select(
            unix_micros(max_fetched_at),
            partition_by_month(previous_clock).name,
            partition_by_month(max_fetched_at).name,
        ).first()
        clock = _timestamp(clock_micros)
        deadline = col("first.deadline")

        updated = candidates = batch_states.filter(col(KEY).isNotNull())
        if self.alerts.exists:
            updated = materialize(
                _merge_states_by_key(
                    updated.union(self.requests.matching(updated, KEY))
                )
            )
            months = {
                m for m in self.deadlines.partitions if first_month <= m <= last_month
            }
            expired_deadlines = self.deadlines.read(months).filter(
                col("deadline").between(previous_clock, clock)
            )
            expired_requests = self.requests.matching(expired_deadlines, KEY)
            candidates = materialize(
                updated.union(expired_requests.join(updated, KEY, "left_anti"))
            )
        self.requests.upsert(updated, KEY)

        # Duplicate or stale deadline entries are harmless: alerts derive from the request state.
        not_settled_in_time = col("settled_at").isNull() | (
            col("settled_at") >= deadline
        )
        self.deadlines.append(
            updated.filter((deadline > clock) & not_settled_in_time).select(
                KEY, deadline
            )
        )
        overdue = candidates.filter((deadline <= clock) & not_settled_in_time)
        alert_rows = overdue.select(KEY, "first.agencia", deadline, "settled_at")
        self.alerts.upsert(alert_rows, KEY, outdated=updated, clock=clock_micros)

    def read(self) -> DataFrame:
        return self.alerts.read()


def _merge_states_by_key(states: DataFrame) -> DataFrame:
    return states.groupBy(KEY).agg(
        F.min("first").alias("first"),
        F.min("settled_at").alias("settled_at"),
        F.max("last_seen").alias("last_seen"),
    )


def _timestamp(micros: int | None) -> Column:
    return timestamp_micros(lit(micros).cast("bigint"))
