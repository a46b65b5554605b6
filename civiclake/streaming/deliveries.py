"""Streaming jobs over the raw feed of refetched records, which has late and duplicate deliveries."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, timestamp_micros, unix_micros

from civiclake.algorithms import ordered
from civiclake.functions.times import HOUR, elapsed_micros
from civiclake.jobs.merging import (
    append_new_deliveries,
    build_fact_versions,
    get_newer_versions,
)
from civiclake.operators.versions import (
    VERSION_COLUMNS,
    keyless,
    get_latest_versions,
    request_key,
)
from civiclake.schema import KEY
from civiclake.session import run_in_parallel
from civiclake.sources.table import KeyRanges, Table
from civiclake.storage import materialize
from civiclake.streaming.job import StreamJob

FEED_ORDER = ordered.RangePartitionedWindow(keys=(), order=("update_id",))


class DeliveryLog(StreamJob):
    """Maintains a deduplicated log of deliveries, no matter how late a duplicate arrives."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.log = self.table("log", KeyRanges("update_id"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        append_new_deliveries(self.log, batch)

    def read(self) -> DataFrame:
        return self.log.read()


class LateDeliveries(StreamJob):
    """Routes each delivery to the `on_time` or `late` table.

    A delivery is late if it was fetched more than `hours` before its `high_mark`, the latest fetch
    time among all smaller ids. New ids must increase across batches but may be unordered within
    one. A backlog is routed in id ranges of about `range_rows` deliveries, each committed
    separately so that progress survives a restart.
    """

    def __init__(
        self, spark: SparkSession, path: str, hours: int = 168, range_rows: int = 10**9
    ):
        super().__init__(spark, path)
        self.on_time = self.table("on_time")
        self.late = self.table("late")
        self._allowance = hours * HOUR
        self._range_rows = range_rows

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.on_time.exists:
            self._require_repeats(batch.filter(~_is_after_last_routed(self.on_time)))
        new_deliveries = batch.filter(_is_after_last_routed(self.on_time))
        num_ranges = new_deliveries.count() // self._range_rows + 1
        probabilities = [i / num_ranges for i in range(1, num_ranges)]
        for upper_bound in probabilities and new_deliveries.approxQuantile(
            "update_id", probabilities, 0.1 / num_ranges
        ):
            self._route(
                batch.filter(col("update_id") < lit(upper_bound).try_cast("bigint"))
            )
        self._route(batch)

    def read(self) -> DataFrame:
        """Return the late deliveries."""
        key = request_key().alias(KEY)
        return self.late.read().select("update_id", key, "fetched_at", "high_mark")

    def _route(self, candidates: DataFrame) -> None:
        deliveries = materialize(
            candidates.filter(_is_after_last_routed(self.on_time)).distinct()
        )
        previous_mark_micros = lit(self.on_time.properties.get("high_mark")).cast(
            "bigint"
        )
        previous_mark = timestamp_micros(previous_mark_micros)
        feed = FEED_ORDER.prepare(deliveries.select(*VERSION_COLUMNS))
        late_deliveries = materialize(
            FEED_ORDER.scan(feed, high_mark=ordered.preceding_max_scan("fetched_at"))
            .withColumn("high_mark", greatest("high_mark", previous_mark))
            .filter(elapsed_micros("fetched_at", "high_mark") > self._allowance)
            .select("update_id", "high_mark")
        )
        max_id, high_mark_micros = deliveries.select(
            F.max("update_id"),
            unix_micros(greatest(F.max("fetched_at"), previous_mark)),
        ).first()

        def append_new_rows(table: Table, df: DataFrame) -> None:
            ids = {max_id, table.properties.get("last_id")} - {None}
            new_rows = df.filter(_is_after_last_routed(table))
            table.append(
                new_rows, last_id=max(ids, default=None), high_mark=high_mark_micros
            )

        # `on_time` is written last, so its properties record the feed's committed progress.
        append_new_rows(self.late, deliveries.join(late_deliveries, "update_id"))
        append_new_rows(
            self.on_time, deliveries.join(late_deliveries, "update_id", "left_anti")
        )

    def _require_repeats(self, deliveries: DataFrame) -> None:
        min_id = deliveries.select(F.min("update_id")).first()[0]
        if min_id is None:
            return
        routed_ids = (
            self.on_time.read()
            .select("update_id")
            .union(self.late.read().select("update_id"))
        )
        unseen_ids = deliveries.select("update_id").subtract(
            routed_ids.filter(col("update_id") >= min_id)
        )
        if out_of_order := unseen_ids.first():
            raise ValueError(
                f"delivery {out_of_order.update_id} first arrived after greater ids"
            )


class CurrentFacts(StreamJob):
    """Upserts the latest fact row for each key; an older version never overwrites a newer one."""

    def __init__(self, spark: SparkSession, path: str, as_of: datetime | None = None):
        """Closing times are validated against `as_of`, or each batch's processing time if unset."""
        super().__init__(spark, path)
        self.facts = self.table("facts", KeyRanges(KEY))
        self.quarantine = self.table("quarantine")
        self._as_of = as_of

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        run_in_parallel(
            self.spark,
            lambda: self._merge(
                build_fact_versions(batch, self._as_of or datetime.now(UTC))
            ),
            lambda: append_new_deliveries(self.quarantine, keyless(batch)),
        )

    def read(self) -> DataFrame:
        return self.facts.read().drop(*VERSION_COLUMNS)

    def _merge(self, versions: DataFrame) -> None:
        if self.facts.exists:
            existing_facts = self.facts.matching(versions, KEY)
            self.facts.upsert(
                get_newer_versions(versions, existing_facts).drop("old"), KEY
            )
        else:
            self.facts.upsert(get_latest_versions(versions), KEY)


def _is_after_last_routed(table: Table) -> Column:
    """Return a predicate for deliveries with an id above the table's recorded `last_id`, if any."""
    last_id = table.properties.get("last_id")
    return lit(True) if last_id is None else col("update_id") > last_id
