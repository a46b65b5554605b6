"""Tables maintained incrementally from the feed of refetched records.

Every stored row carries its version and is overwritten only by a newer one, so batches may be
split, reordered or replayed, and an interrupted run can be completed by rerunning it.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, date_format, lit, when

from civiclake import labels
from civiclake.functions.aggregates import sum_if
from civiclake.functions.times import truncate_to_month
from civiclake.jobs.merging import (
    append_new_deliveries,
    build_fact_versions,
    get_baseline_records,
    get_newer_versions,
)
from civiclake.operators.reports import TOTAL_COLUMN
from civiclake.operators.versions import (
    VERSION_COLUMNS,
    filter_valid_keys,
    keyless,
    get_latest_versions,
)
from civiclake.schema import KEY, LANDING_COLUMNS
from civiclake.session import run_in_parallel, tuned
from civiclake.sources.table import KeyRanges, Table, partition_by_month

# Landing columns required to build the agency report and the fact rows.
_REPORT_INPUTS = ("unique_key", "created_date", "closed_date", "agency", "status")
_FACT_INPUTS = (
    *_REPORT_INPUTS,
    "agency_name",
    "complaint_type",
    "borough",
    "open_data_channel_type",
)


class RequestStore:
    """The latest landing record for each key, stored under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, f"{path}/requests", KeyRanges(KEY))
        self.quarantine = Table(spark, f"{path}/quarantine")

    def seed(self, landing: DataFrame) -> "RequestStore":
        """Initialize the table from the landing records if it does not exist yet."""
        if not self.table.exists:
            with tuned(self.table.spark):
                self.table.replace(
                    get_baseline_records(landing).withColumn("action", lit("kept"))
                )
        return self

    def merge(self, updates: DataFrame) -> "RequestStore":
        """Upsert a batch of updates, quarantining records without a valid key."""
        with tuned(self.table.spark):
            run_in_parallel(
                self.table.spark,
                lambda: self._upsert(
                    filter_valid_keys(updates).selectExpr(
                        KEY, *VERSION_COLUMNS, *LANDING_COLUMNS
                    )
                ),
                lambda: append_new_deliveries(self.quarantine, keyless(updates)),
            )
        return self

    def read(self) -> DataFrame:
        """Return each record with its `update_id` and `action` (`kept`, `updated` or `inserted`).

        A `kept` record is unchanged since the initial load.
        """
        return self.table.read().selectExpr(
            KEY, "action", "update_id", *LANDING_COLUMNS
        )

    def _upsert(self, versions: DataFrame) -> None:
        existing = self.table.matching(versions, KEY)
        action = when(col("old.action") != "inserted", "updated").otherwise("inserted")
        changes = get_newer_versions(versions, existing, ["action"]).withColumn(
            "action", action
        )
        self.table.upsert(changes.drop("old"), KEY)


class MonthlyFacts:
    """The latest fact row for each key, stored at `path` and partitioned by creation month.

    The table properties track `applied_through`, the latest fetch time applied, and `rewritten`,
    the month partitions rewritten by the last change.
    """

    def __init__(self, spark: SparkSession, path: str, as_of: datetime):
        self.table = Table(spark, path, partition_by_month("data_criacao"))
        self.as_of = as_of

    def rebuild(self, landing: DataFrame, updates: DataFrame) -> "MonthlyFacts":
        """Rebuild the table from the landing records and all updates to date."""
        records = get_baseline_records(landing, _FACT_INPUTS)
        records = records.unionByName(updates, allowMissingColumns=True)
        facts = get_latest_versions(build_fact_versions(records, self.as_of))
        self.table.replace(
            facts, applied_through=_get_latest_fetch_time(updates), rewritten=[]
        )
        return self

    def refresh(self, updates: DataFrame) -> "MonthlyFacts":
        """Upsert updates, rewriting only the old and new partitions of changed requests."""
        versions = build_fact_versions(updates, self.as_of)
        # The month cannot be derived from the key, so every partition must be scanned.
        existing = self.table.read().join(
            versions.select(KEY).distinct(), KEY, "left_semi"
        )
        changes = get_newer_versions(versions, existing, ["data_criacao"])
        new_rows = changes.drop("old")
        old_rows = changes.filter(col("old").isNotNull()).select(
            KEY, "old.data_criacao"
        )
        if months := self.table.partitions_of(
            old_rows.union(new_rows.select(KEY, "data_criacao"))
        ):
            watermark = max(
                _get_latest_fetch_time(changes),
                self.table.properties["applied_through"],
            )
            self.table.upsert(
                new_rows,
                KEY,
                old_rows,
                applied_through=watermark,
                rewritten=sorted(months),
            )
        return self

    def read(self) -> DataFrame:
        return self.table.read().drop(*VERSION_COLUMNS)

    def compare_with(self, snapshot: DataFrame) -> DataFrame:
        """Compare the table with a snapshot from an earlier `read`.

        Return each month's `rewritten` flag, previous row count and current metrics.
        """
        is_current = col("is_now")
        combined = snapshot.withColumn("is_now", lit(False)).union(
            self.read().withColumn("is_now", lit(True))
        )
        is_slow = col("categoria_tempo_resolucao") == labels.SLOW
        monthly_stats = combined.groupBy(
            truncate_to_month("data_criacao").alias("month_start")
        ).agg(
            count_if(~is_current).alias("rows_before"),
            count_if(is_current).alias("rows_after"),
            count_if(is_current & is_slow).alias("slow_after"),
            sum_if(is_current, "dias_para_resolver").alias("days_after"),
        )
        is_rewritten = partition_by_month("month_start").name.isin(
            self.table.properties["rewritten"]
        )
        return monthly_stats.select(
            "month_start", is_rewritten.alias("rewritten"), *monthly_stats.columns[1:]
        )


class AgencyReport:
    """Per-agency request counts (total, resolved, slow) and total resolution days after each batch.

    Each batch applies the delta between the old and new contributions of the changed requests;
    unchanged requests are not aggregated again.
    """

    _FIGURES = (TOTAL_COLUMN, "resolved", "casos_lentos", "total_days")

    def __init__(self, spark: SparkSession, path: str, as_of: datetime):
        self._contributions = Table(spark, f"{path}/contributions", KeyRanges(KEY))
        self._report = Table(spark, f"{path}/report")
        self.as_of = as_of

    def seed(self, landing: DataFrame) -> "AgencyReport":
        """Aggregate the landing records as batch 0, unless already initialized."""
        if not self._contributions.exists:
            contributions = self._contributions_of(
                get_baseline_records(landing, _REPORT_INPUTS)
            )
            self._contributions.replace(contributions, batch=0)
        if not self._report.exists:
            self._publish(0, self._contributions.read())
        return self

    def apply(self, batch_id: int, updates: DataFrame) -> "AgencyReport":
        """Apply a batch of updates, ignoring batch IDs at or below the last applied one."""
        last_applied = self._contributions.properties["batch"]
        last_published = self._report.properties["batch"]
        if batch_id <= last_applied:
            return self
        if last_published not in (last_applied, batch_id):
            raise ValueError(
                f"batch {last_published} was interrupted and must be applied again first"
            )

        versions = self._contributions_of(updates)
        report_columns = ("agencia", *self._FIGURES)
        existing = self._contributions.matching(versions, KEY)
        changes = get_newer_versions(versions, existing, report_columns)
        # Publish the report first: the upsert overwrites the old contributions it depends on.
        if last_published < batch_id:
            retractions = changes.filter(col("old").isNotNull()).select(
                "old.agencia", *(-col(f"old.{name}") for name in self._FIGURES)
            )
            totals = (
                self.read()
                .filter(col("batch") == last_published)
                .select(*report_columns)
            )
            self._publish(
                batch_id,
                totals.union(retractions).union(changes.select(*report_columns)),
            )
        self._contributions.upsert(changes.drop("old"), KEY, batch=batch_id)
        return self

    def read(self) -> DataFrame:
        """Return the report history, with one snapshot per `batch`."""
        return self._report.read()

    def _contributions_of(self, records: DataFrame) -> DataFrame:
        metrics = (
            lit(1),
            col("status_reclamacao") == labels.RESOLVED,
            col("categoria_tempo_resolucao") == labels.SLOW,
            coalesce("dias_para_resolver", lit(0)),
        )
        return build_fact_versions(records, self.as_of).select(
            KEY,
            *VERSION_COLUMNS,
            "agencia",
            *(
                metric.cast("bigint").alias(name)
                for metric, name in zip(metrics, self._FIGURES, strict=True)
            ),
        )

    def _publish(self, batch_id: int, contributions: DataFrame) -> None:
        totals = contributions.groupBy("agencia").agg(
            *(F.sum(name).alias(name) for name in self._FIGURES)
        )
        batch_column = lit(batch_id).cast("bigint").alias("batch")
        snapshot = totals.filter(col(TOTAL_COLUMN) > 0).select(batch_column, "*")
        self._report.append(snapshot, batch=batch_id)


def _get_latest_fetch_time(versions: DataFrame) -> str:
    """Return the latest fetch time as a sortable ISO 8601 string, or "" if there is none."""
    latest = date_format(F.max("fetched_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return versions.select(latest).first()[0] or ""
