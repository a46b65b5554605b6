"""Validated, versioned releases of the trusted tables for SQL-only consumers."""

from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from civiclake.jobs.warehouse import ReconciliationError
from civiclake.operators import layers, reports
from civiclake.operators.reports import TOTAL_COLUMN
from civiclake.schema import KEY
from civiclake.session import run_in_parallel, tuned
from civiclake.sources.published import (
    create_database,
    default_table_name,
    point_table_at,
)
from civiclake.storage import (
    Journal,
    ManagedFolder,
    materialize,
    glob_paths,
    temporary_copy,
)

# Maps each report in a release to its first key column and its count column.
REPORTS = {
    "count_by_type": ("tipo_reclamacao", TOTAL_COLUMN),
    "count_by_borough": ("bairro", TOTAL_COLUMN),
    "count_by_status": ("status_reclamacao", "total"),
    "count_by_agency": ("agencia", TOTAL_COLUMN),
    "agency_volume_and_time": ("agencia", TOTAL_COLUMN),
    "agency_slow_cases": ("agencia", "casos_lentos"),
}
TABLES = ("resolution_table", "fact_table", *REPORTS)

# Staging columns required to build the tables. They are cleaned once and stored for reuse.
_STAGING_COLUMNS = (
    KEY,
    *reports.AGENCY_COLUMNS,
    "bairro",
    "tipo_reclamacao",
    "status_analise",
    "data_criacao",
    "data_fechamento",
    layers.CHANNEL,
)
_RECONCILED_REPORTS = ("count_by_borough", "count_by_status", "count_by_agency")
_MEAN_RESOLUTION_COLUMN = "tempo_medio_resolucao_dias"


class Releases:
    """Releases stored under `path`, each a folder of plain Parquet tables identified by a label.

    The current release's tables are registered as `<database>.<table>` in the session catalog. The
    previous release is retained for rollback.
    """

    def __init__(self, spark: SparkSession, path: str, database: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.database = database or default_table_name(spark, path)
        self._journal = Journal(spark, f"{self.path}/_releases")
        self._made: dict[str, ManagedFolder] = {}

    @property
    def labels(self) -> list[str]:
        """The labels of the current and previous releases, in that order."""
        return list(self._kept)

    def publish(self, label: str, landing: DataFrame, as_of: datetime) -> "Releases":
        """Build a release from landing records, validate it, and promote it to current.

        A release that fails validation is not published. A retained label is not rebuilt, so
        rerunning an interrupted publish only finishes pointing the catalog at the current release.
        """
        if label not in self._kept:
            folder = ManagedFolder(self.spark, self.path, "release")
            self._made[folder.name] = folder
            staging = layers.landing_to_staging(landing).select(*_STAGING_COLUMNS)
            with tuned(self.spark), temporary_copy(staging) as staging_copy:
                self._build(folder.path, staging_copy, as_of)
            self._check(folder.path)
            self._journal.commit(dict([(label, folder.name), *self._kept.items()][:2]))
        self._point_at_current()
        for name in self._made.keys() - self._kept.values():
            self._made.pop(name).remove()
        return self

    def make_current(self, label: str) -> "Releases":
        """Promote one of the two retained releases; the other becomes the previous release."""
        self._journal.commit({label: self._kept[label]} | self._kept)
        self._point_at_current()
        return self

    def read(self, label: str, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{self._kept[label]}/{table}")

    def changes(self, old_label: str, new_label: str) -> DataFrame:
        """Return the report rows added, removed or changed between two releases."""

        def read_metrics(label: str, suffix: str, table: str) -> DataFrame:
            report, (key_column, count_column) = self.read(label, table), REPORTS[table]
            agency_name, mean_days = (
                col(column) if column in report.columns else lit(None)
                for column in ("nome_agencia", _MEAN_RESOLUTION_COLUMN)
            )
            return report.select(
                lit(table).alias("table_name"),
                col(key_column).alias("group_value"),
                agency_name.cast("string").alias("nome_agencia"),
                col(count_column).alias(f"count_{suffix}"),
                mean_days.cast("double").alias(f"mean_{suffix}"),
            )

        sides = (old_label, "before"), (new_label, "after")
        metric_dfs = run_in_parallel(
            self.spark, *(partial(read_metrics, *s, t) for s in sides for t in REPORTS)
        )
        key_columns = ("table_name", "group_value", "nome_agencia")
        metric_columns = ("count_before", "count_after", "mean_before", "mean_after")
        old_count, new_count, old_mean, new_mean = map(col, metric_columns)
        change_type = (
            when(old_count.isNull(), "added")
            .when(new_count.isNull(), "removed")
            .otherwise("changed")
        )
        return (
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs)
            .groupBy(*key_columns)
            .agg(*(F.max(name).alias(name) for name in metric_columns))
            .filter(~(old_count.eqNullSafe(new_count) & old_mean.eqNullSafe(new_mean)))
            .select(*key_columns, change_type.alias("change"), *metric_columns)
            .fillna(0, metric_columns[:2])
        )

    def superseded_folders(self) -> list[str]:
        """List expired or incomplete release folders left by earlier runs.

        They are safe to delete while no job is running. Releases built by this instance are
        deleted automatically once they are no longer retained.
        """
        folders = glob_paths(self.spark, f"{self.path}/release-*")
        return [
            path
            for path in folders
            if path.rpartition("/")[2] not in self._kept.values()
        ]

    @property
    def _kept(self) -> dict[str, str]:
        return self._journal.latest or {}

    def _build(self, folder: str, staging: DataFrame, as_of: datetime) -> None:
        def write_table(name: str, build: Callable[[], DataFrame]) -> None:
            build().write.parquet(f"{folder}/{name}")

        resolution = layers.build_resolution_table(staging, as_of)
        totals = materialize(reports.agency_totals(resolution, staging))
        builders = {
            "resolution_table": lambda: resolution,
            "fact_table": lambda: layers.fact_table(staging, as_of),
            "count_by_type": lambda: reports.count_by_type(staging),
            "count_by_borough": lambda: reports.count_by_borough(staging),
            "count_by_status": lambda: reports.count_by_status(staging),
            "count_by_agency": lambda: reports.count_by_agency(staging),
            "agency_volume_and_time": lambda: reports.agency_volume_and_time(totals),
            "agency_slow_cases": lambda: reports.agency_slow_cases(totals),
        }
        run_in_parallel(
            self.spark, *(partial(write_table, *item) for item in builders.items())
        )

    def _check(self, folder: str) -> None:
        fact_count = self.spark.read.parquet(f"{folder}/fact_table").count()
        for table in _RECONCILED_REPORTS:
            report = self.spark.read.parquet(f"{folder}/{table}")
            total = report.select(F.sum(REPORTS[table][1])).first()[0] or 0
            if total != fact_count:
                raise ReconciliationError(
                    f"{table} counts {total} requests, but the fact table has {fact_count}"
                )

    def _point_at_current(self) -> None:
        create_database(self.spark, self.database, self.path)
        current_label = self.labels[0]

        def register_table(table: str) -> None:
            folder = f"{self.path}/{self._kept[current_label]}"
            schema = self.read(current_label, table).schema
            point_table_at(
                self.spark, f"{self.database}.{table}", f"{folder}/{table}", schema
            )

        run_in_parallel(
            self.spark, *(partial(register_table, table) for table in TABLES)
        )
