"""Tables for downstream consumers: plain Parquet folders registered in Spark's session catalog.

An in-place overwrite deletes before it writes and cannot read from the table it replaces. Instead,
each version is written to a new folder, `<path>/version=<n>`, and a single `ALTER TABLE` switches
the location. Consumers need only the table name, or the latest folder with a `_SUCCESS` marker.
"""

import re
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from civiclake.storage import glob_paths, qualify_path


class PublishedTable:
    """A versioned table at `path`, registered as `name` (by default, `default_table_name`)."""

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self.name = name or default_table_name(spark, path)
        # Re-register existing data: without a metastore, catalog entries last only one session.
        if not self.exists and (completed_versions := self._versions("_SUCCESS")):
            folder = self._folder(completed_versions[-1])
            point_table_at(spark, self.name, folder, spark.read.parquet(folder).schema)

    @property
    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the current snapshot, which remains valid if the table is later replaced."""
        return self.spark.table(self.name)

    def replace(self, df: DataFrame) -> "PublishedTable":
        """Overwrite the table with `df`. An interruption leaves the previous version intact."""
        folder = self._folder(max(self._versions(), default=0) + 1)
        df.write.parquet(folder)
        point_table_at(self.spark, self.name, folder, df.schema)
        return self

    def add_column(self, name: str, kind: DataType) -> "PublishedTable":
        """Add a nullable column if missing. Only metadata changes; existing rows return null."""
        if name not in self.read().columns:
            column_ddl = StructType().add(name, kind).toDDL()
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({column_ddl})")
        return self

    def superseded_folders(self) -> list[str]:
        """Return the folders older than the last two completed versions.

        They are safe to delete while no job runs.
        """
        min_retained_version = min(self._versions("_SUCCESS")[-2:], default=0)
        return [
            self._folder(version)
            for version in self._versions()
            if version < min_retained_version
        ]

    def _folder(self, number: int) -> str:
        return f"{self.path}/version={number}"

    def _versions(self, marker_file: str = "") -> list[int]:
        paths = glob_paths(self.spark, f"{self.path}/version=*/{marker_file}")
        return sorted(
            int(path.rpartition("/version=")[2].partition("/")[0]) for path in paths
        )


def default_table_name(spark: SparkSession, path: str) -> str:
    """Build a catalog table name from the sanitized folder name and a hash of the full path."""
    path = qualify_path(spark, path)
    stem = re.sub(r"[^a-z0-9]+", "_", path.rpartition("/")[2].lower())
    return f"{stem[:64]}_t{sha256(path.encode()).hexdigest()[:10]}"


def point_table_at(
    spark: SparkSession, name: str, folder: str, schema: StructType
) -> None:
    """Register a Parquet folder as external table `name`, atomically if the schema is unchanged."""
    location = _sql_string_literal(qualify_path(spark, folder))
    nullable_schema = schema.toNullable()
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and was not published by this library")
        if spark.table(name).schema.simpleString() == nullable_schema.simpleString():
            spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
            return
        # Dropping an external table does not delete its data files.
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE {name} ({nullable_schema.toDDL()}) USING parquet LOCATION {location}"
    )


def create_database(spark: SparkSession, name: str, path: str) -> None:
    """Create a database located at `path` if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_sql_string_literal(qualify_path(spark, path))}"
    )


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
