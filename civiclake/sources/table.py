"""Internal copy-on-write tables for incremental jobs, with atomic appends and upserts.

Each write goes to a new folder, and a journal entry then commits the table's folder list together
with the job's progress. An interrupted job leaves the previous version intact. Data is never
deleted here: `Table.superseded_folders` lists the folders eligible for cleanup. See
`sources.published` for tables exposed to downstream consumers.
"""

from bisect import bisect_right
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    date_format,
    get,
    lit,
    split,
    when,
)
from pyspark.sql.types import StructType

from civiclake.algorithms.joins import lookup_join
from civiclake.storage import Journal, glob_paths, stored_bytes, unique_name

# Maximum number of changed keys that an upsert broadcasts per batch.
BROADCAST_KEYS = 2_000_000
# An append triggers compaction of any partition with more than this many folders.
MAX_FOLDERS = 16

_MIN_KEY = -(2**63)


@dataclass(frozen=True)
class Partitioning:
    """Expression-based partitioning, where each partition is read and rewritten independently.

    `name` is the partition expression. It must be non-null and path-safe, with at most thousands
    of distinct values. `clustered` rebalances rows by partition to write a few large files;
    disable it if the input is already clustered.
    """

    name: Column
    clustered: bool = True

    def naming(
        self, existing_partitions: Collection[str], rewrite_df: DataFrame | None = None
    ) -> Column:
        """Return the expression that assigns each row to a partition.

        `rewrite_df`, if given, contains all rows of the partitions about to be rewritten.
        """
        return self.name


@dataclass(frozen=True)
class KeyRanges:
    """Range partitioning on a non-null integer key, with partitions named by their lower bound.

    Bounds adapt to the key distribution. A table starts with at least `first_ranges` ranges, and a
    range that exceeds `max_rows` is split on its next rewrite. This bounds the number of rows
    rewritten per affected range, regardless of table size.
    """

    key: str
    max_rows: int = 1_000_000
    first_ranges: int = 8
    clustered = True

    def naming(
        self, existing_partitions: Collection[str], rewrite_df: DataFrame | None = None
    ) -> Column:
        """See `Partitioning.naming`."""
        bounds = sorted({_MIN_KEY, *map(int, existing_partitions)})
        if rewrite_df is None:
            return self._range(bounds)
        keys_df = rewrite_df.select(self.key, self._range(bounds).alias("range"))
        range_sizes = keys_df.groupBy("range").count().collect()
        ranges_to_split = {
            name: size
            for name, size in range_sizes
            if size > self.max_rows or not existing_partitions
        }
        if not ranges_to_split:
            return self._range(bounds)
        num_splits = max(
            2 * sum(ranges_to_split.values()) // self.max_rows,
            2 if existing_partitions else self.first_ranges,
        )
        probabilities = [i / num_splits for i in range(1, num_splits)]
        split_keys_df = keys_df.filter(col("range").isin(*ranges_to_split))
        quantiles = split_keys_df.approxQuantile(
            self.key, probabilities, 0.1 / num_splits
        )
        new_bounds = (min(int(quantile), 2**63 - 1) for quantile in quantiles)
        # Quantiles are doubles, so drop any bound rounded into a range that is not being split.
        new_bounds = {
            bound
            for bound in new_bounds
            if str(bounds[bisect_right(bounds, bound) - 1]) in ranges_to_split
        }
        return self._range(sorted({*bounds, *new_bounds}))

    def _range(self, bounds: list[int]) -> Column:
        """Return the largest bound <= the row's key, using binary search on a constant array."""
        bounds_array = split(lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
        steps = lit([2**bit for bit in reversed(range(len(bounds).bit_length()))])

        def advance_index(index: Column, step: Column) -> Column:
            return when(
                get(bounds_array, index + step) <= col(self.key), index + step
            ).otherwise(index)

        return bounds_array[aggregate(steps, lit(0), advance_index)].cast("string")


def partition_by_month(timestamp: Column | str) -> Partitioning:
    """Partition by calendar month, with a separate partition for null timestamps."""
    return Partitioning(coalesce(date_format(timestamp, "yyyy-MM"), lit("undated")))


class Table:
    """A versioned Parquet table stored at `path`.

    Extra keyword arguments to the write methods are committed atomically with the data as table
    `properties`, which jobs use to checkpoint their progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning | KeyRanges | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._partitioning = partitioning or Partitioning(lit("all"), clustered=False)
        self._journal = Journal(spark, f"{self.path}/_versions")

    @property
    def exists(self) -> bool:
        return self._journal.latest is not None

    @property
    def properties(self) -> dict[str, Any]:
        return self._version["properties"]

    @property
    def partitions(self) -> list[str]:
        """The names of the non-empty partitions."""
        return list(self._version["partitions"])

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the current version's Parquet folders, optionally limited to `partitions`."""
        return [
            f"{self.path}/{folder}"
            for name, folders in self._version["partitions"].items()
            if partitions is None or name in partitions
            for folder in folders
        ]

    def superseded_folders(self) -> list[str]:
        """Return folders not used by the current version, safe to delete while no job runs."""
        active_folders = {folder.rpartition("/data/")[2] for folder in self.folders()}
        all_folders = glob_paths(self.spark, f"{self.path}/data/*/part=*")
        return [
            folder
            for folder in all_folders
            if folder.rpartition("/data/")[2] not in active_folders
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, which remains valid after later writes."""
        return self.spark.read.schema(self._schema).parquet(*self.folders(partitions))

    def replace(self, df: DataFrame, **properties: Any) -> "Table":
        """Overwrite the table with `df`."""
        partition_expr = self._partitioning.naming([], df)
        return self._commit(
            df.schema, self._write(self._placed(df, partition_expr)), properties
        )

    def append(
        self, df: DataFrame, replacing: Collection[str] = (), **properties: Any
    ) -> "Table":
        """Append `df`, overwriting the partitions listed in `replacing`."""
        if not self.exists:
            return self.replace(df, **properties)
        partitions = self._partitions_but(replacing)
        partitioned_df = self._placed(df.to(self._schema), self._partition_name)
        for name, folders in self._write(partitioned_df).items():
            partitions[name] = partitions.get(name, []) + folders
        self._commit(self._schema, partitions, properties)
        to_compact = [
            name for name, folders in partitions.items() if len(folders) > MAX_FOLDERS
        ]
        return self.compact(to_compact, spared=MAX_FOLDERS // 2) if to_compact else self

    def upsert(
        self,
        updates_df: DataFrame,
        key: str,
        outdated: DataFrame | None = None,
        **properties: Any,
    ) -> "Table":
        """Insert the rows of `updates_df`, replacing existing rows with the same `key`.

        Only the partitions of `updates_df` and `outdated` are rewritten. `outdated` identifies, by
        key and partition columns, existing rows that are deleted or move to another partition.
        Both DataFrames are read more than once, so materialize them first. Large upserts are
        written in batches of partitions and committed atomically.
        """
        if not self.partitions:
            return self.replace(updates_df, **properties)
        key_and_partition = (key, self._partition_name.alias("part"))
        changed_keys_df = updates_df.select(*key_and_partition)
        if outdated is not None:
            changed_keys_df = changed_keys_df.union(outdated.select(*key_and_partition))
        change_counts = dict(changed_keys_df.groupBy("part").count().collect())
        partitions = self._partitions_but(change_counts)
        updates_df = updates_df.to(self._schema)
        for batch_partitions in _batch_by_size(change_counts, BROADCAST_KEYS):
            batch_df = updates_df.filter(self._partition_name.isin(batch_partitions))
            keys_df = changed_keys_df.filter(col("part").isin(batch_partitions)).select(
                key
            )
            can_broadcast = (
                sum(map(change_counts.get, batch_partitions)) <= BROADCAST_KEYS
            )
            unchanged_df = self.read(batch_partitions).join(
                broadcast(keys_df) if can_broadcast else keys_df, key, "anti"
            )
            partition_expr = self._partitioning.naming(
                self.partitions, batch_df.unionByName(unchanged_df)
            )
            if can_broadcast:
                # Rewrite the unchanged rows without a shuffle.
                merged_df = self._placed(batch_df, partition_expr).unionByName(
                    unchanged_df.withColumn("part", partition_expr)
                )
            else:
                merged_df = self._placed(
                    batch_df.unionByName(unchanged_df), partition_expr
                )
            partitions |= self._write(merged_df)
        return self._commit(self._schema, partitions, properties)

    def compact(
        self, partitions: Collection[str] | None = None, spared: int = 0
    ) -> "Table":
        """Compact each partition's appended folders into one folder with a few large files.

        The `spared` largest folders are skipped to limit write amplification. Key ranges are
        bounded in size and always rewritten in full, which also allows them to split.
        """
        if isinstance(self._partitioning, KeyRanges):
            spared = 0
        partition_folders = self._partitions_but(())
        paths_to_compact = []
        for name in self.partitions if partitions is None else partitions:
            sizes = {
                f: stored_bytes(self.spark, f"{self.path}/{f}")
                for f in partition_folders[name]
            }
            folders_by_size = sorted(sizes, key=sizes.get, reverse=True)
            partition_folders[name] = folders_by_size[:spared]
            paths_to_compact += [
                f"{self.path}/{folder}" for folder in folders_by_size[spared:]
            ]
        df = self.spark.read.schema(self._schema).parquet(*paths_to_compact)
        partitioned_df = df.withColumn(
            "part", self._partitioning.naming(self.partitions, df)
        )
        for name, folders in self._write(
            partitioned_df.hint("rebalance", "part")
        ).items():
            partition_folders[name] = partition_folders.get(name, []) + folders
        return self._commit(
            self._schema, {name: f for name, f in partition_folders.items() if f}, {}
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the partitions that `df` would be written to."""
        return {row[0] for row in df.select(self._partition_name).distinct().collect()}

    def matching(self, df: DataFrame, key: str) -> DataFrame:
        """Return existing rows whose `key` is in `df`. The table must be partitioned by `key`."""
        existing_df = self.read(self.partitions_of(df))
        return lookup_join(existing_df, df.select(key).distinct(), [key], "left_semi")

    @property
    def _version(self) -> dict[str, Any]:
        return self._journal.latest or {"partitions": {}, "properties": {}}

    @property
    def _schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        return StructType.fromJson(self._version["schema"])

    @property
    def _partition_name(self) -> Column:
        return self._partitioning.naming(self.partitions)

    def _partitions_but(self, excluded: Collection[str]) -> dict[str, list[str]]:
        return {
            name: f
            for name, f in self._version["partitions"].items()
            if name not in excluded
        }

    def _placed(self, df: DataFrame, partition_expr: Column) -> DataFrame:
        """Add the `part` column. If clustered, rebalance to split large partitions across tasks."""
        partitioned_df = df.withColumn("part", partition_expr)
        return (
            partitioned_df.hint("rebalance", "part")
            if self._partitioning.clustered
            else partitioned_df
        )

    def _write(self, partitioned_df: DataFrame) -> dict[str, list[str]]:
        folder = f"data/{unique_name()}"
        partitioned_df.write.partitionBy("part").parquet(f"{self.path}/{folder}")
        partition_paths = glob_paths(self.spark, f"{self.path}/{folder}/part=*")
        partition_names = sorted(
            path.rpartition("/part=")[2] for path in partition_paths
        )
        return {name: [f"{folder}/part={name}"] for name in partition_names}

    def _commit(
        self,
        schema: StructType,
        partitions: dict[str, list[str]],
        properties: dict[str, Any],
    ) -> "Table":
        manifest = {
            "schema": schema.toNullable().jsonValue(),
            "partitions": partitions,
            "properties": self.properties | properties,
        }
        if manifest != self._journal.latest:
            self._journal.commit(manifest)
        return self


def _batch_by_size(sizes: Mapping[str, int], max_size: int) -> Iterator[list[str]]:
    """Yield batches of names with total size up to `max_size`, then one of all oversized items."""
    batch, batch_size = [], 0
    for name in sorted(name for name in sizes if sizes[name] <= max_size):
        if batch_size + sizes[name] > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(name)
        batch_size += sizes[name]
    yield from filter(None, (batch, [name for name in sizes if sizes[name] > max_size]))
