"""Shared scratch storage and a JSON metadata journal with atomic commits.

Paths are resolved through the Hadoop FileSystem API, so any scheme the cluster supports works.
"""

import json
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new path under `spark.checkpoint.dir`, which every executor can reach."""
    return f"{_scratch_root(spark)}/{label}-{unique_name()}"


def unique_name() -> str:
    """Generate a unique folder name."""
    return uuid.uuid4().hex


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to shared scratch storage and read it back, so it is computed only once.

    The copy survives executor loss, and Spark uses its actual size to plan broadcast joins.
    """
    return _written(frame, scratch_folder(frame.sparkSession, "step"))


def materialize_with_count(
    frame: DataFrame, weight: Column | int = 1
) -> tuple[DataFrame, int]:
    """Materialize `frame` and also return the row count, or sum of `weight`, observed on write."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(observation, F.sum(lit(weight)).alias("total"))
    )
    return materialized_df, observation.get["total"] or 0


@contextmanager
def temporary_copy(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize `frame` in a new temporary folder that is deleted on exit."""
    folder = ManagedFolder(
        frame.sparkSession, _scratch_root(frame.sparkSession), "temporary"
    )
    try:
        yield _written(frame, f"{folder.path}/rows")
    finally:
        folder.remove()


class ManagedFolder:
    """A uniquely named folder created by this library, and therefore the only kind it deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{unique_name()}"
        self.path = f"{parent}/{self.name}"
        self._files, self._location = _resolve_hadoop_path(spark, self.path)
        self._files.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._location, True)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` fully qualified with the scheme and authority that Spark resolves for it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the paths matching a glob pattern, in descending order."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return (
        status.getPath().toString()
        for status in reversed(fs.globStatus(hadoop_path) or ())
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move_if_absent(spark: SparkSession, draft: str, final: str) -> bool:
    """Rename `draft` to `final` unless the target exists. Return whether the file was moved."""
    (fs, source), (_, target) = _resolve_hadoop_path(
        spark, draft
    ), _resolve_hadoop_path(spark, final)
    if fs.exists(target):
        return False
    if not fs.rename(source, target):
        raise OSError(f"could not move {draft} to {final}")
    return True


class Journal:
    """A commit log of sequentially numbered JSON documents, with the current one in `latest`.

    Each document is written to a temporary file and then renamed, so readers never see a partial
    write. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self.latest: dict[str, Any] | None = None
        # Versions are contiguous, so binary search finds the latest without a directory listing.
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        self._number = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=self._lacks)
            - 1
        )
        if self._number:
            fs, hadoop_path = _resolve_hadoop_path(spark, self._path(self._number))
            with closing(fs.open(hadoop_path)) as stream:
                self.latest = json.loads(stream.readAllBytes())

    def commit(self, document: dict[str, Any]) -> None:
        """Commit `document` as the next version.

        Fails if another writer has committed since this journal was opened.
        """
        temp_path = f"{self._folder}/{unique_name()}.draft"
        target_path = self._path(self._number + 1)
        fs, hadoop_path = _resolve_hadoop_path(self._spark, temp_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(json.dumps(document, indent=1).encode())
        if not move_if_absent(self._spark, temp_path, target_path):
            raise RuntimeError(f"another writer committed {target_path} first")
        self._number, self.latest = self._number + 1, document

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:010d}.json"

    def _lacks(self, number: int) -> bool:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self._path(number))
        return not fs.exists(hadoop_path)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that the cluster shares"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="civiclake-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{sc.applicationId}"


def _written(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
