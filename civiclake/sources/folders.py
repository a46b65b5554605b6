"""Read and write a folder of CSV pages as rows of `file_name` and `content`.

File names are percent-encoded on disk to prevent path traversal and to stop Spark from treating
them as hidden. Each page is stored under its file name or, on storage that only Spark's writer can
access, as the single file in the partition directory `name=<file name>/`.
"""

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    url_encode,
    when,
)

from civiclake.storage import make_folder, materialize, qualify_path

_WHOLE_FILE_OPTIONS = {"wholetext": "true", "recursiveFileLookup": "true"}

# Cases that `url_encode` leaves unescaped or encodes in a form unsuitable for paths.
_EXTRA_ESCAPES = {
    r"\+": "%20",
    r"\*": "%2A",
    r"\A\.": "%2E",
    r"\A_": "%5F",
    r"\A\z": "%",
}


def read_files(spark: SparkSession, folder: str, by: str | None = None) -> DataFrame:
    """Read each non-empty CSV file as one row. Multiline CSV is not splittable anyway.

    If `by` is set, read from `<by>=<number>` subfolders and include that partition column.
    """
    text_df = spark.read.options(**_WHOLE_FILE_OPTIONS).format("text").load(folder)
    return _to_file_rows(text_df, folder, by, col("value").alias("content"))


def stream_files(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the same rows as `read_files`, emitting each file once."""
    reader = spark.readStream.options(
        **_WHOLE_FILE_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    # By default Spark skips late-arriving files with a timestamp a week older than the newest.
    text_df = reader.option("maxFileAge", "36500d").format("text").load(folder)
    return _to_file_rows(text_df, folder, None, col("value").alias("content"))


def list_files(
    spark: SparkSession, folder: str, by: str | None = None, ending: str = ".csv"
) -> DataFrame:
    """List files as `read_files` does, without reading their content."""
    listing_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return _to_file_rows(listing_df, folder, by, ending=ending)


def restore_files(files_df: DataFrame, folder: str, by: str | None = None) -> None:
    """Write files to `folder` from the executors, skipping any that already exist.

    Each file is written atomically. Empty content is written as a single newline, because Spark
    does not list zero-byte files. `by` is the partition column, as in `read_files`.
    """
    spark = files_df.sparkSession
    make_folder(spark, folder)
    content = (
        when(col("content") == "", "\n").otherwise(col("content")).alias("content")
    )
    location = qualify_path(spark, folder)
    if location.startswith("file:"):
        subfolder = concat(lit(f"{by}="), col(by).cast("string")) if by else lit(None)
        path = concat_ws("/", subfolder, _encode_file_name(col("file_name"))).alias(
            "path"
        )
        _write_to_mount(files_df.select(path, content), location.removeprefix("file:"))
        return
    # Spark's writer cannot set file names, and it appends a trailing newline to each file.
    join_keys = [by, "file_name"] if by else ["file_name"]
    missing_df = files_df.join(
        materialize(list_files(spark, folder, by, ending="")), join_keys, "left_anti"
    )
    output_df = missing_df.select(
        *join_keys[:-1], _encode_file_name(col("file_name")).alias("name"), content
    )
    output_df.write.partitionBy(*join_keys[:-1], "name").mode("append").text(folder)


def _write_to_mount(files_df: DataFrame, folder: str) -> None:
    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not os.path.isdir(folder):
            raise FileNotFoundError(f"{folder} is not shared with this executor")
        for batch in batches:
            for path, content in zip(*batch.columns, strict=True):
                target_path = Path(folder, path.as_py())
                if not target_path.exists():
                    target_path.parent.mkdir(exist_ok=True)
                    temp_path = target_path.with_name(f".{uuid.uuid4().hex}.draft")
                    temp_path.write_bytes(content.as_buffer())
                    temp_path.rename(target_path)
        return iter(())

    files_df.mapInArrow(write_files, "nothing string").write.format("noop").mode(
        "append"
    ).save()


def _to_file_rows(
    scan_df: DataFrame,
    folder: str,
    by: str | None,
    *columns: Column,
    ending: str = ".csv",
) -> DataFrame:
    depth = len(
        list(filter(None, qualify_path(scan_df.sparkSession, folder).split("/")))
    )
    partition_pattern = f"{by}=(-?[0-9]+)/" if by else "()"
    path_pattern = rf"\A(?:[^/]+/+){{{depth}}}{partition_pattern}(?:name=([^/]+)/part-[^/]+|([^/]+))\z"
    partition_value, name_from_folder, name_from_file = (
        regexp_extract("_metadata.file_path", path_pattern, group)
        for group in (1, 2, 3)
    )
    # Spark reports paths percent-encoded, and partition values have an extra layer of encoding.
    file_name = _decode_file_name(
        _decode_file_name(concat(_decode_file_name(name_from_folder), name_from_file))
    )
    partition_columns = [partition_value.try_cast("bigint").alias(by)] if by else []
    matched_df = scan_df.filter(
        concat(name_from_folder, name_from_file).like(f"%{ending or '_'}")
    )
    return matched_df.select(*partition_columns, file_name.alias("file_name"), *columns)


def _encode_file_name(name: Column) -> Column:
    encoded = url_encode(name)
    for pattern, replacement in _EXTRA_ESCAPES.items():
        encoded = regexp_replace(encoded, pattern, replacement)
    return encoded


def _decode_file_name(name: Column) -> Column:
    """Percent-decode a name, preserving `+` and any `%` not followed by two hex digits."""
    escaped = regexp_replace(name, r"%(?!\p{XDigit}{2})", "%25")
    return url_decode(replace(escaped, lit("+"), lit("%2B")))
