"""Readers for extracts: folders with one `<name>.parquet` file or folder per input table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from civiclake.schema import LANDING_COLUMNS, require_columns
from civiclake.session import use_utc

# Required columns for each table in an extract.
TABLES = {
    "service_requests": LANDING_COLUMNS,
    "request_updates": ("update_id", "fetched_at", *LANDING_COLUMNS),
    "landing_files": ("file_name", "content"),
    "backfill_runs": ("run_id", "start_text", "end_text"),
    "page_replies": (
        "reply_id",
        "run_id",
        "load_month",
        "page_offset",
        "page_limit",
        "http_status",
        "body",
    ),
}


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an extract table and validate its columns. Also sets the session time zone to UTC."""
    path = f"{folder}/{table_name}.parquet"
    return _validate_and_cast(use_utc(spark).read.parquet(path), table_name)


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    bytes_per_batch: int | None = 2**40,
) -> DataFrame:
    """Read an extract table as a stream of existing and newly arriving files.

    `bytes_per_batch` caps the micro-batch size, which limits reprocessing after an interruption.
    """
    path = f"{folder}/{table_name}.parquet"
    reader = spark.readStream.schema(use_utc(spark).read.parquet(path).schema)
    if bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # File streams require a directory or a glob; a glob also handles single-file tables.
    return _validate_and_cast(
        reader.parquet(f"{folder}/{{{table_name}.parquet}}"), table_name
    )


def _validate_and_cast(df: DataFrame, table_name: str) -> DataFrame:
    require_columns(df, TABLES[table_name])
    ntz_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    if not ntz_columns:
        return df
    return df.withColumns({name: col(name).cast("timestamp") for name in ntz_columns})
