"""Helpers for idempotently merging batches of updates into stored tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from civiclake.operators.layers import CHANNEL, build_fact_rows, landing_to_staging
from civiclake.operators.versions import (
    VERSION_COLUMNS,
    get_latest_records,
    get_latest_versions,
)
from civiclake.schema import KEY, LANDING_COLUMNS
from civiclake.sources.table import Table
from civiclake.storage import materialize, materialize_with_count


def get_baseline_records(
    landing: DataFrame, columns: Sequence[str] = LANDING_COLUMNS
) -> DataFrame:
    """Return the latest landing record per key, with a null version that any update supersedes."""
    null_version = {
        "fetched_at": lit(None).cast("timestamp"),
        "update_id": lit(None).cast("bigint"),
    }
    return get_latest_records(landing, columns).drop("copies").withColumns(null_version)


def build_fact_versions(records: DataFrame, as_of: datetime) -> DataFrame:
    """Derive the twelve fact columns and the version row by row, dropping null keys."""
    facts = build_fact_rows(
        landing_to_staging(records, *VERSION_COLUMNS), as_of, CHANNEL, *VERSION_COLUMNS
    )
    return facts.filter(col(KEY).isNotNull())


def get_newer_versions(
    versions: DataFrame, existing: DataFrame, old_columns: Sequence[str] = ()
) -> DataFrame:
    """Materialize and return each key's latest version if it is newer than the existing row.

    The `old` struct holds the existing row's version and `old_columns`, and is null for a new key.
    """
    old_rows = existing.select(KEY, struct(*VERSION_COLUMNS, *old_columns).alias("old"))
    is_newer = struct(*VERSION_COLUMNS) > struct(
        *(f"old.{name}" for name in VERSION_COLUMNS)
    )
    return materialize(
        get_latest_versions(versions).join(old_rows, KEY, "left").filter(is_newer)
    )


def append_new_deliveries(log_table: Table, deliveries: DataFrame) -> None:
    """Deduplicate deliveries and append those whose `update_id` is not yet in the log.

    If the log is partitioned by `update_id`, only the partitions covering the batch's IDs are
    scanned, regardless of the log's size.
    """
    new_rows = deliveries.distinct()
    if log_table.exists:
        existing_ids = log_table.read(log_table.partitions_of(deliveries)).select(
            "update_id"
        )
        new_rows, count = materialize_with_count(
            new_rows.join(existing_ids, "update_id", "left_anti")
        )
        if not count:
            return
    log_table.append(new_rows)
