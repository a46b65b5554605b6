"""Deduplication of request records, and version history from the feed of refetched records.

Each update in the feed has an `update_id` and a `fetched_at` timestamp and may be delivered more
than once. A key's versions are ordered by `fetched_at` and then by `update_id`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from civiclake import labels
from civiclake.algorithms import ordered
from civiclake.algorithms.frames import create_local_dataframe, select_with_barrier
from civiclake.algorithms.joins import lookup_join
from civiclake.algorithms.percentiles import exact_percentiles
from civiclake.functions.casts import to_bigint, to_timestamp
from civiclake.functions.cleaning import PLACEHOLDERS, clean_agency, lookup_status_group
from civiclake.functions.text import trim_whitespace
from civiclake.functions.times import (
    HOUR,
    elapsed_micros,
    truncate_to_month,
    elapsed_units,
)
from civiclake.operators.layers import landing_to_staging
from civiclake.schema import KEY, LANDING_COLUMNS
from civiclake.storage import materialize, materialize_with_count

VERSION_COLUMNS = ("fetched_at", "update_id")
VERSION_SEQUENCES = ordered.RangePartitionedWindow((KEY,), VERSION_COLUMNS)

# Maximum number of duplicate keys that `get_latest_records` broadcasts.
BROADCAST_REPEATS = 2_000_000


def request_key() -> Column:
    """Cast a landing record's key to bigint, so that `007` and `7` are the same request."""
    return to_bigint(col("unique_key"))


def filter_valid_keys(records: DataFrame) -> DataFrame:
    """Add the parsed key column and keep the landing records whose key is valid."""
    return records.withColumn(KEY, request_key()).filter(col(KEY).isNotNull())


def keyless(records: DataFrame) -> DataFrame:
    """Return the landing records with a null or invalid key, which `filter_valid_keys` drops."""
    return records.filter(request_key().isNull())


def get_latest_records(
    landing: DataFrame, required_columns: Sequence[str] = LANDING_COLUMNS
) -> DataFrame:
    """Deduplicate to the most recently updated record per key, with its row count in `copies`.

    Ties go to the greatest record, column by column, so the result is deterministic. Columns after
    the last of `required_columns` cannot affect the required values, so they are neither read nor
    shuffled and are returned as null. Keys are counted first so that only records with duplicate
    keys are sorted and shuffled, unless there are too many such keys to broadcast.
    """
    num_columns = max(map(LANDING_COLUMNS.index, required_columns)) + 1
    compared_columns = LANDING_COLUMNS[:num_columns]
    pruned_columns = LANDING_COLUMNS[num_columns:]
    updated_at = to_timestamp(col("resolution_action_updated_date")).alias("edited")
    records = filter_valid_keys(landing)

    def deduplicate(df: DataFrame) -> DataFrame:
        latest_record = F.max(struct(updated_at, *compared_columns)).alias("best")
        per_key = df.groupBy(KEY).agg(count("*").alias("copies"), latest_record)
        return per_key.select(KEY, "copies", "best.*").drop("edited")

    key_counts = records.groupBy(KEY).count()
    duplicate_keys, num_duplicate_keys = materialize_with_count(
        key_counts.filter(col("count") > 1).select(KEY)
    )
    if num_duplicate_keys <= BROADCAST_REPEATS:
        unique_records, duplicates = (
            records.join(broadcast(duplicate_keys), KEY, how)
            for how in ("anti", "semi")
        )
        latest = unique_records.selectExpr(
            KEY, "1L AS copies", *compared_columns
        ).union(deduplicate(duplicates))
    else:
        latest = deduplicate(records)
    return latest.selectExpr(
        "*", *(f"string(NULL) AS {name}" for name in pruned_columns)
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each key, with all its columns."""
    value_columns = [
        name for name in versions.columns if name not in (KEY, *VERSION_COLUMNS)
    ]
    latest = versions.groupBy(KEY).agg(
        F.max(struct(*VERSION_COLUMNS, *value_columns)).alias("latest")
    )
    return latest.select(KEY, "latest.*")


def stage_versions(updates: DataFrame, *columns: str) -> DataFrame:
    """Return the key, version and given staging columns of the updates that have a valid key."""
    staged = select_with_barrier(
        landing_to_staging(updates, *VERSION_COLUMNS), KEY, *VERSION_COLUMNS, *columns
    )
    return staged.filter(col(KEY).isNotNull())


def status_history(
    updates: DataFrame, histories: ordered.RangePartitionedWindow = VERSION_SEQUENCES
) -> DataFrame:
    """Build an SCD Type 2 history of each request's status and agency, with contiguous periods."""
    state_columns = ("status", "agencia")
    versions = histories.prepare(stage_versions(updates, *state_columns))
    periods = histories.scan(
        _drop_unchanged_versions(versions, state_columns, histories),
        period_no=ordered.row_number_scan(),
        next=ordered.lead_scan("fetched_at"),
    )
    return periods.select(
        KEY,
        "period_no",
        *state_columns,
        col("fetched_at").alias("valid_from"),
        col("next.fetched_at").alias("valid_to"),
        col("next").isNull().alias("is_current"),
    )


def moves(
    versions: DataFrame,
    column: str,
    histories: ordered.RangePartitionedWindow = VERSION_SEQUENCES,
) -> DataFrame:
    """Return each key's `column` changes from `old` to `new`, with the `micros` spent in `old`."""
    changes = _drop_unchanged_versions(histories.prepare(versions), [column], histories)
    return (
        histories.scan(changes, left=ordered.lag_scan(column, "fetched_at"))
        .filter(col("left").isNotNull())
        .select(
            KEY,
            col("left")[column].alias("old"),
            col(column).alias("new"),
            elapsed_micros("left.fetched_at", "fetched_at").alias("micros"),
        )
    )


def agency_handoffs(updates: DataFrame) -> DataFrame:
    """Count handoffs between agencies, with the mean observed hours at the previous agency.

    Agency codes are trimmed before comparison, and versions without an agency are ignored.
    """
    agency_code = trim_whitespace(col("agencia"))
    missing_values = (
        "",
        labels.NO_AGENCY,
        *(placeholder.upper() for placeholder in PLACEHOLDERS),
    )
    assigned_versions = stage_versions(updates, "agencia").filter(
        ~agency_code.isin(*missing_values)
    )
    return (
        moves(assigned_versions.withColumn("agencia", agency_code), "agencia")
        .groupBy(col("old").alias("from_agency"), col("new").alias("to_agency"))
        .agg(
            count("*").alias("handoffs"),
            count_distinct(KEY).alias("requests"),
            (avg("micros") / HOUR).alias("mean_hours_held"),
        )
    )


def reopen_rates(updates: DataFrame) -> DataFrame:
    """Compute the reopen rate of resolved requests, by the agency that first resolved them.

    Only a later status mapped to in progress reopens a request; an unknown or null one does not.
    """
    status = col("group")
    version = struct(*VERSION_COLUMNS, "agencia")
    requests = (
        filter_valid_keys(updates)
        .withColumn("agencia", clean_agency(col("agency")))
        .withColumn("group", lookup_status_group(col("status")))
        .groupBy(KEY)
        .agg(
            F.min(when(status == labels.RESOLVED, version)).alias("first_resolved"),
            F.max(when(status == labels.IN_PROGRESS, version)).alias("last_open"),
        )
    )
    return (
        requests.filter(col("first_resolved").isNotNull())
        .groupBy(col("first_resolved.agencia").alias("agencia"))
        .agg(
            count("*").alias("resolved"),
            count_if(col("last_open") > col("first_resolved")).alias("reopened"),
        )
        .withColumn("reopen_rate", col("reopened") / col("resolved"))
    )


def month_end_snapshots(
    updates: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count requests per agency and status group, as known at the end of each month in a range."""
    state_columns = ("agencia", "status_analise")
    latest_per_month = (
        stage_versions(updates, *state_columns)
        .withColumn(
            "since", greatest(truncate_to_month("fetched_at"), lit(first_month))
        )
        .filter(col("since") <= last_month)
        .groupBy(KEY, "since")
        .agg(F.max(struct(*VERSION_COLUMNS, *state_columns)).alias("last"))
    )
    # Each key now has at most one row per month. Count intervals before exploding them into months.
    next_version_month = lead("since").over(Window.partitionBy(KEY).orderBy("since"))
    intervals = (
        latest_per_month.withColumn(
            "through", coalesce(add_months(next_version_month, -1), lit(last_month))
        )
        .groupBy(
            "since",
            "through",
            *(col(f"last.{name}").alias(name) for name in state_columns),
        )
        .count()
    )
    months = sequence("since", "through", expr("INTERVAL 1 MONTH"))
    return (
        intervals.withColumn("month_start", explode(months))
        .groupBy("month_start", *state_columns)
        .agg(F.sum("count").alias("requests"))
    )


def late_arrival_profile(updates: DataFrame, landing: DataFrame) -> DataFrame:
    """Summarize, per agency, the hours from creation to arrival of requests missed by the load."""
    first_versions = (
        stage_versions(updates, "agencia", "data_criacao")
        .groupBy(KEY)
        .agg(F.min(struct(*VERSION_COLUMNS, "agencia", "data_criacao")).alias("first"))
        .select(KEY, "first.*")
    )
    loaded_keys = select_with_barrier(landing, request_key().alias(KEY)).distinct()
    late_arrivals = materialize(
        first_versions.filter(col("data_criacao") <= col("fetched_at"))
        .join(loaded_keys.hint("merge"), KEY, "left_anti")
        .select(
            "agencia",
            elapsed_units(HOUR, "data_criacao", "fetched_at").alias("hours"),
            (truncate_to_month("fetched_at") > truncate_to_month("data_criacao")).alias(
                "in_later_month"
            ),
        )
    )
    counts = late_arrivals.groupBy("agencia").agg(
        count("*").alias("late_requests"),
        count_if("in_later_month").alias("after_month_end"),
    )
    percentiles = {"p50_hours": 50, "p95_hours": 95, "max_hours": 100}
    lag_percentiles = exact_percentiles(
        late_arrivals, ["agencia"], "hours", percentiles
    ).drop("count")
    return lookup_join(counts, lag_percentiles, ["agencia"])


def field_change_audit(
    updates: DataFrame, histories: ordered.RangePartitionedWindow = VERSION_SEQUENCES
) -> DataFrame:
    """Count how often and for how many keys each landing column was filled, cleared or altered."""
    columns = [name for name in LANDING_COLUMNS if name != "unique_key"]
    versions = histories.prepare(
        filter_valid_keys(updates).selectExpr(KEY, *VERSION_COLUMNS, *columns)
    )
    versions = versions.withColumn("new", array(*columns)).drop(*columns)
    changes = (
        histories.scan(versions, before=ordered.lag_scan("new"))
        .select(KEY, col("before.new").alias("old"), "new")
        .filter(col("old") != col("new"))
    )
    old, new = col("field.old"), col("field.new")
    per_request = (
        changes.select(
            KEY, posexplode(arrays_zip("old", "new")).alias("index", "field")
        )
        .filter(~old.eqNullSafe(new))
        .groupBy(KEY, lit(columns)[col("index")].alias("column_name"))
        .agg(
            count_if(old.isNull()).alias("filled"),
            count_if(new.isNull()).alias("cleared"),
            count_if(old != new).alias("altered"),
        )
    )
    totals = per_request.groupBy("column_name").agg(
        *(F.sum(name).alias(name) for name in ("filled", "cleared", "altered")),
        count("*").alias("requests"),
    )
    column_names_df = create_local_dataframe(
        updates.sparkSession, zip(columns), "column_name string"
    )
    return column_names_df.join(totals, "column_name", "left").fillna(0)


def _drop_unchanged_versions(
    versions: DataFrame,
    state_columns: Sequence[str],
    histories: ordered.RangePartitionedWindow,
) -> DataFrame:
    """Filter prepared versions to each key's first and those where `state_columns` changed."""
    with_previous = histories.scan(versions, before=ordered.lag_scan(*state_columns))
    return with_previous.filter(~col("before").eqNullSafe(struct(*state_columns))).drop(
        "before"
    )
