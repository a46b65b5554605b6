"""Data quality checks and consistency audits for request keys, closing times and boroughs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    explode,
    lit,
    nullif,
    split,
    when,
)

from civiclake import labels
from civiclake.algorithms.frames import create_local_dataframe, select_with_barrier
from civiclake.algorithms.joins import lookup_join, materialized_lookup_join
from civiclake.functions.aggregates import most_frequent, sum_if
from civiclake.functions.durations import EARLIEST_CLOSURE
from civiclake.functions.text import row_digest
from civiclake.functions.times import timestamp_literal
from civiclake.operators.layers import landing_to_staging
from civiclake.operators.reports import AGENCY_COLUMNS, count_by
from civiclake.schema import KEY, LANDING_COLUMNS

QUALITY_CHECKS = (
    "key_missing",
    "key_repeated",
    "created_missing",
    "closed_before_created",
    "closed_out_of_range",
    "resolved_without_close",
    "type_missing",
    "zip_invalid",
)


def with_duplicate_count(staging: DataFrame) -> DataFrame:
    """Add `copies`, the number of rows sharing the row's key; null for unique or null keys."""
    duplicate_keys = count_by(staging, KEY, name="copies").filter(col("copies") > 1)
    joined = materialized_lookup_join(staging, duplicate_keys, [KEY], "copies")
    return joined.withColumn("copies", when(col(KEY).isNotNull(), col("copies")))


def with_failed_checks(staging: DataFrame, as_of: datetime) -> DataFrame:
    """Add `reasons`: the `QUALITY_CHECKS` that the row fails, comma-separated; empty if none."""
    created = col("data_criacao")
    closed = col("data_fechamento")
    failure_conditions = {
        "key_missing": col(KEY).isNull(),
        "key_repeated": col("copies").isNotNull(),
        "created_missing": created.isNull(),
        "closed_before_created": closed < created,
        "closed_out_of_range": ~closed.between(
            timestamp_literal(EARLIEST_CLOSURE), timestamp_literal(as_of)
        ),
        "resolved_without_close": (col("status_analise") == labels.RESOLVED)
        & closed.isNull(),
        "type_missing": col("tipo_reclamacao").isNull(),
        "zip_invalid": col("cep_incidente").isNotNull()
        & col("cep_incidente_padrao").isNull(),
    }
    reasons = concat_ws(
        ",", *(when(failure_conditions[check], check) for check in QUALITY_CHECKS)
    )
    return with_duplicate_count(staging).withColumn("reasons", reasons).drop("copies")


def count_failures_by_check(quarantined: DataFrame) -> DataFrame:
    """Count `failures` per quality check (`test`), including checks with no failures."""
    failure_counts = count_by(quarantined, "reasons", name="failures").select(
        explode(split("reasons", ",")).alias("test"), "failures"
    )
    zero_rows = [(check, 0) for check in QUALITY_CHECKS]
    zero_counts = create_local_dataframe(
        quarantined.sparkSession, zero_rows, "test string, failures bigint"
    )
    return (
        failure_counts.union(zero_counts)
        .groupBy("test")
        .agg(F.sum("failures").alias("failures"))
    )


def duplicate_key_audit(landing: DataFrame) -> DataFrame:
    """Count rows and distinct records, statuses, agencies and channels for each duplicate key."""
    staging = landing_to_staging(
        landing.withColumn("digest", row_digest(LANDING_COLUMNS)), "digest"
    )
    audit_cols = {
        "variants": "digest",
        "status_groups": "status_analise",
        "agencies": "agencia",
        "channels": "tipo_canal_abertura",
    }
    duplicates = with_duplicate_count(staging.select(KEY, *audit_cols.values())).dropna(
        subset="copies"
    )
    return duplicates.groupBy(KEY, "copies").agg(
        *(count_distinct(column).alias(name) for name, column in audit_cols.items())
    )


def agency_report_reconciliation(staging: DataFrame) -> DataFrame:
    """Reconcile each agency's row count with its count after joining on the key.

    The join drops rows with null keys (`keyless`) and fans out on duplicate keys (`surplus`).
    """
    counts = count_by(staging, KEY, *AGENCY_COLUMNS, name="rows")
    # Each window partition has one row per agency spelling, however many requests share the key.
    rows_per_key = F.sum("rows").over(Window.partitionBy(KEY))
    has_key = col(KEY).isNotNull()
    totals = (
        counts.withColumn("pairs", when(has_key, col("rows") * rows_per_key))
        .groupBy(*AGENCY_COLUMNS)
        .agg(
            F.sum("rows").alias("counted"),
            sum_if(has_key, "pairs").alias("paired"),
            sum_if(~has_key, "rows").alias("keyless"),
        )
    )
    return totals.withColumn("surplus", col("paired") - col("counted") + col("keyless"))


def closure_audit(
    fact: DataFrame, as_of: datetime, min_bulk_size: int = 5
) -> DataFrame:
    """Count missing, invalid and valid closing times, and bulk closures, per agency.

    Valid closures count as bulk if an agency has at least `min_bulk_size` with the same timestamp.
    """
    created = col("data_criacao")
    closed = col("data_fechamento")
    conditions = {
        "no_close": closed.isNull(),
        "ancient": closed < timestamp_literal(EARLIEST_CLOSURE),
        "future": closed > timestamp_literal(as_of),
        "no_creation": created.isNull(),
        "before_creation": closed < created,
        "valid_closures": lit(True),
    }
    kind = coalesce(*(when(condition, name) for name, condition in conditions.items()))
    closure_counts = (
        select_with_barrier(fact, "agencia", created, closed)
        .withColumn("kind", kind)
        .groupBy(
            "agencia", "kind", when(col("kind") == "valid_closures", closed).alias("at")
        )
        .count()
    )
    is_bulk = col("at").isNotNull() & (col("count") >= min_bulk_size)
    return closure_counts.groupBy("agencia").agg(
        *(sum_if(col("kind") == name, "count").alias(name) for name in conditions),
        sum_if(is_bulk, "count").alias("bulk_closed"),
    )


def build_zip_borough_lookup(staging: DataFrame) -> DataFrame:
    """Return each ZIP's most frequent borough with agreeing, conflicting and fillable counts."""
    zip_col = "cep_incidente_padrao"
    borough = col("borough")
    counts = (
        select_with_barrier(staging, zip_col, _known_borough().alias("borough"))
        .filter(col(zip_col).isNotNull())
        .groupBy(zip_col, borough)
        .count()
    )
    mode_count = F.max(when(borough.isNull(), 0).otherwise(col("count")))
    return counts.groupBy(zip_col).agg(
        most_frequent(borough, "count").alias("usual_borough"),
        F.sum("count").alias("requests"),
        mode_count.alias("agreeing"),
        (sum_if(borough.isNotNull(), "count") - mode_count).alias("conflicting"),
        when(mode_count > 0, sum_if(borough.isNull(), "count"))
        .otherwise(0)
        .alias("filled"),
    )


def fill_boroughs(staging: DataFrame, zip_lookup: DataFrame) -> DataFrame:
    """Fill missing boroughs from the `build_zip_borough_lookup` result, keeping existing values."""
    # Safe to broadcast: there are only 111,110 possible codes of one to five digits.
    broadcast_lookup = broadcast(
        zip_lookup.select("cep_incidente_padrao", "usual_borough")
    )
    filled_borough = coalesce(
        _known_borough(), "usual_borough", lit(labels.NOT_PROVIDED)
    )
    joined = lookup_join(staging, broadcast_lookup, ["cep_incidente_padrao"])
    return joined.withColumn("bairro", filled_borough).drop("usual_borough")


def _known_borough() -> Column:
    return nullif("bairro", lit(labels.NOT_PROVIDED))
