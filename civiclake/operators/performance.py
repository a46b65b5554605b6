"""Agency performance metrics for resolution time and quality.

These reports measure valid closures only, unlike the published mean, in which a missing or
invalid closing time counts as zero days.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    product,
    rank,
    try_divide,
    when,
    year,
)

from civiclake import labels
from civiclake.algorithms.frames import select_with_barrier
from civiclake.algorithms.joins import salted_lookup
from civiclake.algorithms.percentiles import exact_percentiles
from civiclake.functions.durations import MEDIUM_DAYS, is_valid_closure
from civiclake.functions.times import (
    DAY,
    HOUR,
    SECOND,
    elapsed_micros,
    timestamp_literal,
    time_bucket,
    elapsed_units,
)
from civiclake.operators.reports import TOTAL_COLUMN

TIMESTAMP_COLUMNS = ("data_criacao", "data_fechamento")
TAIL_PERCENTS = {"p50_seconds": 50, "p90_seconds": 90, "p99_seconds": 99}


def valid_closures(requests: DataFrame, as_of: datetime, *columns: str) -> DataFrame:
    """Return valid closures with both timestamps, the given columns and elapsed whole `seconds`."""
    closures = select_with_barrier(requests, *TIMESTAMP_COLUMNS, *columns).filter(
        is_valid_closure(as_of)
    )
    return closures.withColumn("seconds", elapsed_units(SECOND, *TIMESTAMP_COLUMNS))


def agency_scorecard(fact: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each agency's volume, resolved share and speed per year, with its ranks that year."""
    requests = select_with_barrier(
        fact,
        "ano",
        "agencia",
        (col("status_reclamacao") == labels.RESOLVED).alias("resolved"),
        when(is_valid_closure(as_of), col("dias_para_resolver")).alias("days"),
    )
    scores = (
        requests.filter(col("ano").isNotNull())
        .groupBy("ano", "agencia")
        .agg(
            count("*").alias(TOTAL_COLUMN),
            (count_if("resolved") / count("*")).alias("resolved_share"),
            count("days").alias("valid_closures"),
            avg("days").alias("mean_valid_days"),
            avg((col("days") > MEDIUM_DAYS).cast("int")).alias("slow_share"),
        )
    )
    year_window = Window.partitionBy("ano")
    volume_rank = rank().over(year_window.orderBy(desc(TOTAL_COLUMN)))
    speed_rank = rank().over(year_window.orderBy(asc_nulls_last("mean_valid_days")))
    return scores.withColumns(
        {
            "volume_rank": volume_rank.cast("bigint"),
            "speed_rank": when(col("valid_closures") > 0, speed_rank).cast("bigint"),
        }
    )


def borough_adjusted_speed(fact: DataFrame, as_of: datetime) -> DataFrame:
    """Compare mean resolution hours per agency and borough with a mix-adjusted citywide mean.

    A `ratio` above 1 means slower than expected for that mix of complaint types.
    """
    group_totals = (
        valid_closures(fact, as_of, "agencia", "bairro", "tipo_reclamacao")
        .filter(col("tipo_reclamacao").isNotNull())
        .groupBy("agencia", "bairro", "tipo_reclamacao")
        .agg(
            count("*").alias("closures"),
            F.sum(elapsed_micros(*TIMESTAMP_COLUMNS) / HOUR).alias("hours"),
        )
    )
    type_window = Window.partitionBy("tipo_reclamacao")
    type_mean = F.sum("hours").over(type_window) / F.sum("closures").over(type_window)
    return (
        group_totals.withColumn("expected", type_mean * col("closures"))
        .groupBy("agencia", "bairro")
        .agg(
            F.sum("closures").alias("closures"),
            (F.sum("hours") / F.sum("closures")).alias("mean_hours"),
            (F.sum("expected") / F.sum("closures")).alias("expected_hours"),
        )
        .withColumn("ratio", try_divide("mean_hours", "expected_hours"))
    )


def resolution_percentiles(fact: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum resolution time per complaint type."""
    closures = valid_closures(fact, as_of, "tipo_reclamacao")
    percents = TAIL_PERCENTS | {"max_seconds": 100}
    percentiles = exact_percentiles(closures, ["tipo_reclamacao"], "seconds", percents)
    return percentiles.withColumnRenamed("count", "closures")


def closure_survival_curve(fact: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the Kaplan-Meier share of requests still open, by agency and elapsed days.

    In-progress requests are right-censored at `as_of`, so an agency does not look faster by
    leaving its hard cases open.
    """
    cutoff = timestamp_literal(as_of)
    is_closed = is_valid_closure(as_of)
    is_open = (col("status_reclamacao") == labels.IN_PROGRESS) & (
        col("data_criacao") <= cutoff
    )
    observed_until = when(is_closed, col("data_fechamento")).otherwise(cutoff)
    event_counts = (
        select_with_barrier(fact, "agencia", "status_reclamacao", *TIMESTAMP_COLUMNS)
        .filter(is_closed | is_open)
        .groupBy(
            "agencia",
            elapsed_units(DAY, "data_criacao", observed_until).alias("elapsed_days"),
        )
        .agg(count("*").alias("leaving"), count_if(is_closed).alias("closures"))
    )
    agency_window = Window.partitionBy("agencia")
    survival_rate = 1 - col("closures") / col("at_risk")
    return (
        event_counts.withColumn(
            "at_risk",
            F.sum("leaving").over(agency_window.orderBy(desc("elapsed_days"))),
        )
        .filter(col("closures") > 0)
        .select("agencia", "elapsed_days", "at_risk", "closures")
        .withColumn(
            "still_open",
            product(survival_rate).over(agency_window.orderBy("elapsed_days")),
        )
    )


def due_date_compliance(staging: DataFrame, as_of: datetime) -> DataFrame:
    """Count requests closed on time, closed late, or open and overdue, per agency and year."""
    closed_at = col("data_fechamento")
    due_at = col("data_vencimento")
    is_closed = is_valid_closure(as_of)
    in_progress = col("status_analise") == labels.IN_PROGRESS
    counts = (
        select_with_barrier(
            staging, "agencia", "status_analise", *TIMESTAMP_COLUMNS, due_at
        )
        .filter(due_at >= col("data_criacao"))
        .groupBy("agencia", year("data_criacao").cast("bigint").alias("ano"))
        .agg(
            count("*").alias("with_due"),
            count_if(is_closed & (closed_at <= due_at)).alias("on_time"),
            count_if(is_closed & (closed_at > due_at)).alias("late"),
            count_if(
                ~is_closed & in_progress & (due_at < timestamp_literal(as_of))
            ).alias("overdue"),
        )
    )
    eligible_count = col("on_time") + col("late") + col("overdue")
    return counts.withColumn("on_time_rate", try_divide("on_time", eligible_count))


def repeat_after_closure(
    staging: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Compute how often a complaint type recurs at the same tax lot within `days` of a closure.

    Time is split into buckets of that length. A complaint recurred if and only if the last request
    in the closure's bucket is later than the closure, or the first in the next bucket is within
    `days`. Each closure therefore joins to one summary row, not to every complaint at a busy lot.
    """
    horizon = days * DAY
    join_keys = ["bbl", "tipo_reclamacao"]
    created_at, closed_at = map(col, TIMESTAMP_COLUMNS)
    requests = select_with_barrier(
        staging, *join_keys, "agencia", *TIMESTAMP_COLUMNS
    ).dropna(subset=[*join_keys, TIMESTAMP_COLUMNS[0]])
    bucket_stats = (
        requests.withColumn("ahead", explode(lit([0, 1])))
        .groupBy(
            *join_keys, (time_bucket(created_at, horizon) - col("ahead")).alias("slot")
        )
        .agg(
            F.max(when(col("ahead") == 0, created_at)).alias("last_here"),
            F.min(when(col("ahead") == 1, created_at)).alias("first_ahead"),
            count("*").alias("nearby"),
        )
    )
    closures = requests.filter(is_valid_closure(as_of))
    closures = closures.withColumn("slot", time_bucket(closed_at, horizon))
    has_recurred = (col("last_here") > closed_at) | (
        elapsed_micros(closed_at, "first_ahead") <= horizon
    )
    return (
        salted_lookup(closures, bucket_stats, [*join_keys, "slot"], "nearby")
        .groupBy("agencia", "tipo_reclamacao")
        .agg(count("*").alias("closures"), count_if(has_recurred).alias("came_back"))
        .withColumn("repeat_rate", col("came_back") / col("closures"))
    )
