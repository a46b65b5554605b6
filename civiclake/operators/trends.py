"""Volume and backlog over time.

Requests are pre-aggregated by day or month, so window sizes are bounded by the number of periods.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    hour,
    lead,
    lit,
    month,
    posexplode,
    row_number,
    sequence,
    sqrt,
    to_date,
    try_divide,
    unix_date,
    weekday,
    when,
)

from civiclake import labels
from civiclake.algorithms.frames import select_with_barrier
from civiclake.functions.durations import is_valid_closure
from civiclake.functions.numbers import widen_integer
from civiclake.functions.times import (
    DAY,
    timestamp_literal,
    truncate_to_month,
    elapsed_units,
)
from civiclake.operators.reports import TOTAL_COLUMN, count_by


def top_types_per_borough(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` complaint types per borough and year, with their share of the total."""
    group_keys = ["ano", "bairro"]
    types = select_with_barrier(fact, *group_keys, "tipo_reclamacao").dropna()
    counts = count_by(types, *group_keys, "tipo_reclamacao")
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc(TOTAL_COLUMN), "tipo_reclamacao"
    )
    # With only the rank in the window, Spark keeps just each task's top rows before the shuffle.
    top_types = counts.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    totals = counts.groupBy(*group_keys).agg(F.sum(TOTAL_COLUMN).alias("all_types"))
    return top_types.join(totals, group_keys).select(
        *group_keys,
        col("place").cast("bigint"),
        "tipo_reclamacao",
        TOTAL_COLUMN,
        (col(TOTAL_COLUMN) / col("all_types")).alias("share"),
    )


def monthly_type_trend(fact: DataFrame) -> DataFrame:
    """Return monthly volume per complaint type, with prior-month, year-ago and YTD volumes."""
    months = select_with_barrier(
        fact, "tipo_reclamacao", truncate_to_month("data_criacao").alias("month_start")
    )
    counts = count_by(months.dropna(), "tipo_reclamacao", "month_start")
    year = F.year("month_start")
    month_window = Window.partitionBy("tipo_reclamacao").orderBy(
        year * 12 + month("month_start")
    )
    ytd_window = Window.partitionBy("tipo_reclamacao", year).orderBy("month_start")

    def get_lagged_count(lag_months: int) -> Column:
        lag_window = month_window.rangeBetween(-lag_months, -lag_months)
        return coalesce(F.sum(TOTAL_COLUMN).over(lag_window), lit(0))

    return counts.withColumns(
        {
            "previous_month": get_lagged_count(1),
            "year_ago": get_lagged_count(12),
            "year_to_date": F.sum(TOTAL_COLUMN).over(ytd_window),
        }
    ).withColumn("year_ratio", try_divide(TOTAL_COLUMN, "year_ago"))


def daily_volume_spikes(
    fact: DataFrame,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_requests: int = 3,
) -> DataFrame:
    """Find days when an agency's volume has a z-score above `z_threshold` over a trailing window.

    Days without requests count as 0. The comparison uses integer arithmetic, so rounding never
    flags a day that is exactly on the threshold.
    """
    request_dates = select_with_barrier(
        fact, "agencia", to_date("data_criacao").alias("day")
    )
    daily_counts = count_by(
        request_dates.dropna(subset="day"), "agencia", "day", name="requests"
    )
    requests = col("requests")
    total = col("total")
    # Referencing the counts lets Spark reuse the `daily_counts` aggregation, so it runs only once.
    first_day = daily_counts.select(F.min(when(requests > 0, col("day")))).scalar()
    baseline_window = (
        Window.partitionBy("agencia")
        .orderBy(unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    rolling_sums = daily_counts.withColumns(
        {
            "total": coalesce(
                F.sum(widen_integer(requests)).over(baseline_window), lit(0)
            ),
            "squares": coalesce(
                F.sum(widen_integer(requests) * requests).over(baseline_window), lit(0)
            ),
        }
    )
    # The deviation from the mean is scaled by `baseline_days`, and the variance by its square.
    scaled_deviation = requests * baseline_days - total
    scaled_variance = col("squares") * baseline_days - total * total
    return rolling_sums.filter(
        (datediff("day", first_day) >= baseline_days)
        & (requests >= min_requests)
        & (scaled_deviation > 0)
        & (scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2)
    ).select(
        "agencia",
        "day",
        requests,
        (total.cast("double") / baseline_days).alias("baseline_mean"),
        (sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
    )


def hour_weekday_profile(fact: DataFrame) -> DataFrame:
    """Count requests per channel, weekday (1 is Monday) and hour, with their share per channel."""
    channel = "tipo_canal_abertura"
    counts = count_by(
        select_with_barrier(fact, channel, "data_criacao").dropna(
            subset="data_criacao"
        ),
        channel,
        (weekday("data_criacao") + 1).cast("bigint").alias("weekday"),
        hour("data_criacao").cast("bigint").alias("hour"),
        name="requests",
    )
    channel_total = F.sum("requests").over(Window.partitionBy(channel))
    return counts.withColumn("share", col("requests") / channel_total)


def open_backlog_daily(fact: DataFrame, as_of: datetime) -> DataFrame:
    """Count each agency's opened, closed and still-open requests for every day before `as_of`.

    A request closes at its valid closing time, or stays open if it is in progress. All other
    requests are excluded because they would never leave the backlog.
    """
    is_closed = is_valid_closure(as_of)
    tracked_requests = select_with_barrier(
        fact, "agencia", "status_reclamacao", "data_criacao", "data_fechamento"
    ).filter(
        (col("data_criacao") < timestamp_literal(as_of))
        & (is_closed | (col("status_reclamacao") == labels.IN_PROGRESS))
    )
    event_dates = array(
        to_date("data_criacao"), when(is_closed, to_date("data_fechamento"))
    )
    daily_events = (
        tracked_requests.select(
            "agencia", posexplode(event_dates).alias("event", "busy_day")
        )
        .dropna(subset="busy_day")
        .groupBy("agencia", "busy_day")
        .agg(
            count_if(col("event") == 0).alias("opened"),
            count_if(col("event") == 1).alias("closed"),
        )
    )
    # Forward-fill the backlog over days with no events.
    last_day = to_date(timestamp_literal(as_of - timedelta(microseconds=1)))
    agency_window = Window.partitionBy("agencia").orderBy("busy_day")
    intervals = daily_events.filter(col("busy_day") <= last_day).withColumns(
        {
            "through": coalesce(
                date_sub(lead("busy_day").over(agency_window), 1), last_day
            ),
            "backlog": F.sum(col("opened") - col("closed")).over(agency_window),
        }
    )
    is_event_day = col("day") == col("busy_day")
    return intervals.withColumn("day", explode(sequence("busy_day", "through"))).select(
        "agencia",
        "day",
        *(
            when(is_event_day, col(name)).otherwise(0).alias(name)
            for name in ("opened", "closed")
        ),
        "backlog",
    )


def backlog_aging(fact: DataFrame, as_of: datetime) -> DataFrame:
    """Count in-progress requests per agency, borough and age band (in days)."""
    age_days = elapsed_units(DAY, "data_criacao", timestamp_literal(as_of))
    age_band = (
        when(
            col("data_criacao").isNull()
            | (col("data_criacao") > timestamp_literal(as_of)),
            "unknown",
        )
        .when(age_days <= 7, "0-7")
        .when(age_days <= 30, "8-30")
        .when(age_days <= 365, "31-365")
        .otherwise("over 365")
    )
    return (
        fact.filter(col("status_reclamacao") == labels.IN_PROGRESS)
        .groupBy("agencia", "bairro", age_band.alias("age_band"))
        .agg(
            count("*").alias("requests"), F.min("data_criacao").alias("oldest_created")
        )
    )
