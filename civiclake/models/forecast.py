"""Daily volume forecasts per borough, based on recent level and weekly and yearly seasonality.

Requests are aggregated by day first, so every window's size is bounded by the number of days.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    explode,
    lit,
    percentile_approx,
    sequence,
    sqrt,
    to_date,
    weekday,
    when,
)

from civiclake.algorithms.frames import select_with_barrier
from civiclake.operators.reports import count_by
from civiclake.storage import materialize

# Whole weeks, so that the days compared fall on the same weekdays.
YEAR_DAYS = 364
SEASON_DAYS = 28

LEVEL_HALF_LIFE_DAYS = 14

# Pseudocounts added to each weekday and season to damp seasonality in low-volume boroughs.
WEEKDAY_PRIOR = 50
SEASON_PRIOR = 300


def forecast_daily_volume(
    fact: DataFrame, start_date: date, horizon: int = 28
) -> DataFrame:
    """Return the `forecast` and `actual` count per borough for `horizon` days from `start_date`.

    The full history is used. Each day gets a seasonal factor for its weekday and time of year, and
    the level is the exponentially weighted mean of the seasonally adjusted counts.
    """
    daily = (
        _build_daily_counts(fact, start_date, horizon)
        .withColumn("seen", when(col("day") < start_date, col("actual")))
        .withColumn("seen", _cap_outliers(col("seen")))
        .withColumn("season", _prior_year_volume(col("seen")))
    )
    by_borough = Window.partitionBy("bairro")
    observed = col("seen")
    factor = col("factor")
    has_seasonal_history = (
        count(observed * col("season")).over(by_borough) >= SEASON_DAYS
    )
    yearly_factor = when(has_seasonal_history, col("season") + SEASON_PRIOR).otherwise(
        1
    )
    daily = daily.withColumn("factor", _weekday_factor(observed) * yearly_factor)

    age_days = datediff(lit(start_date), "day")
    weight = when(
        (age_days > 0) & factor.isNotNull(), F.pow(0.5, age_days / LEVEL_HALF_LIFE_DAYS)
    )
    level = F.sum(weight * observed).over(by_borough) / F.sum(weight * factor).over(
        by_borough
    )
    forecasts = daily.select(
        "bairro", "day", "actual", (level * factor).alias("forecast")
    )
    return forecasts.filter(col("day") >= start_date)


def _build_daily_counts(fact: DataFrame, start_date: date, horizon: int) -> DataFrame:
    """Return zero-filled daily counts for each borough with a request before `start_date`."""
    request_dates = select_with_barrier(
        fact, "bairro", to_date("data_criacao").alias("day")
    ).dropna(subset="day")
    counts = materialize(count_by(request_dates, "bairro", "day", name="actual"))
    end_date = lit(start_date + timedelta(days=horizon - 1))
    return (
        counts.groupBy("bairro")
        .agg(F.min("day").alias("since"))
        .filter(col("since") < start_date)
        .withColumn("day", explode(sequence("since", end_date)))
        .join(counts, ["bairro", "day"], "left")
        .fillna(0, "actual")
    )


def _cap_outliers(observed: Column) -> Column:
    """Cap counts far above the rolling median, since spikes such as storms are not seasonal."""
    rolling_window = Window.partitionBy("bairro").orderBy("day").rowsBetween(-14, 14)
    median = percentile_approx(observed, 0.5).over(rolling_window)
    upper_bound = 1.25 * median + 3 * sqrt(median + 1)
    return when(observed > upper_bound, upper_bound).otherwise(observed)


def _prior_year_volume(observed: Column) -> Column:
    """Sum the requests in the weeks around the same day last year; null if any day is missing."""
    start = -YEAR_DAYS - SEASON_DAYS // 2
    window = (
        Window.partitionBy("bairro")
        .orderBy("day")
        .rowsBetween(start, start + SEASON_DAYS - 1)
    )
    return when(
        count(observed).over(window) == SEASON_DAYS, F.sum(observed).over(window)
    )


def _weekday_factor(observed: Column) -> Column:
    by_weekday = Window.partitionBy("bairro", weekday("day"))
    observed_total = coalesce(F.sum(observed).over(by_weekday), lit(0))
    expected_total = avg(observed).over(Window.partitionBy("bairro")) * count(
        observed
    ).over(by_weekday)
    return (observed_total + WEEKDAY_PRIOR) / (expected_total + WEEKDAY_PRIOR)
