"""Prediction queries that train on historical data and score a holdout period."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from civiclake.models import forecast, intake, zones
from civiclake.operators.layers import raw_table
from civiclake.operators.versions import get_latest_records
from civiclake.plans import inputs
from civiclake.plans.inputs import AS_OF
from civiclake.sources.table import Table

HOLDOUT_START = date(2024, 1, 1)
FORECAST_START = date(2024, 12, 4)


def predict_slow_cases(
    spark: SparkSession,
    extract: str,
    target: str | None = None,
    cutoff: date = HOLDOUT_START,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Predict at intake the probability that each request takes more than 30 days to resolve."""
    requests = _read_latest_raw(spark, extract, intake.SPEED_INPUTS)
    return intake.predict_slow_cases(
        requests, _model_table(spark, target), cutoff, as_of
    )


def predict_resolution_days(
    spark: SparkSession,
    extract: str,
    target: str | None = None,
    cutoff: date = HOLDOUT_START,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Predict each request's resolution time in days from features available at intake."""
    requests = _read_latest_raw(spark, extract, intake.SPEED_INPUTS)
    return intake.predict_resolution_days(
        requests, _model_table(spark, target), cutoff, as_of
    )


def route_to_agency(
    spark: SparkSession,
    extract: str,
    target: str | None = None,
    cutoff: date = HOLDOUT_START,
) -> DataFrame:
    """Predict the responsible agency from each complaint's text."""
    requests = _read_latest_raw(spark, extract, intake.ROUTING_INPUTS)
    return intake.route_to_agency(requests, _model_table(spark, target), cutoff)


def impute_borough(
    spark: SparkSession,
    extract: str,
    target: str | None = None,
    cutoff: date = HOLDOUT_START,
) -> DataFrame:
    """Predict each request's borough from its coordinates."""
    requests = _read_latest_raw(spark, extract, intake.BOROUGH_INPUTS)
    return intake.impute_borough(requests, _model_table(spark, target), cutoff)


def forecast_daily_volume(
    spark: SparkSession, extract: str, first_day: date = FORECAST_START
) -> DataFrame:
    """Forecast each borough's daily volume for the four weeks starting on `first_day`."""
    return forecast.forecast_daily_volume(inputs.facts(spark, extract), first_day)


def service_zones(spark: SparkSession, extract: str) -> DataFrame:
    """Cluster request locations into twenty compact service zones."""
    return zones.cluster_service_zones(inputs.read_raw(spark, extract))


def _read_latest_raw(
    spark: SparkSession, extract: str, needed: tuple[str, ...]
) -> DataFrame:
    return raw_table(get_latest_records(inputs.landing(spark, extract), needed))


def _model_table(spark: SparkSession, target: str | None) -> Table:
    return Table(spark, inputs.folder(spark, target))
