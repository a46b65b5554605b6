"""Predictions based on the features available when a request is filed.

Each job takes raw-layer requests, one per key. It trains on data available before `cutoff`, saves
the model, and uses the saved model to score requests created on or after `cutoff`.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expm1, floor, log1p, lower, when

from civiclake import labels
from civiclake.functions.cleaning import clean_agency, clean_borough
from civiclake.functions.durations import MEDIUM_DAYS, is_valid_closure
from civiclake.functions.numbers import div
from civiclake.functions.text import trim_whitespace
from civiclake.functions.times import DAY, elapsed_micros, timestamp_literal
from civiclake.models.cells import BackoffVote, NestedMean
from civiclake.operators.maps import select_with_position
from civiclake.schema import KEY
from civiclake.sources.table import Table
from civiclake.storage import materialize

# The landing columns that each job uses, besides the key and the creation and closing times.
SPEED_INPUTS = ("agency", "complaint_type", "borough")
ROUTING_INPUTS = ("agency", "complaint_type", "descriptor", "location_type")
BOROUGH_INPUTS = ("borough", "x_coordinate_state_plane", "y_coordinate_state_plane")

SLOW_CASE_MODEL = NestedMean(("agencia", "type", "bairro"), prior_rows=200)
DURATION_MODEL = NestedMean(("agencia", "type", "bairro"), prior_rows=20)
ROUTING_MODEL = BackoffVote(
    (
        (("type", "detail"), 30),
        (("type",), 5),
        (("detail",), 5),
        (("type",), 1),
        (("place",), 1),
    )
)

# Grid cell size in feet, mapped to the minimum number of training rows per cell.
BOROUGH_GRIDS = {1000: 25, 2000: 25, 4000: 25, 8000: 1, 16000: 1, 64000: 1}
BOROUGH_MODEL = BackoffVote(
    tuple(
        ((f"x_{feet}", f"y_{feet}"), min_rows)
        for feet, min_rows in BOROUGH_GRIDS.items()
    )
)


def predict_slow_cases(
    raw: DataFrame, model_table: Table, cutoff: date, as_of: datetime
) -> DataFrame:
    """Return the probability that each request takes more than 30 days, and the actual outcome."""
    is_slow = floor("actual_days") > MEDIUM_DAYS
    scored = _run_regression(
        SLOW_CASE_MODEL, is_slow.cast("double"), raw, model_table, cutoff, as_of
    )
    return scored.select(
        KEY, is_slow.alias("slow"), col("prediction").alias("probability")
    )


def predict_resolution_days(
    raw: DataFrame, model_table: Table, cutoff: date, as_of: datetime
) -> DataFrame:
    """Return each request's predicted and actual resolution time in days.

    Durations span orders of magnitude, so the target is log-transformed.
    """
    scored = _run_regression(
        DURATION_MODEL, log1p("actual_days"), raw, model_table, cutoff, as_of
    )
    return scored.select(
        KEY, "actual_days", expm1("prediction").alias("predicted_days")
    )


def route_to_agency(raw: DataFrame, model_table: Table, cutoff: date) -> DataFrame:
    """Predict the agency from complaint text, including for pre-cutoff requests with no agency."""
    requests = raw.select(
        KEY,
        "data_criacao",
        clean_agency(col("agencia")).alias("agencia"),
        _normalize_text("tipo_reclamacao").alias("type"),
        _normalize_text("descricao").alias("detail"),
        _normalize_text("tipo_local").alias("place"),
    )
    scored = _run_classification(
        ROUTING_MODEL, requests, "agencia", labels.NO_AGENCY, model_table, cutoff
    )
    return scored.withColumnRenamed("prediction", "predicted_agency")


def impute_borough(raw: DataFrame, model_table: Table, cutoff: date) -> DataFrame:
    """Predict the borough from coordinates, including for pre-cutoff requests with no borough."""
    borough = clean_borough(col("bairro")).alias("bairro")
    grid_cols = {
        f"{axis}_{feet}": div(col(axis), feet)
        for feet in BOROUGH_GRIDS
        for axis in "xy"
    }
    requests = select_with_position(raw, KEY, "data_criacao", borough)
    scored = _run_classification(
        BOROUGH_MODEL,
        requests.withColumns(grid_cols),
        "bairro",
        labels.NOT_PROVIDED,
        model_table,
        cutoff,
    )
    return scored.withColumnRenamed("prediction", "predicted_borough")


def _normalize_text(column: str) -> Column:
    return lower(trim_whitespace(col(column)))


def _run_regression(
    estimator: NestedMean,
    target: Column,
    raw: DataFrame,
    model_table: Table,
    cutoff: date,
    as_of: datetime,
) -> DataFrame:
    time_cols = ("data_criacao", "data_fechamento")
    requests = materialize(
        raw.select(
            KEY,
            *time_cols,
            when(is_valid_closure(as_of), elapsed_micros(*time_cols) / DAY).alias(
                "actual_days"
            ),
            clean_agency(col("agencia")).alias("agencia"),
            # Use the raw complaint type, because cleaning removes some of the most common types.
            _normalize_text("tipo_reclamacao").alias("type"),
            clean_borough(col("bairro")).alias("bairro"),
        )
    )
    is_training = col("actual_days").isNotNull() & (
        col("data_fechamento") < timestamp_literal(cutoff)
    )
    estimator.fit(
        requests.filter(is_training).withColumn("target", target), "target", model_table
    )
    return estimator.predict(
        requests.filter(col("data_criacao") >= timestamp_literal(cutoff)), model_table
    )


def _run_classification(
    estimator: BackoffVote,
    requests: DataFrame,
    label_col: str,
    missing_label: str,
    model_table: Table,
    cutoff: date,
) -> DataFrame:
    requests = materialize(requests)
    is_training = (col(label_col) != missing_label) & (
        col("data_criacao") < timestamp_literal(cutoff)
    )
    estimator.fit(requests.filter(is_training), label_col, model_table)
    return estimator.predict(requests.filter(~is_training), model_table).select(
        KEY, label_col, "prediction"
    )
