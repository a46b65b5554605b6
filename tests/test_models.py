"""Tests that evaluate models against simple baselines on held-out requests."""

import numpy as np
import pandas as pd
import pytest

from civiclake.models.forecast import forecast_daily_volume
from civiclake.models.intake import predict_slow_cases, route_to_agency
from civiclake.models.zones import cluster_service_zones
from civiclake.operators.layers import raw_table, landing_to_staging
from civiclake.plans import inputs, predictions
from civiclake.plans.inputs import AS_OF
from civiclake.plans.predictions import FORECAST_START, HOLDOUT_START
from civiclake.sources.table import Table
from tests.support import assert_results_equal, landing, collect_sorted_rows, run_sql

CUTOFF = pd.Timestamp(HOLDOUT_START)


def load_latest_requests(extract: str) -> pd.DataFrame:
    """Return the latest staged request for each key, with its raw complaint type."""
    statement = """
        WITH current AS (
            SELECT lower(complaint_type) AS source_row, * EXCLUDE (chave_unica, copies)
            FROM {{dedupe_requests}}
        )
        SELECT
            *, source_row AS wording,
            if(valid, ln(1 + micros / 86400000000), NULL) AS log_days,
            if(coordenada_x_estado > 0 AND coordenada_y_estado > 0,
                [coordenada_x_estado // 8000, coordenada_y_estado // 8000]::VARCHAR, NULL) AS cell
        FROM (WITH service_requests AS (FROM current) FROM {{timed_requests}})
    """
    return run_sql(extract, statement).to_pandas().set_index("chave_unica").sort_index()


@pytest.fixture(scope="module")
def requests(medium):
    return load_latest_requests(medium)


def to_pandas_by_key(df):
    return df.toArrow().to_pandas().set_index("chave_unica").sort_index()


def agency_mean_baseline(requests, target):
    train_mask = requests.valid & (requests.data_fechamento < CUTOFF)
    agency_means = target[train_mask].groupby(requests.agencia).mean()
    return requests.agencia.map(agency_means).fillna(target[train_mask].mean())


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_slow_case_auc_meets_agency_rate_baseline(spark, medium, requests):
    scored = to_pandas_by_key(predictions.predict_slow_cases(spark, medium))
    assert scored.index.equals(requests.index[requests.data_criacao >= CUTOFF])
    assert scored.probability.between(0, 1).all()

    is_slow = scored.slow.dropna().astype(bool)
    assert is_slow.equals(
        (requests.days > 30)[requests.valid & (requests.data_criacao >= CUTOFF)]
    )
    baseline_auc = roc_auc(
        agency_mean_baseline(requests, requests.days > 30)[is_slow.index], is_slow
    )
    assert roc_auc(scored.probability[is_slow.index], is_slow) >= baseline_auc - 0.01


def test_predicted_resolution_days_beat_agency_mean_baseline(spark, medium, requests):
    scored = to_pandas_by_key(predictions.predict_resolution_days(spark, medium))
    assert (scored.predicted_days >= 0).all()

    actual = np.log1p(scored.actual_days.dropna())
    assert np.allclose(actual, requests.log_days[actual.index])
    baseline_mae = (
        (agency_mean_baseline(requests, requests.log_days) - actual).abs().mean()
    )
    assert (np.log1p(scored.predicted_days) - actual).abs().mean() <= baseline_mae


@pytest.mark.parametrize(
    ("query", "label", "unknown", "predictor"),
    [
        (predictions.route_to_agency, "agencia", "NÃO INFORMADO", "wording"),
        (predictions.impute_borough, "bairro", "Não informado", "cell"),
    ],
)
def test_classifier_accuracy_meets_majority_vote_baseline(
    spark, medium, requests, query, label, unknown, predictor
):
    if predictor == "cell":
        requests = requests.dropna(subset="cell")
    has_label = requests[label] != unknown
    is_holdout = requests.data_criacao >= CUTOFF
    train_set = requests[has_label & (requests.data_criacao < CUTOFF)]
    predicted = to_pandas_by_key(query(spark, medium)).iloc[:, -1]
    assert predicted.index.equals(requests.index[is_holdout | ~has_label])
    assert predicted.isin(train_set[label]).all()

    eval_set = requests[has_label & is_holdout]
    majority_labels = train_set.groupby(predictor)[label].agg(
        lambda labels: labels.mode()[0]
    )
    baseline_accuracy = (
        eval_set[predictor].map(majority_labels) == eval_set[label]
    ).mean()
    assert (
        predicted[eval_set.index] == eval_set[label]
    ).mean() >= baseline_accuracy - 0.005


def test_empty_training_set_yields_zero_probability_and_null_label(spark, tmp_path):
    holdout_record = {
        "created_date": "2024-02-01",
        "closed_date": "2024-06-01",
        "agency": "A",
    }
    raw_df = raw_table(landing(spark, {"unique_key": 1} | holdout_record))
    slow_cases_df = predict_slow_cases(
        raw_df, Table(spark, f"{tmp_path}/a"), HOLDOUT_START, AS_OF
    )
    assert collect_sorted_rows(slow_cases_df) == [(1, True, 0.0)]
    routed_df = route_to_agency(raw_df, Table(spark, f"{tmp_path}/b"), HOLDOUT_START)
    assert collect_sorted_rows(routed_df) == [(1, "A", None)]


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(spark, medium):
    forecast_df = predictions.forecast_daily_volume(spark, medium)
    daily_counts_sql = "SELECT bairro, data_criacao::DATE, count(*) FROM {{staging_table}} GROUP BY ALL"
    counts = {
        (borough, day): n
        for borough, day, n in collect_sorted_rows(run_sql(medium, daily_counts_sql))
    }
    model_sse = naive_sse = 0
    for borough, day, actual, predicted in collect_sorted_rows(forecast_df):
        assert actual == counts.get((borough, day), 0)
        baseline_day = day - pd.Timedelta(weeks=(day - FORECAST_START).days // 7 + 1)
        model_sse += (predicted - actual) ** 2
        naive_sse += (counts.get((borough, baseline_day), 0) - actual) ** 2
    assert 0 < model_sse <= naive_sse

    history_df = inputs.facts(spark, medium).where(f"data_criacao < '{FORECAST_START}'")
    assert_results_equal(
        forecast_daily_volume(history_df, FORECAST_START).drop("actual"),
        forecast_df.drop("actual"),
    )


def test_forecast_trains_on_full_history(spark):
    old_mondays = pd.date_range("2019-01-07", periods=100, freq="7D").strftime(
        "%Y-%m-%d"
    )
    facts_df = landing_to_staging(
        landing(spark, *({"created_date": day} for day in (*old_mondays, "2024-12-01")))
    )
    forecast_rows = forecast_daily_volume(facts_df, FORECAST_START, horizon=7).collect()
    forecast_by_weekday = {row.day.weekday(): row.forecast for row in forecast_rows}
    assert forecast_by_weekday[0] > 2 * forecast_by_weekday[1]


@pytest.mark.parametrize("name", ["medium", "awkward"])
def test_zones_converge_to_compact_clusters_with_nearest_centroid_assignment(
    spark, request, name
):
    extract = request.getfixturevalue(name)
    zones = np.array(collect_sorted_rows(predictions.service_zones(spark, extract)))
    coordinates_sql = """
        SELECT coordenada_x_estado::DOUBLE AS x, coordenada_y_estado::DOUBLE AS y
        FROM {{raw_table}} WHERE x > 0 AND y > 0
    """
    points = np.array(collect_sorted_rows(run_sql(extract, coordinates_sql)))
    centroids = zones[:, 1:3]
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert zones[:, 0].tolist() == list(range(1, 21))
    assert centroids.tolist() == sorted(centroids.tolist())
    for index, (_, x, y, size, inertia) in enumerate(zones):
        in_cluster = squared_distances.argmin(axis=1) == index
        assert size == in_cluster.sum()
        assert inertia == pytest.approx(squared_distances[in_cluster, index].sum())
        assert np.linalg.norm(points[in_cluster].mean(axis=0) - (x, y)) <= 500
    assert zones[:, 4].sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 10


def test_small_input_yields_one_zone_per_distinct_point(spark):
    points = [(9, 1), (9, 1), (2, 5), (0, 5)]
    records = (
        {"x_coordinate_state_plane": x, "y_coordinate_state_plane": y}
        for x, y in points
    )
    zones_df = cluster_service_zones(raw_table(landing(spark, *records)))
    assert collect_sorted_rows(zones_df) == [
        (1, 2.0, 5.0, 1, 0.0),
        (2, 9.0, 1.0, 2, 0.0),
    ]
