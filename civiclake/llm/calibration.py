"""Calibrate per-document features into probabilities with logistic regression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

_NEWTON_STEPS = 100


@dataclass(frozen=True)
class Calibration:
    """Logistic regression model that maps features to a probability."""

    slopes: np.ndarray
    intercept: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid((features * self.slopes).sum(axis=1) + self.intercept)


def calibrate(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 0.1
) -> Calibration:
    """Fit an L2-regularised logistic regression to 0/1 labels.

    Regularisation keeps the coefficients finite when the classes are separable or one is missing.
    With no training rows, the model always predicts 0.5.
    """
    num_rows, num_features = features.shape
    if not num_rows:
        return Calibration(np.zeros(num_features), 0.0)
    mean = features.mean(axis=0)
    std = features.std(axis=0)
    std[std < 1e-9] = np.inf
    design = np.column_stack([(features - mean) / std, np.ones(num_rows)])

    def loss(coefs: np.ndarray) -> float:
        log_odds = design @ coefs
        return (
            weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + ridge * (coefs @ coefs) / 2
        )

    coefs = np.zeros(num_features + 1)
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design @ coefs)
        gradient = design.T @ (weights * (probs - labels)) + ridge * coefs
        hessian = (design.T * (weights * probs * (1 - probs))) @ design
        step = np.linalg.solve(hessian + ridge * np.eye(num_features + 1), gradient)
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs -= step
        if np.abs(step).max() < 1e-8:
            break
    slopes = coefs[:-1] / std
    return Calibration(slopes, float(coefs[-1] - slopes @ mean))


def calibrate_from_sample(sample: DataFrame) -> Calibration:
    """Collect a bounded sample of `label`, `weight` and feature columns and run `calibrate`."""
    table = sample.toArrow().sort_by([(name, "ascending") for name in sample.columns])
    labels, weights, *features = (column.to_numpy() for column in table.columns)
    return calibrate(np.column_stack(features), labels, weights)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
