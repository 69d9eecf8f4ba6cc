"""Logistic regression for a bounded sample with a small number of features."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_STEPS, TOLERANCE = 100, 1e-9


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit weights that minimize the logistic loss plus ``l2_penalty / 2`` times their squared distance from ``prior``.

    Uses Newton's method with step halving. Returns the prior if there are no rows.
    """

    def loss(weights: np.ndarray) -> float:
        margins = (2 * labels - 1) * (features @ weights)
        return np.logaddexp(0, -margins).sum() + l2_penalty / 2 * np.sum(
            (weights - prior) ** 2
        )

    weights = np.array(prior, float)
    for _ in range(MAX_STEPS):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probabilities - labels) + l2_penalty * (
            weights - prior
        )
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while np.abs(step).max() > TOLERANCE and loss(weights - step) > current_loss:
            step /= 2
        if np.abs(step).max() <= TOLERANCE:
            break
        weights -= step
    return weights


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))
