"""Logistic regression on a bounded sample."""

from __future__ import annotations

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Return the weights that minimise the mean logistic loss plus ``l2_penalty / 2`` times their squared L2 norm.

    Uses Newton's method with backtracking line search. No intercept is fitted. Empty input gives zero weights.
    """
    num_rows = max(len(features), 1)
    weights = np.zeros(features.shape[1])

    def compute_loss(candidate: np.ndarray) -> float:
        margins = features @ candidate
        return (
            np.logaddexp(0, margins) - targets * margins
        ).sum() / num_rows + l2_penalty / 2 * candidate @ candidate

    while True:
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (predicted - targets) / num_rows + l2_penalty * weights
        hessian = (
            features.T * (predicted * (1 - predicted))
        ) @ features / num_rows + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-12:
            return weights
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
