"""Logistic regression on a bounded number of rows."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(features: np.ndarray, target: np.ndarray, penalty: float = 1.0, steps: int = 25, importance: np.ndarray | float = 1.0) -> np.ndarray:
    """Weights, the last one the intercept, for targets between 0 and 1, by Newton's method.

    A row counts ``importance`` times.
    """
    rows = np.hstack([features, np.ones((len(features), 1))])
    ridge = np.full(rows.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        p = sigmoid(rows @ weights)
        slope = rows.T @ (importance * (p - target)) + ridge * weights
        bend = (rows * (importance * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ rows + np.diag(ridge)
        step = np.linalg.solve(bend, slope)
        weights -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return weights
