"""A small logistic regression for bounded labelled samples."""

from __future__ import annotations

import numpy as np


def fit_logistic(rows: np.ndarray, labels: np.ndarray, *, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights (the last one is the constant) by Newton's method with a ridge penalty.

    With one class only, or no row, every weight is zero but the constant.
    """
    x = np.column_stack([rows, np.ones(len(labels))])
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    if len(set(labels.tolist())) < 2:
        weights[-1] = 4.0 * (2.0 * labels.mean() - 1.0) if len(labels) else 0.0
        return weights
    for _ in range(steps):
        p = 1.0 / (1.0 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - labels) + ridge * weights
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), gradient)
        weights -= change
        if np.abs(change).max() < 1e-6:
            break
    return weights
