"""Logistic regression for models small enough to fit on one machine."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -500, 500)))


def fit_logistic(
    values: np.ndarray,
    columns: np.ndarray,
    rows: np.ndarray,
    labels: np.ndarray,
    n_columns: int,
    penalty: float,
    steps: int = 200,
) -> tuple[np.ndarray, float]:
    """Weights and intercept of an L2-penalised logistic regression on sparse (row, column, value) entries.

    Accelerated gradient descent with a step from the largest row norm; with
    one class only, the weights stay near 0 and the intercept tells the class.
    """
    n = len(labels)
    weights, bias = np.zeros(n_columns), 0.0
    if not n:
        return weights, bias
    y = labels.astype(np.float64)
    bias = float(np.log((y.sum() + 0.5) / (n - y.sum() + 0.5)))
    norm = np.bincount(rows, values * values, minlength=n).mean() + 1.0
    step = 4.0 / (norm + 4.0 * penalty)
    look_w, look_b = weights.copy(), bias
    for i in range(steps):
        score = np.bincount(rows, values * look_w[columns], minlength=n) + look_b
        error = (sigmoid(score) - y) / n
        new_w = look_w - step * (np.bincount(columns, values * error[rows], minlength=n_columns) + penalty * look_w)
        new_b = look_b - step * error.sum()
        momentum = i / (i + 3)
        look_w, look_b = new_w + momentum * (new_w - weights), new_b + momentum * (new_b - bias)
        weights, bias = new_w, new_b
    return weights, float(bias)
