"""Small linear models that are trained on bounded samples and applied inside tasks."""

from __future__ import annotations

import numpy as np


def train_svm(rows: np.ndarray, positive: np.ndarray, steps: int = 200, decay: float = 1e-3) -> np.ndarray:
    """Weights (the last one the bias) of a linear support vector machine with squared hinge loss.

    Both classes weigh the same, however many rows each has. Accelerated gradient descent with a step from the largest
    row keeps it free of tuning and gives the same weights on every run.
    """
    rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    sign = np.where(positive, 1, -1).astype(rows.dtype)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(rows.dtype)
    step = float(1 / (2 * (rows * rows).sum(axis=1).max() + decay))
    weights = ahead = np.zeros(rows.shape[1], rows.dtype)
    for k in range(steps):
        short = np.maximum(0, 1 - sign * (rows @ ahead))
        moved = ahead + step * (2 * rows.T @ (share * sign * short) - decay * ahead)
        ahead = moved + k / (k + 3) * (moved - weights)
        weights = moved
    return weights


def train_logistic(rows: np.ndarray, target: np.ndarray, steps: int = 500, decay: float = 1e-4) -> np.ndarray:
    """Weights (the last one the bias) of a logistic regression on targets between 0 and 1."""
    rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    target = target.astype(rows.dtype)
    step = float(4 / ((rows * rows).sum(axis=1).mean() + decay))
    weights = ahead = np.zeros(rows.shape[1], rows.dtype)
    for k in range(steps):
        wrong = target - 1 / (1 + np.exp(-np.clip(rows @ ahead, -30, 30)))
        moved = ahead + step * (rows.T @ wrong / len(rows) - decay * ahead)
        ahead = moved + k / (k + 3) * (moved - weights)
        weights = moved
    return weights
