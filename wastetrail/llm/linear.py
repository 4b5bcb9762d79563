"""A small logistic regression on sparse rows, shared by the text classifiers."""

from __future__ import annotations

import numpy as np


def fit_logistic(values: np.ndarray, columns: np.ndarray, starts: np.ndarray, targets: np.ndarray, width: int,
                 penalty: float, steps: int = 150) -> np.ndarray:
    """Weights that fit ``targets`` (0 to 1), with a ridge penalty.

    Row ``i`` holds ``values`` at ``columns`` from ``starts[i]`` to the next start; no row is empty.
    """
    rows = np.repeat(np.arange(len(targets)), np.diff(np.append(starts, len(columns))))
    weights, mean, spread = np.zeros(width), np.zeros(width), np.zeros(width)
    for step in range(1, steps + 1):
        margins = np.add.reduceat(values * weights[columns], starts)
        error = (sigmoid(margins) - targets) / len(targets)
        slope = np.bincount(columns, values * error[rows], width) + penalty * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        weights -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-9)
    return weights


def sigmoid(margin):
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
