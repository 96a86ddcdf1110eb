"""Logistic regression on a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Logistic:
    """Standardised features with a weight each; ``base`` is the log-odds of label 1 in the sample."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    base: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -10, 10) @ self.weights + self.bias


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 25) -> Logistic:
    """Newton's method; with one class only, the weights are zero and the log-odds constant."""
    n, width = features.shape
    base = float(np.log((labels.sum() + 1) / (n - labels.sum() + 1)))
    mean, scale = (features.mean(axis=0), features.std(axis=0) + 1e-6) if n else (np.zeros(width), np.ones(width))
    if n == 0 or labels.min() == labels.max():
        return Logistic(mean, scale, np.zeros(width), base, base)
    x = np.column_stack([np.clip((features - mean) / scale, -10, 10), np.ones(n)])
    penalty = np.append(np.full(width, ridge), 1e-6)
    beta = np.append(np.zeros(width), base)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (chance - labels) + penalty * beta
        bend = (x * (chance * (1 - chance) + 1e-9)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(bend, slope)
        beta -= step
        if np.abs(step).max() < 1e-6:
            break
    return Logistic(mean, scale, beta[:-1], float(beta[-1]), base)
