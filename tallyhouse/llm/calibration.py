"""Calibrate classifier margins with Platt scaling (Platt, "Probabilistic outputs for support vector machines", 1999)."""

from typing import NamedTuple

import numpy as np

NEWTON_STEPS = 50


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


class Calibration(NamedTuple):
    slope: float
    intercept: float

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.intercept)


def calibrate(
    margins: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> Calibration:
    """Fit a logistic curve to margins and their boolean labels, weighted by ``counts``.

    Targets are smoothed away from 0 and 1, which keeps the coefficients finite when the classes are separable.
    """
    n_positive = counts[labels].sum()
    n_negative = counts[~labels].sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return counts @ (np.logaddexp(0, logits) - targets * logits)

    weights = np.array([0.0, np.log((n_positive + 1) / (n_negative + 1))])
    for _ in range(NEWTON_STEPS):
        probabilities = sigmoid(design_matrix @ weights)
        hessian = design_matrix.T * (
            counts * probabilities * (1 - probabilities)
        ) @ design_matrix + 1e-9 * np.eye(2)
        step = np.linalg.solve(
            hessian, design_matrix.T @ (counts * (probabilities - targets))
        )
        weights = min(
            (weights - step / 2**n_halvings for n_halvings in range(8)), key=log_loss
        )
    return Calibration(*weights.tolist())
