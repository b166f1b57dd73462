"""Platt scaling for converting raw classifier scores to probabilities (Platt 1999)."""

from dataclasses import dataclass

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class Calibration:
    """Logistic mapping from raw scores to probabilities. The defaults treat scores as log-odds."""

    slope: float = 1.0
    intercept: float = 0.0

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * np.asarray(scores, np.float64) + self.intercept)


def calibrate(
    scores: np.ndarray, labels: np.ndarray, tolerance: float = 1e-9
) -> Calibration:
    """Fit a calibration to held-out scores with damped Newton steps. Return the default if either class is missing.

    Targets are smoothed towards 0.5 so that the slope stays finite even for perfectly separable classes.
    """
    labels = np.asarray(labels, bool)
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    if not num_positives or not num_negatives:
        return Calibration()
    targets = np.where(
        labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    design = np.column_stack([np.asarray(scores, np.float64), np.ones(len(labels))])

    def loss(params: np.ndarray) -> float:
        return np.mean(np.logaddexp(0, design @ params) - targets * (design @ params))

    params = np.zeros(2)
    while True:
        probs = sigmoid(design @ params)
        step = np.linalg.pinv(design.T * (probs * (1 - probs)) @ design) @ (
            design.T @ (targets - probs)
        )
        new_params = min(
            (params + step / 2**halvings for halvings in range(16)), key=loss
        )
        if not loss(params) - loss(new_params) > tolerance:
            return Calibration(*new_params.tolist())
        params = new_params
