"""Calibration of raw scores to probabilities."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class Calibration:
    """Maps a raw score to the probability of label 1 as `logistic(intercept + slope * score)`."""

    intercept: float
    slope: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return logistic(self.intercept + self.slope * np.asarray(scores, dtype=float))

    def loss(
        self, scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> float:
        """Return the weighted negative log-likelihood of the labels."""
        logits = self.intercept + self.slope * scores
        return float(weights @ (np.logaddexp(0, logits) - labels * logits))

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> Calibration:
        """Fit by Platt scaling. Smoothed targets keep the slope finite for separable classes."""
        n_positive = labels.sum()
        n_negative = (1 - labels).sum()
        targets = np.where(
            labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        mean, std = scores.mean(), scores.std() or 1.0
        design = np.column_stack([np.ones(len(scores)), (scores - mean) / std])

        def loss(coefficients: np.ndarray) -> float:
            logits = design @ coefficients
            return weights @ (np.logaddexp(0, logits) - targets * logits)

        coefficients = np.zeros(2)
        for _ in range(100):
            fitted = logistic(design @ coefficients)
            hessian = (design.T * weights * fitted * (1 - fitted)) @ design
            step = np.linalg.lstsq(hessian, design.T @ (weights * (targets - fitted)))[
                0
            ]
            while (
                loss(coefficients + step) > loss(coefficients)
                and np.abs(step).max() > 1e-9
            ):
                step /= 2
            coefficients += step
            if np.abs(step).max() < 1e-8:
                break
        slope = coefficients[1] / std
        return cls(float(coefficients[0] - slope * mean), float(slope))
