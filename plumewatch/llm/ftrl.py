"""FTRL-proximal logistic regression over binary features (McMahan et al. 2013)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser with per-coordinate learning rate `alpha / (beta + sqrt(n))`, where n sums the squared gradients.

    A weight stays exactly 0 until its accumulated gradient exceeds `l1` in magnitude. The intercept is not regularised.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.0
    epochs: int = 8

    def __post_init__(self) -> None:
        if min(self.alpha, self.beta, self.epochs) <= 0 or min(self.l1, self.l2) < 0:
            raise ValueError(
                "alpha, beta and epochs must be positive, and l1 and l2 not negative"
            )

    def fit(
        self,
        examples: Sequence[np.ndarray],
        labels: np.ndarray,
        feature_values: np.ndarray,
        base_margins: np.ndarray,
    ) -> tuple[np.ndarray, float]:
        """Fit the weights and intercept to add to a base model whose margins on the examples are `base_margins`.

        Each example is an array of distinct feature indices. Feature `i` has value `feature_values[i]` when present.
        """
        z = np.zeros(len(feature_values))
        n = np.zeros(len(feature_values))
        intercept = intercept_n = 0.0
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for row in rng.permutation(len(examples)):
                features = examples[row]
                active_z = z[features]
                active_n = n[features]
                x = feature_values[features]
                sqrt_n = np.sqrt(active_n)
                weights = self._weights(active_z, sqrt_n)
                error = (
                    sigmoid(base_margins[row] + intercept + weights @ x) - labels[row]
                )
                gradient = error * x
                active_n += gradient**2
                z[features] = (
                    active_z
                    + gradient
                    - (np.sqrt(active_n) - sqrt_n) / self.alpha * weights
                )
                n[features] = active_n
                intercept_n += error**2
                intercept -= error * self.alpha / (self.beta + np.sqrt(intercept_n))
        return self._weights(z, np.sqrt(n)), float(intercept)

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )


def sigmoid(margins: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
