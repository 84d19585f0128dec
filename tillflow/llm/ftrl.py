"""Online logistic regression with FTRL-Proximal (McMahan et al., 2013).

Each coordinate has its own learning rate, which decays as its squared gradients accumulate. Its weight
is exactly zero unless the magnitude of its accumulator ``z`` exceeds the L1 penalty.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Example(NamedTuple):
    """A sparse training example: unique feature indices, their values, and a label of 0 or 1."""

    features: np.ndarray
    values: np.ndarray
    label: int


def logistic(margin: float) -> float:
    """Convert a margin to a probability with the sigmoid function."""
    return float(np.exp(-np.logaddexp(0.0, -float(margin))))


@dataclass(frozen=True)
class Ftrl:
    """Optimizer with learning rate ``alpha / (beta + sqrt(n))`` and L1/L2 penalties. *State* is the paper's z and n."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 1.5
    l2: float = 0.1

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the per-coordinate weights from the accumulators ``z`` and ``n``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(self, state: np.ndarray, examples: Iterable[Example]) -> np.ndarray:
        """Return a copy of ``state`` after one update step per example."""
        z, n = new_state = state.copy()
        for features, values, label in examples:
            old_z, old_n = z[features], n[features]
            weights = self.weights(old_z, old_n)
            gradient = (logistic(weights @ values) - label) * values
            n[features] = new_n = old_n + gradient**2
            z[features] = (
                old_z
                + gradient
                - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
            )
        return new_state
