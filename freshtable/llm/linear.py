"""Sparse logistic regression trained with follow-the-regularised-leader updates."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

Example = tuple[np.ndarray, np.ndarray]


def sigmoid(values: np.ndarray | float) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(values, -40, 40)))


def train_ftrl(examples: Sequence[Example], labels: np.ndarray, size: int, *,
               alpha: float = 0.5, beta: float = 1.0, l1: float = 0.1, l2: float = 0.01,
               epochs: int = 4, seed: int = 7) -> np.ndarray:
    """Weights of a logistic regression over ``size`` hashed features.

    Each example holds distinct feature numbers and their values.  Every
    coordinate keeps its own learning rate, and ``l1`` leaves features without
    evidence at exactly zero.  Feature 0 is the intercept and is always on.
    """
    pull, seen = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = pull[at]
        rate = (beta + np.sqrt(seen[at])) / alpha + l2
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / rate)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for k in order.permutation(len(examples)):
            at, value = examples[k]
            w = weights(at)
            slope = (sigmoid(w @ value) - labels[k]) * value
            square = slope * slope
            pull[at] += slope - (np.sqrt(seen[at] + square) - np.sqrt(seen[at])) / alpha * w
            seen[at] += square
    return weights(slice(None)).astype(np.float32)
