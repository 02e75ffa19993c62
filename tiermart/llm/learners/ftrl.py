"""FTRL-proximal logistic regression (McMahan et al., "Ad Click Prediction", 2013)."""

import numpy as np

from tiermart.llm.learners.numerics import sigmoid


class Ftrl:
    """An online learner over `size` features with per-coordinate learning rates.

    A feature's learning rate decays as its gradients accumulate, so rare features learn quickly.
    Its weight is exactly zero until the magnitude of its accumulated gradient exceeds `l1`.
    """

    def __init__(self, size: int, alpha: float, beta: float, l1: float, l2: float):
        self._alpha = alpha
        self._beta = beta
        self._l1 = l1
        self._l2 = l2
        self._sums = np.zeros(size, np.float32)
        self._squares = np.zeros(size, np.float32)

    def _weights(self, sums: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        soft_thresholded = sums - np.clip(sums, -self._l1, self._l1)
        return -soft_thresholded / ((self._beta + grad_norms) / self._alpha + self._l2)

    def update(self, indices: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update the model with one sparse example. Its feature `indices` must be distinct."""
        sums = self._sums[indices]
        squares = self._squares[indices]
        grad_norms = np.sqrt(squares)
        weights = self._weights(sums, grad_norms)
        gradient = (sigmoid(weights @ values) - label) * values
        squares += gradient * gradient
        self._sums[indices] = (
            sums + gradient - (np.sqrt(squares) - grad_norms) / self._alpha * weights
        )
        self._squares[indices] = squares

    def sparse_weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted indices of the non-zero weights, and their values."""
        indices = np.flatnonzero(np.abs(self._sums) > self._l1).astype(np.int32)
        return indices, self._weights(
            self._sums[indices], np.sqrt(self._squares[indices])
        )
