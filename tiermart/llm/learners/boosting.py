"""Histogram-based gradient-boosted decision trees for binary classification, grown level-wise.

The splits and leaf values use the second-order gain of Chen and Guestrin (2016).
"""

from typing import NamedTuple

import numpy as np

from tiermart.llm.learners.numerics import sigmoid

_BINS = 32


class BoostedTrees(NamedTuple):
    """Complete binary trees of equal depth. Node n has children 2n and 2n + 1; the root is 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds for each feature row."""
        tree_ids = np.arange(len(self.leaves))
        num_leaves = self.leaves.shape[1]
        nodes = np.ones((len(rows), len(tree_ids)), np.int64)
        for _ in range(num_leaves.bit_length() - 1):
            feature_values = np.take_along_axis(
                rows, self.features[tree_ids, nodes], axis=1
            )
            nodes = 2 * nodes + (feature_values > self.thresholds[tree_ids, nodes])
        return self.leaves[tree_ids, nodes - num_leaves].sum(axis=1)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper edges of `_BINS` bins. The last edge and any unused edges are infinite."""
    distinct = np.unique(values)
    edges = (distinct[:-1] + distinct[1:]) / 2
    if len(edges) >= _BINS:
        edges = np.unique(np.quantile(values, np.arange(1, _BINS) / _BINS))
    return np.pad(edges, (0, _BINS - len(edges)), constant_values=np.inf)


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    rate: float,
    l2: float = 1.0,
) -> BoostedTrees:
    """Fit `trees` trees with logistic loss, each to the residuals of the previous trees."""
    edges = np.array([_bin_edges(column) for column in rows.T])
    bins = np.column_stack([np.searchsorted(*pair) for pair in zip(edges, rows.T)])
    flat_bins = bins + _BINS * np.arange(len(edges))
    num_leaves = 2**depth
    model = BoostedTrees(
        *(np.zeros((trees, num_leaves), dtype) for dtype in (np.int64, float, float))
    )
    margins = np.zeros(len(rows))
    row_indices = np.arange(len(rows))
    for tree in range(trees):
        predicted, nodes = sigmoid(margins), np.ones(len(rows), np.int64)
        derivatives = predicted - labels, predicted * (1 - predicted)
        hist_weights = [np.repeat(derivative, len(edges)) for derivative in derivatives]
        for level_size in 2 ** np.arange(depth):
            hist_indices = (
                (nodes - level_size)[:, None] * edges.size + flat_bins
            ).ravel()
            grad, hess = (
                np.bincount(hist_indices, weights, level_size * edges.size)
                .reshape(level_size, -1, _BINS)
                .cumsum(2)
                for weights in hist_weights
            )
            right_grad = grad[..., -1:] - grad
            right_hess = hess[..., -1:] - hess
            gains = grad**2 / (hess + l2) + right_grad**2 / (right_hess + l2)
            feature, split_bin = np.divmod(
                gains.reshape(level_size, -1).argmax(axis=1), _BINS
            )
            model.features[tree, level_size : 2 * level_size] = feature
            model.thresholds[tree, level_size : 2 * level_size] = edges[
                feature, split_bin
            ]
            nodes = 2 * nodes + (
                bins[row_indices, feature[nodes - level_size]]
                > split_bin[nodes - level_size]
            )
        grad, hess = (
            np.bincount(nodes - num_leaves, derivative, num_leaves)
            for derivative in derivatives
        )
        model.leaves[tree] = -rate * grad / (hess + l2)
        margins += model.leaves[tree, nodes - num_leaves]
    return model
