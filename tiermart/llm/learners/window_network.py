"""A feed-forward network that predicts a masked token from the context tokens on both sides.

The context embeddings are concatenated and passed through one ReLU layer. The output is a two-level
hierarchical softmax (Goodman, 2001) over `BRANCHES` branches with `BRANCHES` leaves each. This
gives exact probabilities for all `OUTPUTS` at a fraction of the cost of a flat softmax.
"""

from itertools import accumulate, pairwise
from math import prod

import numpy as np

RADIUS = 2
INPUTS = 8192
BRANCHES = 32
OUTPUTS = BRANCHES**2
_EMBEDDING = 16
_HIDDEN = 32
_SHAPES = (
    (INPUTS, _EMBEDDING),
    (2 * RADIUS * _EMBEDDING, _HIDDEN),
    (_HIDDEN,),
    (_HIDDEN, BRANCHES),
    (BRANCHES, _HIDDEN, BRANCHES),
)
PARAMETERS = sum(map(prod, _SHAPES))
_LAYERS = [slice(*span) for span in pairwise(accumulate(map(prod, _SHAPES), initial=0))]
# Indices of each input's embedding in the parameter vector, viewed as pairs of values.
_EMBEDDING_PAIRS = np.arange(INPUTS * _EMBEDDING // 2).reshape(INPUTS, -1)
# Within this range, exponentials neither overflow nor underflow in single precision.
_LOGIT_LIMIT = 40


def _softmax(logits: np.ndarray) -> np.ndarray:
    if logits.min() < -_LOGIT_LIMIT or logits.max() > _LOGIT_LIMIT:
        np.clip(logits, -_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits)
    np.exp(logits, out=logits)
    logits /= (logits @ np.ones(BRANCHES, logits.dtype))[:, None]
    return logits


def _view_as_complex(values: np.ndarray) -> np.ndarray:
    """View adjacent values as complex numbers, so that a scatter-add updates two at a time."""
    return values.ravel().view(np.result_type(values, np.complex64))


class WindowNetwork:
    """A network whose layers are views of one flat vector. Hidden unit 0 is a constant bias unit."""

    def __init__(self, parameters: np.ndarray):
        self.parameters = parameters
        layers = (
            parameters[layer].reshape(shape) for layer, shape in zip(_LAYERS, _SHAPES)
        )
        self.embeddings, self.mixing, self.offsets, self.branching, self.leafing = (
            layers
        )

    @classmethod
    def untrained(cls, frequencies: np.ndarray) -> "WindowNetwork":
        """Initialise a network that predicts the unigram `frequencies`, regardless of context."""
        network = cls(np.zeros(PARAMETERS, np.float32))
        rng = np.random.default_rng(0)
        network.embeddings[:] = rng.normal(0, 0.1, network.embeddings.shape)
        network.mixing[:] = rng.normal(
            0, len(network.mixing) ** -0.5, network.mixing.shape
        )
        priors = (frequencies / frequencies.sum() + 1e-12).reshape(BRANCHES, BRANCHES)
        network.branching[0] = np.log(priors.sum(axis=1))
        network.leafing[:, 0] = np.log(priors / priors.sum(axis=1, keepdims=True))
        return network

    def log_probabilities(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the log-probability of each target, given its context window."""
        forward = _ForwardPass(self, windows, targets)
        result = np.empty(len(targets))
        branch_log_probs = np.log(
            forward.branches.take(forward.true_branch), dtype=float
        )
        leaf_log_probs = np.log(forward.leaves.take(forward.true_leaf), dtype=float)
        result[forward.order] = branch_log_probs + leaf_log_probs
        return result

    def gradient(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the negative log-likelihood, summed over the targets."""
        forward = _ForwardPass(self, windows, targets)
        grads = WindowNetwork(np.zeros_like(self.parameters))
        branch_errors = forward.branches
        leaf_errors = forward.leaves
        branch_errors.ravel()[forward.true_branch] -= 1
        leaf_errors.ravel()[forward.true_leaf] -= 1

        grads.branching[:] = forward.hidden.T @ branch_errors
        hidden_errors = branch_errors @ self.branching.T
        # `branch_errors` is no longer needed, so reuse its buffer to backpropagate the leaf errors.
        leaf_hidden_errors = branch_errors
        for rows, weights, weight_grad in zip(
            forward.rows_by_branch, self.leafing, grads.leafing
        ):
            errors = leaf_errors[rows]
            forward.hidden[rows].T.dot(errors, weight_grad)
            errors.dot(weights.T, leaf_hidden_errors[rows])
        hidden_errors += leaf_hidden_errors
        hidden_errors *= forward.hidden > 0
        hidden_errors[:, 0] = 0

        grads.offsets[:] = np.einsum("ij->j", hidden_errors)
        grads.mixing[:] = forward.inputs.T @ hidden_errors
        input_errors = np.matmul(hidden_errors, self.mixing.T, out=forward.inputs)
        pair_indices = _EMBEDDING_PAIRS.take(forward.windows, axis=0).ravel()
        np.add.at(
            _view_as_complex(grads.embeddings),
            pair_indices,
            _view_as_complex(input_errors),
        )
        return grads.parameters


class _ForwardPass:
    """The activations for a batch. Rows are sorted by target branch, as given by `order`."""

    def __init__(
        self, network: WindowNetwork, windows: np.ndarray, targets: np.ndarray
    ):
        self.order = np.argsort(targets.astype(np.uint16), kind="stable")
        self.windows, targets = windows.take(self.order, axis=0), targets[self.order]
        branch = targets // BRANCHES
        row_starts = np.arange(len(targets)) * BRANCHES
        self.true_branch = row_starts + branch
        self.true_leaf = row_starts + targets - branch * BRANCHES
        bounds = np.searchsorted(branch, np.arange(BRANCHES + 1)).tolist()
        self.rows_by_branch = [slice(*span) for span in pairwise(bounds)]

        self.inputs = network.embeddings.take(self.windows, axis=0).reshape(
            len(targets), -1
        )
        self.hidden = self.inputs @ network.mixing
        self.hidden += network.offsets
        # `np.maximum` is several times faster against an array of zeros than against a scalar.
        self.leaves = np.zeros_like(self.hidden)
        np.maximum(self.hidden, self.leaves, out=self.hidden)
        self.hidden[:, 0] = 1
        self.branches = _softmax(self.hidden @ network.branching)
        for rows, weights in zip(self.rows_by_branch, network.leafing):
            self.hidden[rows].dot(weights, self.leaves[rows])
        _softmax(self.leaves)
