"""A linear-chain conditional random field (CRF) with binary labels (Lafferty et al., 2001).

A label sequence's score is the sum of the emission scores of the items labelled 1, plus `coupling`
for each adjacent pair with the same label. An item's emission score is linear in its own features
and those of both neighbours. With two labels, a forward or backward message is a single log-odds.
"""

from typing import NamedTuple

import numpy as np

from tiermart.llm.learners.numerics import minimise, sigmoid


class ChainBatch:
    """Concatenated chains, indexed so that each time step is vectorised across all of them."""

    def __init__(self, lengths: np.ndarray):
        lengths = lengths[lengths > 0]
        longest_first = np.argsort(-lengths)
        ends = np.cumsum(lengths)
        self.firsts = (ends - lengths)[longest_first]
        self.lasts = (ends - 1)[longest_first]
        self.followed = np.delete(np.arange(lengths.sum()), self.lasts)
        steps = np.arange(1, lengths.max(initial=0))
        self._unfinished = np.searchsorted(-lengths[longest_first], -steps)

    def with_neighbours(self, features: np.ndarray) -> np.ndarray:
        """Concatenate each item's features and bias term with those of the previous and next item."""
        current = np.column_stack([features, np.ones(len(features))])
        before = np.zeros_like(current)
        after = np.zeros_like(current)
        before[self.followed + 1], after[self.followed] = (
            current[self.followed],
            current[self.followed + 1],
        )
        return np.hstack([current, before, after])

    def sweep(
        self, emissions: np.ndarray, coupling: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's forward and backward log-odds. Both include its own emission score."""
        forward = emissions.copy()
        backward = emissions.copy()
        for beliefs, starts, direction in (
            (forward, self.firsts, 1),
            (backward, self.lasts, -1),
        ):
            for step, num_active in enumerate(self._unfinished):
                positions = starts[:num_active] + step * direction
                log_odds = beliefs[positions]
                message = np.logaddexp(log_odds + coupling, 0) - np.logaddexp(
                    log_odds, coupling
                )
                beliefs[positions + direction] += message
        return forward, backward


class LinearChainCrf(NamedTuple):
    """A fitted linear-chain CRF."""

    weights: np.ndarray
    coupling: float

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 for each item, given its whole chain."""
        chains = ChainBatch(lengths)
        emissions = (chains.with_neighbours(features) * self.weights).sum(axis=1)
        forward, backward = chains.sweep(emissions, self.coupling)
        return sigmoid(forward + backward - emissions)


def log_loss(
    parameters: np.ndarray,
    design_matrix: np.ndarray,
    labels: np.ndarray,
    chains: ChainBatch,
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood and its gradient. The last parameter is the coupling."""
    emissions = design_matrix @ parameters[:-1]
    coupling = parameters[-1]
    forward, backward = chains.sweep(emissions, coupling)
    left = forward[chains.followed]
    right = backward[chains.followed + 1]
    final_log_odds = forward[chains.lasts]
    log_partition = (
        np.logaddexp(left, coupling).sum() + np.logaddexp(final_log_odds, 0).sum()
    )
    matches = np.sum(labels[chains.followed] == labels[chains.followed + 1])
    match_probs = sigmoid(
        coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
    )
    residuals = sigmoid(forward + backward - emissions) - labels
    gradient = np.append(residuals @ design_matrix, match_probs.sum() - matches)
    return log_partition - emissions @ labels - coupling * matches, gradient


def fit_crf(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, l2: float
) -> LinearChainCrf:
    """Maximise the L2-regularised conditional likelihood. With no items, every marginal is 0.5."""
    chains = ChainBatch(lengths)
    design_matrix = chains.with_neighbours(features)
    num_items = max(1, len(labels))

    def regularised_loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = log_loss(parameters, design_matrix, labels, chains)
        l2_grad = l2 * parameters
        return (loss + l2_grad @ parameters / 2) / num_items, (
            gradient + l2_grad
        ) / num_items

    parameters = minimise(regularised_loss, np.zeros(design_matrix.shape[1] + 1))
    return LinearChainCrf(parameters[:-1], float(parameters[-1]))
