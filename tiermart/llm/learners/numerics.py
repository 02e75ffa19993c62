"""The logistic function and a minimiser for smooth losses with a few dozen parameters."""

from collections.abc import Callable

import numpy as np

_SUFFICIENT_DECREASE = 1e-4
_SMALLEST_STEP = 1e-10


def sigmoid(log_odds):
    """Convert log-odds to a probability without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_steps: int = 150,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise by BFGS with backtracking line search. `loss_fn` returns the loss and gradient."""
    x, identity = x0, np.eye(len(x0))
    inv_hessian = identity
    loss, grad = loss_fn(x)
    for _ in range(max_steps):
        if np.abs(grad).max() < tolerance:
            break
        step = -inv_hessian @ grad
        while (trial := loss_fn(x + step))[0] > loss + _SUFFICIENT_DECREASE * (
            grad @ step
        ):
            step = step / 2
            if np.abs(step).max() < _SMALLEST_STEP:
                return x
        grad_delta = trial[1] - grad
        if (curvature := step @ grad_delta) > 0:
            projection = identity - np.outer(step, grad_delta) / curvature
            inv_hessian = (
                projection @ inv_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
        x, (loss, grad) = x + step, trial
    return x
