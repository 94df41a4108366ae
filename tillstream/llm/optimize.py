"""Minimize a smooth convex loss with limited-memory BFGS (Liu and Nocedal, 1989)."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

# Maps a weight vector to its loss and gradient.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_MAX_BACKTRACKS = 40


def minimize(
    objective: Objective,
    num_weights: int,
    max_steps: int = 100,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Run L-BFGS from zero weights until the relative loss decrease is at most ``tolerance``."""
    weights = np.zeros(num_weights)
    loss, gradient = objective(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_steps):
        step = _compute_search_direction(gradient, history)
        for _ in range(_MAX_BACKTRACKS):
            new_loss, new_gradient = objective(weights + step)
            if new_loss <= loss + _SUFFICIENT_DECREASE * (gradient @ step):
                break
            step /= 2
        weights += step
        if loss - new_loss <= tolerance * abs(loss):
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        loss, gradient = new_loss, new_gradient
    return weights


def _compute_search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, ...]]
) -> np.ndarray:
    """Compute the quasi-Newton step by two-loop recursion over recent steps and gradient deltas."""
    if not history:
        return -gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
