"""Minimize a smooth convex function of a model's weights."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 6
_TOLERANCE = 1e-4


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimize `objective` using L-BFGS with backtracking line search. `objective` returns (value, gradient)."""
    point, (value, gradient) = initial_point, objective(initial_point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        while True:
            expected_decrease = -(gradient @ step)
            if expected_decrease <= _TOLERANCE * max(abs(value), _TOLERANCE):
                return point
            new_value, new_gradient = objective(point + step)
            if new_value <= value - expected_decrease / 1000:
                break
            step /= 2
        if (gradient_delta := new_gradient - gradient) @ step > 0:
            history.append((step, gradient_delta))
        point = point + step
        value = new_value
        gradient = new_gradient
    return point


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from recent steps (two-loop recursion)."""
    if not history:
        return gradient / max(1.0, np.abs(gradient).max() / 10)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += step * (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        )
    return direction
