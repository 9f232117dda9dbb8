"""Gradient descent for the small classifiers."""

from collections.abc import Callable

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    x0: np.ndarray,
    n_steps: int,
    rate: float | np.ndarray,
) -> np.ndarray:
    """Minimise an objective using Adam (Kingma and Ba, 2015) with linear learning rate decay."""
    params = x0.copy()
    first_moment = np.zeros_like(x0)
    second_moment = np.zeros_like(x0)
    for step in range(1, n_steps + 1):
        grad = grad_fn(params)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params -= rate * (1 - step / (n_steps + 1)) * direction
    return params
