"""Gradient descent for the small models that are fitted on bounded samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Parameters = dict[str, np.ndarray]

# Adam's decay rates (beta1, beta2) for the first and second moments of the gradient.
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


def minimize(
    parameters: Parameters,
    gradient_fn: Callable[[], Parameters],
    steps: int,
    rate: float,
) -> None:
    """Update ``parameters`` in place using Adam, with cosine learning rate decay to zero."""
    first_moments = {name: np.zeros_like(value) for name, value in parameters.items()}
    second_moments = {name: np.zeros_like(value) for name, value in parameters.items()}
    for step in range(1, steps + 1):
        step_size = rate * (1 + np.cos(np.pi * (step - 1) / steps)) / 2
        step_size *= np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
        for name, gradient in gradient_fn().items():
            first_moments[name] += (1 - _MEAN_DECAY) * (gradient - first_moments[name])
            second_moments[name] += (1 - _SQUARE_DECAY) * (
                gradient * gradient - second_moments[name]
            )
            parameters[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
