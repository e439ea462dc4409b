"""Gradient descent for the small models in this package."""

from __future__ import annotations

import numpy as np


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a single parameter array in place."""

    def __init__(self, parameters: np.ndarray, learning_rate: float) -> None:
        self._parameters = parameters
        self._rate = learning_rate
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        """Apply one optimization step given the gradient of the loss."""
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        # The epsilon keeps the moving averages of unused parameters from decaying to subnormal floats, which are slow.
        self._square += 0.01 * (gradient * gradient + 1e-12 - self._square)
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self._parameters -= step_size * self._mean / np.sqrt(self._square)
