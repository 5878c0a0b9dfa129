"""The Adam optimizer (Kingma and Ba, 2015), for training small models in NumPy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam optimizer that updates ``parameters`` in place."""

    def __init__(self, parameters: Sequence[np.ndarray], learning_rate: float) -> None:
        self._rate, self._steps = learning_rate, 0
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Perform one optimization step. ``gradients`` must match the order of the parameters."""
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for (param, exp_avg, exp_avg_sq), gradient in zip(
            self._state, gradients, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
