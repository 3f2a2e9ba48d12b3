"""The Adam optimizer, shared by the linear and neural network models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Decay rates of the first and second moments, and the stability term added outside the square root.
BETA_1 = 0.9
BETA_2 = 0.999
EPSILON = 1e-10


@dataclass
class Adam:
    """Stateful Adam optimizer with bias correction (Kingma and Ba, 2015)."""

    mean: np.ndarray | float = 0.0
    square: np.ndarray | float = 0.0
    steps: float = 0

    def direction(self, gradient: np.ndarray) -> np.ndarray:
        """Update the moment estimates and return the step to subtract from the weights at a learning rate of 1."""
        self.steps += 1
        self.mean = BETA_1 * self.mean + (1 - BETA_1) * gradient
        self.square = BETA_2 * self.square + (1 - BETA_2) * gradient * gradient
        rms = np.sqrt(self.square / (1 - BETA_2**self.steps))
        return self.mean / (1 - BETA_1**self.steps) / (rms + EPSILON)


def validate_schedule(steps: int, rate: float) -> None:
    """Raise ValueError if the step count is negative or the learning rate is not positive."""
    if steps < 0:
        raise ValueError(f"the number of steps must not be negative, got {steps}")
    if not rate > 0:
        raise ValueError(f"the learning rate must be positive, got {rate}")
