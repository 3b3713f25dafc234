"""The Adam optimizer (Kingma and Ba, 2015), with low beta values suited to a few dozen full-batch steps."""

from collections.abc import Sequence

import numpy as np

MEAN_DECAY, SQUARE_DECAY = 0.8, 0.9


class Adam:
    """Updates parameter arrays in place. Each has its own learning rate, either a scalar or an array."""

    def __init__(
        self,
        parameters: Sequence[np.ndarray],
        learning_rates: Sequence[float | np.ndarray],
    ):
        self.slots = list(
            zip(
                parameters,
                learning_rates,
                map(np.zeros_like, parameters),
                map(np.zeros_like, parameters),
            )
        )
        self.steps = 0

    def step(self, *gradients: np.ndarray) -> None:
        """Perform one optimization step, given one gradient per parameter array."""
        self.steps += 1
        for (parameter, learning_rate, first_moment, second_moment), gradient in zip(
            self.slots, gradients, strict=True
        ):
            first_moment += (1 - MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - SQUARE_DECAY) * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - SQUARE_DECAY**self.steps)) + 1e-12
            parameter -= (
                learning_rate * first_moment / (1 - MEAN_DECAY**self.steps) / scale
            )
