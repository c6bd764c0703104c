"""The Adam optimiser (Kingma and Ba, 2015), used to fit small models on bounded samples."""

from collections.abc import Callable

import numpy as np

Parameters = dict[str, np.ndarray]


def minimise(
    initial: Parameters,
    grad_fn: Callable[[Parameters], Parameters],
    steps: int,
    rate: float,
) -> Parameters:
    """Run Adam from the `initial` parameters, decaying the learning rate linearly from `rate` to zero."""
    params = {name: value.astype(np.float64) for name, value in initial.items()}
    first_moments = dict.fromkeys(params, 0.0)
    second_moments = dict.fromkeys(params, 0.0)
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for name, grad in grad_fn(params).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * grad
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * grad**2
            params[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return params
