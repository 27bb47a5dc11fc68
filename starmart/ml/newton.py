"""Newton's method for convex losses where each evaluation requires a full table scan."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from starmart.errors import StarmartError

MAX_PASSES = 200


class Derivatives(NamedTuple):
    loss: float
    gradient: np.ndarray
    hessian: np.ndarray


def minimize(
    objective: Callable[[np.ndarray], Derivatives],
    initial_params: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Take Newton steps until the predicted loss decrease is below ``tolerance``.

    Backtrack by halving any step that increases the loss.
    """
    best_params = initial_params
    best_loss = math.inf
    step = np.zeros_like(initial_params)
    for _ in range(MAX_PASSES):
        loss, gradient, hessian = objective(best_params - step)
        if loss <= best_loss:
            best_params, best_loss = best_params - step, loss
            step = np.linalg.solve(hessian, gradient)
            if gradient @ step < tolerance:
                return best_params - step
        else:
            step = step / 2
    raise StarmartError(f"the fit did not converge in {MAX_PASSES} passes")
