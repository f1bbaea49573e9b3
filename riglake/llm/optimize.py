"""Limited-memory BFGS (L-BFGS) optimizer for linear models fitted on a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(
    objective: Objective,
    num_params: int,
    max_iterations: int = 150,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Find the minimizer of a smooth convex function, starting at zero. ``objective`` returns (value, gradient)."""
    params = np.zeros(num_params)
    history = deque(maxlen=10)
    value, gradient = objective(params)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(30):
            new_value, new_gradient = objective(params + step)
            if new_value <= value + 1e-4 * gradient @ step:
                break
            step /= 2
        if step @ (gradient_delta := new_gradient - gradient) > 1e-12:
            history.append((step, gradient_delta))
        params = params + step
        improvement = value - new_value
        value = new_value
        gradient = new_gradient
        if improvement <= tolerance * max(abs(value), 1):
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ result / (step @ gradient_delta))
        result -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    result *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        result += (
            alphas.pop() - gradient_delta @ result / (step @ gradient_delta)
        ) * step
    return result
