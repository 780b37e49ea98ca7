"""Local numerical solvers for models whose size is independent of the corpus size."""

from collections import deque
from collections.abc import Callable

import numpy as np


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Minimize a smooth, strictly convex ``objective`` that returns ``(loss, gradient)``.

    Runs L-BFGS from the zero vector until the relative loss improvement over the last five steps
    falls below ``tolerance``.
    """
    params = np.zeros(n_params)
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    losses = deque([np.inf], maxlen=5)
    while losses[0] - loss > tolerance * max(loss, 1.0) and gradient @ gradient > 1e-12:
        losses.append(loss)
        step = -_lbfgs_direction(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (step @ gradient):
            step /= 2
        grad_delta = trial[1] - gradient
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
        params, (loss, gradient) = params + step, trial
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append((step @ direction) / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - (grad_delta @ direction) / (step @ grad_delta)) * step
    return direction


def nonnegative_least_squares(
    sparse_columns: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Find the weights ``x >= 0`` that minimize ``||A @ x - target||`` (Lawson and Hanson).

    ``A`` is sparse: each row of ``sparse_columns`` lists the 1-based row indices of the ones in a
    column of ``A``. Repeated indices are summed, and 0 is padding. At most ``len(target)`` weights
    are nonzero, so rounding them introduces little error.
    """
    weights = np.zeros(len(sparse_columns))
    residual = target.astype(float)
    error = np.inf
    active = np.zeros(0, int)
    matrix = np.zeros((0, len(target)))
    while residual @ residual < error:
        error = residual @ residual
        gains = np.append(0.0, residual)[sparse_columns.T].sum(axis=0)
        best = gains.argmax()
        if gains[best] <= 1e-7 * max(target.max(), 1):
            break
        active = np.append(active, best)
        matrix = np.vstack(
            [matrix, np.bincount(sparse_columns[best], minlength=len(target) + 1)[1:]]
        )
        while (
            (solution := np.linalg.solve(matrix @ matrix.T, matrix @ target)) < 0
        ).any():
            # Step towards the unconstrained solution until a weight is zero, then drop its column.
            current = weights[active]
            negative = np.flatnonzero(solution < 0)
            step_sizes = current[negative] / (current[negative] - solution[negative])
            weights[active] = np.maximum(
                current + step_sizes.min() * (solution - current), 0
            )
            dropped = negative[step_sizes.argmin()]
            weights[active[dropped]] = 0
            active = np.delete(active, dropped)
            matrix = np.delete(matrix, dropped, axis=0)
        weights[active] = solution
        residual = target - solution @ matrix
    return weights
