"""Logistic regression on a bounded sample with sparse features."""

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ROWS_PER_BATCH = 250
_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-6


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    feature_indices: pa.ListArray,
    feature_values: pa.ListArray,
    feature_scales: np.ndarray,
    labels: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize log loss plus an L2 `penalty` on the weights.

    `feature_indices` and `feature_values` hold each row's sparse feature vector. Each value is
    multiplied by its feature's scale; unlisted features are 0. `labels` must contain both classes.
    """

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        loss = penalty / 2 * weights @ weights
        gradient = np.append(penalty * weights, 0)
        scaled_weights = weights * feature_scales
        for start in range(0, len(labels), _ROWS_PER_BATCH):
            batch = slice(start, start + _ROWS_PER_BATCH)
            rows = pc.list_parent_indices(feature_indices[batch]).to_numpy()
            cols = feature_indices[batch].flatten().to_numpy()
            values = feature_values[batch].flatten().to_numpy()
            margins = (
                np.bincount(rows, values * scaled_weights[cols], len(labels[batch]))
                + bias
            )
            errors = sigmoid(margins) - labels[batch]
            loss += np.sum(np.logaddexp(0, margins) - labels[batch] * margins)
            unscaled_gradient = np.bincount(cols, values * errors[rows], len(weights))
            gradient += np.append(unscaled_gradient * feature_scales, errors.sum())
        return loss, gradient

    solution = _minimize(loss_and_gradient, np.zeros(len(feature_scales) + 1))
    return solution[:-1], float(solution[-1])


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search until a positive convex objective converges."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    while True:
        step = -_newton_direction(gradient, history)
        next_loss, next_gradient = objective(params + step)
        while next_loss > loss + 1e-4 * gradient @ step:
            step /= 2
            next_loss, next_gradient = objective(params + step)
        params = params + step
        if loss - next_loss <= _TOLERANCE * loss:
            return params
        history.append((step, next_gradient - gradient))
        loss, gradient = next_loss, next_gradient


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += step * (alphas.pop() - grad_diff @ direction / (step @ grad_diff))
    return direction
