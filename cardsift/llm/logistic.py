"""L2-regularised logistic regression on a bounded set of sparse examples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

from cardsift.llm.ragged import Ragged
from cardsift.llm.tasks import chunk_by_size

_ENTRIES_PER_BATCH = 1 << 21
# The intercept is a constant feature with this value, so regularisation has little effect on it.
_INTERCEPT_SCALE = 10.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    examples: Ragged, labels: np.ndarray, scales: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the model and return each feature's log-odds contribution and the intercept.

    Each example lists the indices of its active features, whose values are taken from ``scales``.
    """
    batch_slices = list(chunk_by_size(examples.lengths, _ENTRIES_PER_BATCH))

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        coefficients = weights[:-1] * scales
        loss = penalty * (weights @ weights) / 2
        gradient = penalty * weights
        for batch_slice in batch_slices:
            batch = examples.rows(batch_slice)
            margins = Ragged(coefficients[batch.values], batch.offsets).sums(np.float64)
            margins += weights[-1] * _INTERCEPT_SCALE
            errors = sigmoid(margins) - labels[batch_slice]
            loss += np.logaddexp(0, margins).sum() - margins @ labels[batch_slice]
            errors_per_entry = np.repeat(errors, batch.lengths)
            gradient[:-1] += scales * np.bincount(
                batch.values, errors_per_entry, len(scales)
            )
            gradient[-1] += errors.sum() * _INTERCEPT_SCALE
        return loss, gradient

    weights = _minimize(compute_loss_and_gradient, np.zeros(len(scales) + 1))
    return weights[:-1] * scales, float(weights[-1] * _INTERCEPT_SCALE)


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Run L-BFGS on a strictly convex, positive loss until the relative improvement is negligible."""
    loss, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    while gradient.any():
        step, alphas = gradient.copy(), []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step -= alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            step *= delta_x @ delta_grad / (delta_grad @ delta_grad)
        else:
            step /= np.linalg.norm(step)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas), strict=True):
            step += delta_x * (alpha - delta_grad @ step / (delta_x @ delta_grad))

        new_loss, new_gradient = objective(x - step)
        while new_loss > loss - 1e-4 * (gradient @ step):
            step /= 2
            new_loss, new_gradient = objective(x - step)
        if loss - new_loss <= 1e-8 * loss:
            break
        history.append((-step, new_gradient - gradient))
        x = x - step
        loss = new_loss
        gradient = new_gradient
    return x
