"""Cumulative-link (ordered logistic) regression on sparse binary features.

All grades share one weight per feature. A row's score is the sum of its features' weights, and
``P(grade >= k) = sigmoid(score - thresholds[k - 1])`` with ascending thresholds (McCullagh,
1980). With two grades this is logistic regression.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from ebbtide.llm.arrays import RaggedArray

# Pseudo-counts for a featureless row: a small one per grade, and a larger one for the highest. They
# keep the thresholds finite if a grade never occurs, and favour the highest if there is no data.
_PRIOR_EACH, _PRIOR_HIGHEST = 0.001, 0.01


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: RaggedArray) -> np.ndarray:
        """Return ``P(grade >= k)`` per row for k = 1, 2, ...; their sum is the expected grade."""
        scores = features.sum(self.weights[features.values].astype(np.float64))
        return sigmoid(scores[:, None] - self.thresholds)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_ordinal(
    features: RaggedArray, grade_probs: np.ndarray, n_features: int, l2_penalty: float
) -> OrdinalModel:
    """Maximise the log-likelihood minus ``l2_penalty / 2`` times the sum of squared weights.

    ``features`` lists each row's feature indices. ``grade_probs`` has a column per grade: one-hot
    for hard labels, or probabilities for soft labels.
    """
    n_grades = grade_probs.shape[1]
    targets = np.vstack(
        [grade_probs, [_PRIOR_EACH] * (n_grades - 1) + [_PRIOR_HIGHEST * n_grades]]
    )
    active_features, columns = np.unique(features.values, return_inverse=True)
    rows = features.rows

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return weights, thresholds and gaps. Storing log gaps keeps the thresholds ordered."""
        weights = params[: len(active_features)]
        first_threshold = params[len(active_features)]
        gaps = np.exp(params[len(active_features) + 1 :])
        return weights, first_threshold + np.concatenate([[0], np.cumsum(gaps)]), gaps

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        # P(grade) = P(above its lower threshold) * P(below its upper one) * (1 - exp(-their gap))
        weights, thresholds, gaps = unpack_params(params)
        margins = (
            np.bincount(rows, weights[columns], len(targets))[:, None] - thresholds
        )
        above = targets[:, 1:]
        below = targets[:, :-1]
        between = targets[:, 1:-1].sum(0)
        loss = (
            above * np.logaddexp(0, -margins) + below * np.logaddexp(0, margins)
        ).sum()
        loss += l2_penalty / 2 * np.square(weights).sum() - between @ np.log(
            -np.expm1(-gaps)
        )
        grad_margins = below * sigmoid(margins) - above * sigmoid(-margins)
        grad_weights = (
            np.bincount(columns, grad_margins.sum(1)[rows], len(active_features))
            + l2_penalty * weights
        )
        grad_shifts = -np.cumsum(grad_margins.sum(0)[::-1])[::-1]
        grad_log_gaps = gaps * (
            grad_shifts[1:] + between * np.exp(-gaps) / np.expm1(-gaps)
        )
        return loss, np.concatenate([grad_weights, grad_shifts[:1], grad_log_gaps])

    fitted_weights, thresholds, _ = unpack_params(
        _minimise(objective, np.zeros(len(active_features) + n_grades - 1))
    )
    weights = np.zeros(n_features, np.float32)
    weights[active_features] = fitted_weights
    return OrdinalModel(weights, thresholds)


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int = 500,
    tolerance: float = 1e-9,
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search."""
    history = deque(maxlen=10)
    loss, gradient = objective(params)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, improvement, (loss, gradient) = params + step, loss - trial[0], trial
        if improvement <= tolerance * loss:
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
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
