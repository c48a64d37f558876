"""Linear classifiers fitted with Newton's method on a bounded in-memory sample."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Maps margins and targets in [0, 1] to the per-example loss and its first and second derivatives.
LossFunction = Callable[
    [np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-5
_BIAS_PENALTY = 1e-6


class LinearModel(NamedTuple):
    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_svm(features: np.ndarray, labels: np.ndarray, penalty: float) -> LinearModel:
    """Fit a support vector machine with squared hinge loss. Labels must be 0 or 1."""
    return _minimize(_squared_hinge_loss, features, labels, penalty)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> LinearModel:
    """Fit logistic regression with Platt's label smoothing to limit small-sample overconfidence."""
    num_positives = labels.sum()
    targets = np.where(
        labels, 1 - 1 / (num_positives + 2), 1 / (len(labels) - num_positives + 2)
    )
    return _minimize(_logistic_loss, features, targets, penalty)


def _squared_hinge_loss(
    margins: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, ...]:
    signs = 2.0 * targets - 1
    slack = np.maximum(0, 1 - signs * margins)
    return slack**2, -2 * signs * slack, 2.0 * (slack > 0)


def _logistic_loss(margins: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, ...]:
    probs = sigmoid(margins)
    return (
        np.logaddexp(0, margins) - targets * margins,
        probs - targets,
        probs * (1 - probs),
    )


def _minimize(
    loss_fn: LossFunction, features: np.ndarray, targets: np.ndarray, penalty: float
) -> LinearModel:
    design_matrix = np.column_stack([features, np.ones(len(features))])
    penalties = np.append(np.full(features.shape[1], penalty), _BIAS_PENALTY)

    def compute_cost(weights: np.ndarray) -> float:
        return (
            loss_fn(design_matrix @ weights, targets)[0].sum()
            + penalties @ weights**2 / 2
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_ITERATIONS):
        _, loss_grads, loss_hessians = loss_fn(design_matrix @ weights, targets)
        gradient = loss_grads @ design_matrix + penalties * weights
        active_rows = design_matrix[loss_hessians > 0]
        active_rows *= np.sqrt(loss_hessians[loss_hessians > 0])[:, None]
        step = np.linalg.solve(
            active_rows.T @ active_rows + np.diag(penalties), gradient
        )
        current_cost = compute_cost(weights)
        if gradient @ step <= _TOLERANCE * (1 + current_cost):
            break
        while compute_cost(weights - step) > current_cost:
            step /= 2
        weights = weights - step
    return LinearModel(weights[:-1], float(weights[-1]))
