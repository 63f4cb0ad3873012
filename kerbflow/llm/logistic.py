"""In-memory logistic regression for datasets of small, bounded size."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert ``logits`` to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit weights that minimize the cross-entropy with ``targets``, which may be probabilities.

    Rows are weighted by ``counts``. ``penalty`` is the strength of L2 regularization towards ``prior``, which is also
    the result for empty input. Uses Newton's method, halving each step until the loss no longer increases.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return counts @ (
            np.logaddexp(0, logits) - targets * logits
        ) + penalty / 2 * np.sum((weights - prior) ** 2)

    weights = prior.astype(float)
    for _ in range(100):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + penalty * (
            weights - prior
        )
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss and np.abs(step).max() > 1e-9:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-7:
            break
    return weights
