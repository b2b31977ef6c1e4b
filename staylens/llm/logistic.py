"""Multinomial logistic regression on a bounded sample."""

from collections import deque

import numpy as np

MAX_ITERATIONS = 500
TOLERANCE = 1e-6


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def log_loss(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """Return the mean negative log-likelihood of the true labels."""
    return -np.log(probabilities[np.arange(len(labels)), labels] + 1e-300).mean()


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights of shape (n_features, n_classes) using L-BFGS with an L2 ``penalty``."""
    targets = np.eye(labels.max() + 1)[labels]

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        probabilities = softmax(
            (features @ weights.astype(features.dtype)).astype(np.float64)
        )
        errors = (probabilities - targets).astype(features.dtype)
        loss = log_loss(probabilities, labels) + penalty / 2 * np.vdot(weights, weights)
        return loss, (errors.T @ features).T / len(labels) + penalty * weights

    weights = np.zeros((features.shape[1], targets.shape[1]))
    (loss, gradient), history = compute_loss_and_gradient(weights), deque(maxlen=10)
    for _ in range(MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := compute_loss_and_gradient(weights + step))[
            0
        ] > loss + 1e-4 * np.vdot(gradient, step):
            step /= 2
        if np.vdot(step, trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        weights, loss_decrease, (loss, gradient) = (
            weights + step,
            loss - trial[0],
            trial,
        )
        if loss_decrease < TOLERANCE:
            break
    return weights


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= np.vdot(step, grad_diff) / np.vdot(grad_diff, grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
        ) * step
    return direction
