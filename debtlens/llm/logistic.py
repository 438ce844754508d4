"""Regularised logistic regression on a training sample that fits in memory."""

import numpy as np

_NEWTON_STEPS, _SWEEPS, _TOLERANCE = 40, 50, 1e-4


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    prior: np.ndarray,
    ridge: float,
    lasso: float = 0.0,
) -> np.ndarray:
    """Minimise the summed log loss + ridge / 2 * |w - prior|^2 + lasso * |w[1:]|.

    The first column of `features` is the intercept (all ones). Each Newton step solves a penalised
    quadratic by coordinate descent, which shrinks small weights to exactly 0. A backtracking line
    search then halves the step until the loss decreases.
    """
    l1_penalties = np.r_[0.0, np.full(len(prior) - 1, lasso)]

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        penalty = ridge / 2 * np.sum((weights - prior) ** 2) + l1_penalties @ np.abs(
            weights
        )
        return np.sum(np.logaddexp(0, logits) - labels * logits) + penalty

    weights = prior.astype(float)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + ridge * (weights - prior)
        hessian = (features.T * (probs * (1 - probs))) @ features + ridge * np.eye(
            len(prior)
        )
        step = (
            _run_coordinate_descent(weights.copy(), gradient, hessian, l1_penalties)
            - weights
        )
        prev_loss = compute_loss(weights)
        while (
            np.abs(step).max() >= _TOLERANCE
            and compute_loss(weights + step) > prev_loss
        ):
            step /= 2
        weights = weights + step
        if prev_loss - compute_loss(weights) < _TOLERANCE:
            break
    return weights


def _run_coordinate_descent(
    weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    l1_penalties: np.ndarray,
) -> np.ndarray:
    for _ in range(_SWEEPS):
        prev_weights = weights.copy()
        for j, row in enumerate(hessian):
            linear_term = row[j] * weights[j] - gradient[j]
            new_weight = (
                np.sign(linear_term)
                * max(abs(linear_term) - l1_penalties[j], 0.0)
                / row[j]
            )
            if new_weight != weights[j]:
                gradient += (new_weight - weights[j]) * row
                weights[j] = new_weight
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights
