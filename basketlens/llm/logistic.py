"""The logistic function and Platt scaling for score calibration."""

import numpy as np

# Weak L2 regularization keeps the weights finite when the score perfectly separates the labels.
_L2_PENALTY = 0.1


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log-odds of label 1 with add-one (Laplace) smoothing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression with Newton's method and return its intercept and slope.

    If the fitted slope is not positive, fall back to the prior log-odds and a slope of 0.
    """
    features = np.column_stack([np.ones(len(scores)), scores])
    weights = np.array([prior_log_odds(labels), 0.0])
    for _ in range(200):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (labels - probs) - _L2_PENALTY * weights
        hessian = (
            features.T * (probs * (1 - probs))
        ) @ features + _L2_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1.0, 2 * np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return (
        (float(weights[0]), float(weights[1]))
        if weights[1] > 0
        else (prior_log_odds(labels), 0.0)
    )
