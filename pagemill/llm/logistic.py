"""Logistic regression for small, in-memory datasets with few features."""

import numpy as np

_TOLERANCE = 1e-8


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    prior: tuple[float, ...],
) -> np.ndarray:
    """Fit the intercept and coefficients by Newton's method, with a Gaussian prior N(`prior`, I).

    Coefficients the data does not constrain stay at the prior mean; separable data still converges.
    """
    design = np.column_stack([np.ones(len(features)), features])

    def loss(params: np.ndarray) -> float:
        log_odds = design @ params
        log_loss = weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
        return log_loss + np.sum((params - prior) ** 2) / 2

    coefs = np.array(prior, float)
    while True:
        predicted = sigmoid(design @ coefs)
        gradient = design.T @ (weights * (predicted - labels)) + coefs - prior
        hessian = (design.T * (weights * predicted * (1 - predicted))) @ design
        step = np.linalg.solve(hessian + np.eye(len(prior)), gradient)
        while np.abs(step).max() > _TOLERANCE and loss(coefs - step) >= loss(coefs):
            step /= 2
        if np.abs(step).max() <= _TOLERANCE:
            return coefs
        coefs -= step
