"""Weak supervision: learn from labeler votes without ground-truth labels.

Accuracy estimation and classifier fitting both use a table of distinct vote patterns and their
counts, whose size depends on the number of labelers rather than the size of the corpus.
"""

from __future__ import annotations

import numpy as np

# Strength of the accuracy prior, as a pseudo-count of observations.
_PRIOR_WEIGHT = 20
# Assume every labeler is better than chance but not perfect.
_ACCURACY_RANGE = (0.55, 0.99)
# Regularization toward the classifier's prior, weak enough for a single observation to override.
_L2_PENALTY = 0.05
_MAX_STEPS = 2000
_TOLERANCE = 1e-6


def log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def compute_posteriors(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return P(positive) per vote pattern, assuming independent, class-symmetric labeler errors."""
    return _sigmoid(votes @ log_odds(accuracies))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximization (Dawid and Skene, 1979).

    Args:
        votes: One row per pattern and one column per labeler. Values are 1, -1 or 0 (abstain).
    """
    accuracies = priors
    n_votes = counts @ np.abs(votes)
    for _ in range(_MAX_STEPS):
        positive_counts = counts * compute_posteriors(votes, accuracies)
        n_correct = positive_counts @ (votes > 0) + (counts - positive_counts) @ (
            votes < 0
        )
        estimates = (n_correct + _PRIOR_WEIGHT * priors) / (n_votes + _PRIOR_WEIGHT)
        previous = accuracies
        accuracies = estimates.clip(*_ACCURACY_RANGE)
        if np.abs(accuracies - previous).max() < _TOLERANCE:
            break
    return accuracies


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to soft ``targets`` using Newton's method.

    Weights are L2-regularized toward ``prior``, so unobserved features keep their prior weight.
    """
    weights = prior.copy()
    for _ in range(_MAX_STEPS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + _L2_PENALTY * (
            weights - prior
        )
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
