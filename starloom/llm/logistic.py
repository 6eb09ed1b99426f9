"""Logistic regression for bounded, low-dimensional samples."""

from __future__ import annotations

import numpy as np

_ITERATIONS = 200


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    positives: np.ndarray, negatives: np.ndarray, prior: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a class-balanced binary logistic regression and return its weights.

    ``penalty`` is the strength of the L2 regularization towards the ``prior`` weights. Updates use
    a fixed upper bound on the Hessian, so each reduces the loss even on perfectly separable data.
    """
    features = np.vstack([positives, negatives])
    sizes = [len(positives), len(negatives)]
    labels = np.repeat([1.0, 0.0], sizes)
    sample_weight = np.repeat(0.5 / np.array(sizes), sizes)
    inv_hessian = np.linalg.inv(
        features.T * sample_weight @ features / 4 + penalty * np.eye(len(prior))
    )
    weights = prior
    for _ in range(_ITERATIONS):
        gradient = (
            sample_weight * (sigmoid(features @ weights) - labels)
        ) @ features + penalty * (weights - prior)
        weights = weights - inv_hessian @ gradient
    return weights
