"""Positive-unlabelled (PU) learning for a linear classifier.

The negative risk cannot be measured directly. Since unlabelled data is a mixture of both classes,
it equals the risk on unlabelled examples minus ``prior`` times that on positives. This difference
is kept non-negative, as in Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk
Estimator" (NeurIPS 2017). The prior comes from the best-bin estimate of Garg et al., "Mixture
Proportion Estimation and PU Learning: A Modern Approach" (NeurIPS 2021).

Examples are rows of standardized features; the last column is a constant 1 for the intercept.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log, sqrt

import numpy as np

from starloom.llm.logistic import sigmoid

_STEPS, _STEP_SIZE, _DECAY = 400, 0.05, 1e-3
# Probability that the fraction of a sample above some score falls outside the confidence bound.
_CONFIDENCE_DELTA = 1e-5


def estimate_prior(positive_hist: np.ndarray, unlabelled_hist: np.ndarray) -> float:
    """Estimate the positive fraction of the unlabelled data from two ascending score histograms.

    Above a high enough score nearly all examples are positive, so the ratio of the two tail
    fractions is the prior. The cutoff minimizes the upper confidence bound on that ratio.
    """
    positive_tail, unlabelled_tail = (
        np.cumsum(h[::-1]) / h.sum() for h in (positive_hist, unlabelled_hist)
    )
    positive_tail, unlabelled_tail = (
        positive_tail[positive_tail > 0],
        unlabelled_tail[positive_tail > 0],
    )
    margin = sum(
        sqrt(log(4 / _CONFIDENCE_DELTA) / (2 * h.sum()))
        for h in (positive_hist, unlabelled_hist)
    )
    cutoff = np.argmin((unlabelled_tail + margin) / positive_tail)
    return float(min(unlabelled_tail[cutoff] / positive_tail[cutoff], 1.0))


def estimate_risks(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[float, float]:
    """Return unbiased estimates of the positive and negative risks under the sigmoid loss."""
    positive_mean = sigmoid(positives @ weights).mean()
    return (
        prior * (1 - positive_mean),
        sigmoid(unlabelled @ weights).mean() - prior * positive_mean,
    )


def fit_non_negative(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Fit weights that minimize the total risk while keeping the negative risk at or above 0.

    A value below 0 indicates overfitting, so that step does gradient ascent on the negative risk.
    """

    def mean_score_gradient(examples: np.ndarray, weights: np.ndarray) -> np.ndarray:
        scores = sigmoid(examples @ weights)
        return (scores * (1 - scores)) @ examples / len(examples)

    def risk_gradient(weights: np.ndarray) -> np.ndarray:
        positive_grad = prior * mean_score_gradient(positives, weights)
        negative_grad = mean_score_gradient(unlabelled, weights) - positive_grad
        is_overfitting = estimate_risks(weights, positives, unlabelled, prior)[1] < 0
        grad = -negative_grad if is_overfitting else negative_grad - positive_grad
        return grad + _DECAY * np.append(weights[:-1], 0)

    return _minimize_with_adam(risk_gradient, np.zeros(positives.shape[1]))


def _minimize_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Run Adam with a learning rate that decays linearly to zero."""
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        grad = gradient_fn(weights)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - _STEP_SIZE * (1 - step / _STEPS) * update
    return weights
