"""Probability calibration and threshold selection for raw scores."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


class PlattScaler(NamedTuple):
    """A logistic mapping from score to probability."""

    slope: float
    intercept: float

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * np.asarray(scores, float) + self.intercept)


def fit_platt(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None
) -> PlattScaler:
    """Fit Platt scaling to held-out scores (Platt, 1999).

    Targets are smoothed away from 0 and 1, so the slope stays finite when the classes are perfectly separable.
    """
    weights = np.ones(len(scores)) if weights is None else weights
    positives = weights[labels].sum()
    negatives = weights[~labels].sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.column_stack((scores, np.ones(len(scores))))

    def loss(params: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, design @ params) - targets * (design @ params)
        )

    params = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design @ params)
        hessian = (design.T * weights * probs * (1 - probs)) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (weights * (probs - targets)))
        while np.abs(step).max() > 1e-7 and loss(params - step) > loss(params):
            step /= 2
        if np.abs(step).max() <= 1e-7:
            break
        params -= step
    return PlattScaler(*params.round(4).tolist())


def threshold_for_recall(
    positive_scores: np.ndarray, recall: float, confidence: float = 0.95
) -> float:
    """Return the highest threshold that achieves at least ``recall`` with the given confidence.

    The threshold is an order statistic of the held-out positives, chosen by the binomial tail. Returns negative
    infinity if there are too few positives to guarantee that recall.
    """
    count = len(positive_scores)
    misses = np.arange(count)
    log_binom = np.concatenate(
        ([0.0], np.cumsum(np.log((count - misses) / (misses + 1))))
    )[:count]
    cdf = np.cumsum(
        np.exp(
            log_binom
            + misses * math.log1p(-recall)
            + (count - misses) * math.log(recall)
        )
    )
    rank = np.count_nonzero(cdf <= 1 - confidence)
    return float(np.sort(positive_scores)[rank - 1]) if rank else -math.inf
