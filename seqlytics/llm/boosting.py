"""Gradient-boosted decision trees for binary classification, fitted on a bounded sample and applied on executors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from seqlytics.llm.calibration import sigmoid

_NUM_BINS = 32


class Tree(NamedTuple):
    """A complete binary tree in heap order. A row goes right at node ``n`` if ``row[feature[n]] > threshold[n]``."""

    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray


def log_odds(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Predict the log-odds for each row of a feature matrix by summing the tree outputs."""
    values = features.ravel()
    row_offsets = np.arange(len(features)) * features.shape[1]
    logits = np.zeros(len(features))
    for tree in trees:
        node = np.zeros(len(features), np.intp)
        for _ in range(len(tree.feature).bit_length()):
            node = (
                2 * node
                + 1
                + (
                    values.take(row_offsets + tree.feature.take(node))
                    > tree.threshold.take(node)
                )
            )
        logits += tree.leaves.take(node - len(tree.feature))
    return logits


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and bin with the highest second-order split gain for each node in a tree level."""
    bin_ids = bins + node * _NUM_BINS

    def cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = np.stack(
            [
                np.bincount(row, weights, num_nodes * _NUM_BINS).reshape(
                    num_nodes, _NUM_BINS
                )
                for row in bin_ids
            ],
            axis=1,
        )
        return histograms.cumsum(axis=2)

    left_residual = cumulative_histograms(residuals)
    left_hessian = cumulative_histograms(hessians)
    gains = left_residual**2 / (left_hessian + l2_penalty)
    gains += (left_residual[..., -1:] - left_residual) ** 2 / (
        left_hessian[..., -1:] - left_hessian + l2_penalty
    )
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS)


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    *,
    count: int = 100,
    depth: int = 6,
    learning_rate: float = 0.3,
    l2_penalty: float = 1.0,
    seed: int = 0,
) -> list[Tree]:
    """Fit boosted trees on the logistic loss using Newton steps and histogram-based splits.

    Each tree considers a random half of the features, so that the ensemble does not rely on any single one. Splits
    are chosen on an importance-weighted row sample that always includes the rows with large residuals.
    """
    rng = np.random.default_rng(seed)
    bin_edges = np.full((features.shape[1], _NUM_BINS), np.inf, features.dtype)
    for edges, values in zip(bin_edges, features.T):
        distinct = np.unique(values)
        splits = (
            distinct
            if len(distinct) < _NUM_BINS
            else np.unique(np.quantile(values, np.arange(1, _NUM_BINS) / _NUM_BINS))
        )
        edges[: len(splits)] = splits
    bins = np.stack(
        [
            np.searchsorted(edges, values).astype(np.uint8)
            for edges, values in zip(bin_edges, features.T)
        ]
    )

    trees = []
    logits = np.zeros(len(labels))
    row_idx = np.arange(len(labels))
    for _ in range(count):
        probs = sigmoid(logits)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        sample_probs = np.clip(4 * np.abs(residuals), 0.1, 1)
        sample_idx = np.flatnonzero(rng.random(len(row_idx)) < sample_probs)
        feature_subset = rng.permutation(len(bins))[: (len(bins) + 1) // 2]
        sample_bins = bins[feature_subset].take(sample_idx, axis=1)
        weighted_stats = (
            (residuals / sample_probs)[sample_idx],
            (hessians / sample_probs)[sample_idx],
        )

        node = np.zeros(len(row_idx), np.intp)
        split_features = []
        splits = []
        for level in range(depth):
            best_feature, best_bin = _find_best_splits(
                sample_bins, node[sample_idx], 1 << level, *weighted_stats, l2_penalty
            )
            node = 2 * node + (
                bins[feature_subset[best_feature][node], row_idx] > best_bin[node]
            )
            split_features.extend(feature_subset[best_feature])
            splits.extend(best_bin)
        leaves = (
            learning_rate
            * np.bincount(node, residuals, 1 << depth)
            / (np.bincount(node, hessians, 1 << depth) + l2_penalty)
        )
        logits += leaves[node]
        trees.append(
            Tree(np.array(split_features), bin_edges[split_features, splits], leaves)
        )
    return trees
