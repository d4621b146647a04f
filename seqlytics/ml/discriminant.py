"""Linear discriminant analysis (LDA) for many feature subsets, computed in a single pass over the examples.

Examples have an array column ``inputs`` and a binary ``label``. Classes are weighted equally regardless of imbalance.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seqlytics.operators.bounded import to_numpy_matrix, sum_over_batches

# Fraction of each feature's variance added to the covariance diagonal, to stabilise nearly collinear features.
SHRINKAGE = 0.02


def _split_by_class(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Return the design matrices for class 0 and class 1, each with a leading intercept column."""
    design = np.column_stack(
        [np.ones(batch.num_rows), to_numpy_matrix(batch["inputs"])]
    )
    return [design[batch["label"].to_numpy() == label] for label in (0, 1)]


@dataclass(frozen=True)
class ClassMoments:
    """Per-class Gram matrices of the features, including the intercept column."""

    sums: np.ndarray

    @classmethod
    def of(cls, examples: DataFrame, num_features: int) -> ClassMoments:
        def compute_gram_matrices(batch: pa.RecordBatch) -> np.ndarray:
            return np.array([design.T @ design for design in _split_by_class(batch)])

        return cls(
            sum_over_batches(
                examples.select("inputs", "label"),
                compute_gram_matrices,
                (2, num_features + 1, num_features + 1),
            )
        )

    def discriminant(self, feature_indices: Sequence[int]) -> np.ndarray:
        """Return the intercept and weights, or zeros if either class is empty. A positive score predicts class 1."""
        weights = np.zeros(self.sums.shape[-1])
        counts = self.sums[:, :1, :1]
        if counts.all():
            indices = np.add(feature_indices, 1)
            means = (self.sums / counts)[:, 0, indices]
            within_cov = (self.sums / counts).mean(axis=0)[
                np.ix_(indices, indices)
            ] - means.T @ means / 2
            variances = np.diag(within_cov) + means.var(axis=0)
            weights[indices] = np.linalg.lstsq(
                within_cov + SHRINKAGE * np.diag(variances),
                means[1] - means[0],
                rcond=1e-12,
            )[0]
            weights[0] = -weights[indices] @ means.mean(axis=0)
        return weights


def confusion_counts(
    examples: DataFrame, discriminants: Sequence[np.ndarray]
) -> list[list[int]]:
    """Return the ``[TP, FP, FN, TN]`` counts for each discriminant, computed in a single pass."""
    weights = np.column_stack(discriminants)

    def count_outcomes(batch: pa.RecordBatch) -> np.ndarray:
        class0_preds, class1_preds = (
            design @ weights > 0 for design in _split_by_class(batch)
        )
        return np.column_stack(
            [
                mask.sum(axis=0)
                for mask in (class1_preds, class0_preds, ~class1_preds, ~class0_preds)
            ]
        )

    return (
        sum_over_batches(
            examples.select("inputs", "label"), count_outcomes, (len(discriminants), 4)
        )
        .astype(int)
        .tolist()
    )
