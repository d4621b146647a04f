"""A support vector machine with a Gaussian (RBF) kernel, trained on all rows in linear time.

The kernel is approximated with a bounded number of landmarks (Nystroem method; Williams and Seeger, 2001), sampled
from all rows so that outliers are also covered. The SVM is linear in the resulting feature space and is solved in the
primal by Newton's method, using a hinge loss with progressively less smoothing (Chapelle, 2007). Each step is one pass
over all rows, and the size of the aggregated Hessian depends only on the number of landmarks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqlytics.ml.kmeans import squared_distances
from seqlytics.ml.seeding import build_weighted_coreset
from seqlytics.operators.bounded import to_numpy_matrix, sum_in_chunks
from seqlytics.operators.parallelism import shuffle_partition_count
from seqlytics.sources.workspace import materialize, release_materialized

DEFAULT_NUM_LANDMARKS = 600

_SMOOTHING_LEVELS = (1.0, 0.25, 0.06, 0.015)
_STEP_SIZES = 0.5 ** np.arange(12)
_MAX_STEPS = 50
_CHUNK_ROWS = 2048


@dataclass(frozen=True)
class KernelFeatureMap:
    """A feature map whose dot products approximate ``exp(-gamma * squared distance)``. Exact for the landmarks."""

    landmarks: np.ndarray
    gamma: float

    @classmethod
    def of(
        cls,
        points: DataFrame,
        gamma: float,
        num_landmarks: int = DEFAULT_NUM_LANDMARKS,
        seed: int = 0,
    ) -> KernelFeatureMap:
        """Sample landmarks from a materialized DataFrame of distinct ``vector`` values and their ``weight``."""

        def compute_residuals(
            rows: pd.DataFrame, landmarks: pd.DataFrame
        ) -> np.ndarray:
            return (
                np.expm1(
                    -2
                    * gamma
                    * squared_distances(
                        np.stack(rows["vector"]), np.stack(landmarks["vector"])
                    )
                )
                ** 2
            )

        landmarks = build_weighted_coreset(
            points.select("vector", "weight"),
            "vector",
            compute_residuals,
            -(-num_landmarks // 3),
            3,
            seed,
        )
        return cls(np.stack(landmarks["vector"]), gamma)

    def similarities(self, vectors: np.ndarray) -> np.ndarray:
        return np.exp(-self.gamma * squared_distances(vectors, self.landmarks))

    @cached_property
    def mixing(self) -> np.ndarray:
        """The inverse square root of the landmark kernel matrix, which maps similarities to features."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.similarities(self.landmarks))
        return eigenvectors[:, eigenvalues > 1e-9 * eigenvalues[-1]] / np.sqrt(
            eigenvalues[eigenvalues > 1e-9 * eigenvalues[-1]]
        )

    def features(self, vectors: np.ndarray) -> np.ndarray:
        return self.similarities(vectors) @ self.mixing


@dataclass(frozen=True)
class KernelSVM:
    """A fitted SVM that scores a vector as its landmark similarities times ``weights``, plus ``intercept``.

    ``kernel_error`` bounds the mean kernel approximation error over all pairs of training rows.
    """

    kernel: KernelFeatureMap | None
    weights: np.ndarray
    intercept: float
    kernel_error: float

    def score(self, vector_col: str) -> Column:
        """Return the decision function as a column. Positive values predict label 1."""

        def decision_function(vectors: pa.Array) -> pa.Array:
            scores = []
            for chunk in np.array_split(
                to_numpy_matrix(vectors), 1 + len(vectors) // _CHUNK_ROWS
            ):
                # Avoid matmul, whose rounding depends on row position: identical inputs must get identical scores.
                sq_dists = sum(
                    np.square(coords[:, None] - landmark_coords)
                    for coords, landmark_coords in zip(chunk.T, self.kernel.landmarks.T)
                )
                scores.append(
                    (np.exp(-self.kernel.gamma * sq_dists) * self.weights).sum(axis=1)
                    + self.intercept
                )
            return pa.array(np.concatenate(scores))

        return (
            F.arrow_udf(decision_function, "double")(vector_col)
            if self.kernel
            else F.lit(self.intercept)
        )


def _compute_loss_and_derivatives(
    kernel: KernelFeatureMap, trials: np.ndarray, rounding: float, batch: pa.RecordBatch
) -> np.ndarray:
    """Compute the smoothed hinge loss and its derivatives for one batch, as a flat array.

    The array holds the loss for each column of ``trials``, the weighted sum of squared feature norms, then the gradient
    and the Hessian's lower triangle at the first column. ``rounding`` is the smoothing parameter.
    """
    losses = 0
    sq_norm_sum = 0
    gradient = 0
    hessian = 0
    for chunk in (
        batch.slice(start, _CHUNK_ROWS) for start in range(0, len(batch), _CHUNK_ROWS)
    ):
        features = kernel.features(to_numpy_matrix(chunk["vector"]))
        sq_norm_sum += chunk["weight"].to_numpy() @ np.vecdot(features, features)
        design = np.column_stack([np.ones(len(chunk)), features])
        scores = design @ trials
        first_derivs = 0
        second_derivs = 0
        for sign, counts in (
            (1, chunk["positives"].to_numpy()),
            (-1, chunk["negatives"].to_numpy()),
        ):
            slack = 1 - sign * scores
            smooth_abs = np.hypot(slack, rounding)
            losses += counts @ (slack + smooth_abs) / 2
            first_derivs -= sign * counts * (1 + slack[:, 0] / smooth_abs[:, 0]) / 2
            second_derivs += counts * rounding**2 / smooth_abs[:, 0] ** 3 / 2
        scaled_design = design * np.sqrt(second_derivs)[:, None]
        gradient = gradient + first_derivs @ design
        hessian = hessian + scaled_design.T @ scaled_design
    return np.concatenate(
        [losses, [sq_norm_sum], gradient, hessian[np.tril_indices(len(gradient))]]
    )


def _minimize_newton(
    points: DataFrame,
    kernel: KernelFeatureMap,
    cost: float,
    rounding: float,
    solution: np.ndarray,
) -> tuple:
    """Return the optimum for one smoothing level, warm-started from ``solution``, and the sum of squared feature norms.

    Each pass also runs a line search over smaller step sizes, and is repeated only if one of them is better.
    """
    size = len(solution)
    penalty = np.append(0.0, np.ones(len(solution) - 1))
    step = np.zeros(size)
    offsets = np.cumsum([len(_STEP_SIZES), 1, size])
    for _ in range(_MAX_STEPS):
        trials = solution[:, None] + step[:, None] * _STEP_SIZES
        batch_fn = partial(_compute_loss_and_derivatives, kernel, trials, rounding)
        sums = sum_in_chunks(points, batch_fn, (offsets[-1] + size * (size + 1) // 2,))
        losses, (sq_norm_sum,), gradient, hessian_tril = np.split(sums, offsets)
        objectives = cost * losses + penalty @ trials**2 / 2
        if objectives.min() < objectives[0] * (1 - 1e-12):
            step *= _STEP_SIZES[objectives.argmin()]
            continue
        solution = trials[:, 0]
        hessian = np.zeros((size, size))
        hessian[np.tril_indices(size)] = hessian.T[np.tril_indices(size)] = (
            cost * hessian_tril
        )
        gradient = cost * gradient + penalty * solution
        step = -np.linalg.solve(hessian + np.diag(penalty + 1e-9), gradient)
        if -gradient @ step < 2e-3 * rounding * objectives[0]:
            return solution + step, sq_norm_sum
    raise RuntimeError("the support vector machine did not converge")


def fit_kernel_svm(
    examples: DataFrame,
    label_col: str,
    cost: float,
    gamma: float,
    num_landmarks: int = DEFAULT_NUM_LANDMARKS,
    seed: int = 0,
) -> KernelSVM:
    """Fit a soft-margin SVM on ``vector`` and a binary label. Duplicate rows are collapsed and weighted by count.

    If either class is missing, the model returns a constant score: 1 if label 1 is present, otherwise -1.
    """
    class_counts = (
        F.count_if(F.col(label_col) == value).alias(name)
        for name, value in (("positives", 1), ("negatives", 0))
    )
    distinct_df = examples.groupBy("vector").agg(
        *class_counts, F.count("*").alias("weight")
    )
    points = materialize(
        distinct_df.repartition(
            shuffle_partition_count(examples.sparkSession), "vector"
        )
    )
    num_positives, num_negatives = points.agg(
        F.sum("positives"), F.sum("negatives")
    ).first()
    if not (num_positives and num_negatives):
        return KernelSVM(None, np.zeros(0), 1.0 if num_positives else -1.0, 0.0)
    kernel = KernelFeatureMap.of(points, gamma, num_landmarks, seed)
    solution = np.zeros(kernel.mixing.shape[1] + 1)
    for rounding in _SMOOTHING_LEVELS:
        solution, sq_norm_sum = _minimize_newton(
            points, kernel, cost, rounding, solution
        )
    release_materialized(points)
    kernel_error = max(0.0, 1 - sq_norm_sum / (num_positives + num_negatives))
    return KernelSVM(
        kernel, kernel.mixing @ solution[1:], float(solution[0]), float(kernel_error)
    )
