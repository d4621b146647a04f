"""Exact L2-regularised logistic regression, for one large table or for many small groups.

The objective is the weighted sum of logistic losses plus half the squared norm of the unscaled coefficients.
Spark ML's solver standardises the features, so it needs around 200 passes when some features are rare.
Newton's method takes about ten iterations, and its result does not depend on the partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqlytics.functions.arrays import array_sum
from seqlytics.operators.bounded import to_arrow_lists, to_numpy_matrix, sum_in_chunks
from seqlytics.sources.workspace import materialize, release_materialized

_MAX_PASSES = 100
_NUM_PROBES = 64


def _newton_step(
    trial: np.ndarray,
    step: np.ndarray,
    best: np.ndarray,
    loss: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Take one Newton step from ``trial`` and return the next iterate, step, best objective and convergence flag.

    Each array has one row per model. The first coordinate is the unpenalised intercept. If the previous step
    increased the objective, backtrack by halving it.
    """
    penalty = np.append(0.0, np.ones(trial.shape[1] - 1))
    objective = loss + trial**2 @ penalty / 2
    gradient = gradient + penalty * trial
    backtrack = objective > best
    full_step = np.linalg.solve(
        hessian + np.diag(penalty + 1e-12), gradient[..., None]
    )[..., 0]
    converged = ~backtrack & (np.vecdot(gradient, full_step) < 1e-9 * objective)
    update, step = np.where(
        backtrack[:, None], [step / 2, step / 2], [-full_step, full_step]
    )
    return trial + update, step, np.minimum(objective, best), converged


class _SparseBatch:
    """A batch of sparse examples, with the loss and its derivatives at the given coefficients."""

    def __init__(self, coefficients: np.ndarray, batch: pa.RecordBatch):
        self.width = len(coefficients)
        self.rows = pc.list_parent_indices(batch["indices"]).to_numpy()
        self.indices, self.values = (
            batch[name].flatten().to_numpy() for name in ("indices", "values")
        )
        labels = batch["label"].to_numpy()
        weights = batch["weight"].to_numpy()
        margins = self._times(coefficients)
        probs = (1 + np.tanh(margins / 2)) / 2
        self.loss = weights @ (np.logaddexp(0, margins) - labels * margins)
        self.slopes = weights * (probs - labels)
        self.bends = weights * probs * (1 - probs)

    def _times(self, direction: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * direction[self.indices])

    def _per_feature(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        return np.bincount(
            self.indices, self.values**power * row_weights[self.rows], self.width
        )

    def curvature_times(self, direction: np.ndarray) -> np.ndarray:
        return self._per_feature(self.bends * self._times(direction))

    def derivatives(self, probes: np.ndarray) -> np.ndarray:
        """Stack the loss, gradient, Hessian diagonal and one Hessian-vector product per probe as rows."""
        stats = (
            np.full(self.width, self.loss),
            self._per_feature(self.slopes),
            self._per_feature(self.bends, 2),
        )
        return np.vstack([*stats, *map(self.curvature_times, probes)])


def _build_preconditioner(
    diagonal: np.ndarray, probes: np.ndarray, sketch: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that applies the inverse of a low-rank (Nystrom) plus diagonal Hessian approximation."""
    eigvals, eigvecs = np.linalg.eigh(probes @ sketch.T)
    factor = (
        eigvecs / np.sqrt(np.maximum(eigvals, 1e-10 * eigvals[-1] + 1e-300))
    ).T @ sketch
    residual_diag = np.maximum(
        diagonal - np.square(factor).sum(axis=0), 1e-6 * diagonal + 1e-12
    )
    core_inv = np.linalg.inv(np.eye(len(factor)) + (factor / residual_diag) @ factor.T)
    return (
        lambda vector: (
            vector - (core_inv @ (factor @ (vector / residual_diag))) @ factor
        )
        / residual_diag
    )


def _solve_conjugate_gradient(
    matvec: Callable, precondition: Callable, rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system, stopping at a fifth of the initial preconditioned residual norm."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = precondition(rhs)
    initial_sq_norm = sq_norm = residual @ direction
    while sq_norm > initial_sq_norm / 25:
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = precondition(residual)
        direction = preconditioned + direction * (residual @ preconditioned) / sq_norm
        sq_norm = residual @ preconditioned
    return solution


def fit_ridge_logistic(examples: DataFrame, width: int) -> np.ndarray:
    """Fit a ridge logistic regression and return the intercept followed by the coefficients.

    ``examples`` needs a ``features`` vector, a ``weight`` and a ``label`` in which both classes occur.

    The Hessian is never formed, so memory is linear in the number of features. Each Newton system is solved by
    conjugate gradients, with one pass per Hessian-vector product. The preconditioner keeps this to one or two passes,
    using a few probe vectors that move towards the Hessian's leading directions with each iteration.
    """
    vector = F.unwrap_udt("features")
    indices = F.coalesce(
        F.transform(vector["indices"], lambda index: index + 1),
        F.sequence(F.lit(1), F.lit(width)),
    )
    with_intercept = {
        "indices": F.array_prepend(indices, 0),
        "values": F.array_prepend(vector["values"], 1.0),
    }
    sparse_df = materialize(
        examples.withColumns(with_intercept).select(*with_intercept, "label", "weight")
    )
    penalty, trial, step, best = (
        np.append(0.0, np.ones(width)),
        np.zeros(width + 1),
        np.zeros(width + 1),
        np.inf,
    )
    sketch = np.random.default_rng(0).standard_normal((_NUM_PROBES, width + 1))

    def hessian_matvec(direction: np.ndarray) -> np.ndarray:
        product = sum_in_chunks(
            sparse_df,
            lambda batch: _SparseBatch(trial, batch).curvature_times(direction),
            trial.shape,
        )
        return product + penalty * direction

    for _ in range(_MAX_PASSES):
        probes = np.linalg.qr(sketch.T).Q.T
        shape = 3 + len(probes), width + 1
        sums = sum_in_chunks(
            sparse_df,
            lambda batch: _SparseBatch(trial, batch).derivatives(probes),
            shape,
        )
        objective = sums[0, 0] + trial**2 @ penalty / 2
        gradient = sums[1] + penalty * trial
        diagonal = sums[2] + penalty
        if objective > best:
            trial, step = trial + step / 2, step / 2
            continue
        precondition = _build_preconditioner(diagonal, probes, sums[3:])
        step = _solve_conjugate_gradient(hessian_matvec, precondition, gradient)
        best = objective
        sketch = sums[3:] / diagonal
        trial = trial - step
        if gradient @ step < 1e-9 * objective:
            release_materialized(sparse_df)
            return trial
    raise RuntimeError("logistic regression did not converge")


def _compute_group_derivatives(
    examples: DataFrame, iterates: DataFrame, key: str, size: int
) -> DataFrame:
    """Compute each group's ``loss``, ``gradient`` and Hessian upper triangle (``curvature``) at its current iterate."""
    margin = " + ".join(f"x[{i}] * trial[{i}]" for i in range(size))
    joined = examples.join(iterates.select(key, "trial"), key).withColumn(
        "x", F.array_prepend("inputs", 1.0)
    )
    scored = joined.withColumn("margin", F.expr(margin)).withColumn(
        "chance", sigmoid(F.col("margin"))
    )
    gradient_exprs = (f"sum((chance - label) * x[{i}])" for i in range(size))
    hessian_exprs = (
        f"sum(chance * (1 - chance) * x[{i}] * x[{j}])"
        for i, j in zip(*np.triu_indices(size))
    )
    return scored.groupBy(key).agg(
        F.expr(
            "sum(greatest(margin, 0) + log1p(exp(-abs(margin))) - label * margin) AS loss"
        ),
        F.expr(f"array({', '.join(gradient_exprs)}) AS gradient"),
        F.expr(f"array({', '.join(hessian_exprs)}) AS curvature"),
    )


def fit_per_group(examples: DataFrame, key: str, width: int) -> DataFrame:
    """Regress ``label`` on the ``inputs`` array and return each group's ``intercept`` and ``coefficients``.

    ``examples`` must be materialized, and every group must contain both classes. Each pass aggregates the derivatives
    of all unconverged groups, so there is no limit on group size.
    """
    size = width + 1
    triu_rows, triu_cols = np.triu_indices(size)

    def update_iterates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hessian = np.zeros((len(batch), size, size))
            hessian[:, triu_rows, triu_cols] = hessian[:, triu_cols, triu_rows] = (
                to_numpy_matrix(batch["curvature"])
            )
            trial, step, gradient = (
                to_numpy_matrix(batch[name]) for name in ("trial", "step", "gradient")
            )
            best = batch["best"].to_numpy()
            loss = batch["loss"].to_numpy()
            trial, step, best, converged = _newton_step(
                trial, step, best, loss, gradient, hessian
            )
            state = {
                "trial": to_arrow_lists(trial),
                "step": to_arrow_lists(step),
                "best": best,
                "done": converged,
            }
            yield pa.record_batch({key: batch[key], **state})

    zeros = F.lit([0.0] * size)
    initial_state = {
        "trial": zeros,
        "step": zeros,
        "best": F.lit(np.inf),
        "done": F.lit(False),
    }
    iterates = materialize(examples.select(key).distinct().withColumns(initial_state))
    converged_dfs = []
    for _ in range(_MAX_PASSES):
        derivatives = _compute_group_derivatives(examples, iterates, key, size).join(
            iterates, key
        )
        updated = materialize(derivatives.mapInArrow(update_iterates, iterates.schema))
        converged_dfs.append(updated.filter("done"))
        iterates = updated.filter("NOT done")
        if iterates.isEmpty():
            model_cols = F.get("trial", 0).alias("intercept"), F.slice(
                "trial", 2, width
            ).alias("coefficients")
            return reduce(DataFrame.union, converged_dfs).select(key, *model_cols)
    raise RuntimeError("logistic regression did not converge")


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def predict_group_probability() -> Column:
    """Return the probability of class 1 for rows of ``inputs`` already joined with their group's model."""
    return sigmoid(
        F.col("intercept")
        + array_sum(
            F.zip_with("inputs", "coefficients", lambda value, weight: value * weight)
        )
    )
