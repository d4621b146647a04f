"""Mean-centred PCA for small sets of columns and for sparse matrices of any width."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqlytics.functions.numeric import ColumnLike, as_column, exact_sum, or_zero, total
from seqlytics.ml import matrices
from seqlytics.operators.bounded import create_small_dataframe
from seqlytics.sources.workspace import materialize, release_materialized

_OVERSAMPLING_DIMS = 30
_MAX_PASSES = 500


@dataclass(frozen=True)
class PrincipalAxes:
    """Principal axes as the columns of ``loadings``, by decreasing variance. Zero-variance axes are omitted."""

    mean: np.ndarray
    loadings: np.ndarray
    explained_ratios: np.ndarray

    def coordinate(self, values: Sequence[ColumnLike], axis: int) -> Column:
        """Centre the values and project them onto the given axis."""
        terms = zip(values, self.mean.tolist(), self.loadings[:, axis].tolist())
        return total(
            (as_column(value) - mean) * loading for value, mean, loading in terms
        )


def fit_principal_axes(
    df: DataFrame, groups: Mapping[str, Sequence[ColumnLike]]
) -> dict[str, PrincipalAxes]:
    """Fit the principal axes of each group of non-null columns in a single pass."""

    def moments(columns: Sequence[ColumnLike]) -> Column:
        is_varying = [F.min(column) < F.max(column) for column in columns]
        covariances = [F.covar_pop(x, y) for x in columns for y in columns]
        return F.struct(
            F.array(*map(F.avg, columns)),
            F.array(*is_varying),
            F.array(*map(or_zero, covariances)),
        )

    fitted = {}
    for name, (mean, is_varying, covariances) in zip(
        groups, df.agg(*map(moments, groups.values())).first()
    ):
        varying_mask = np.array(is_varying, bool)
        variances, loadings = matrices.leading_eigenpairs(
            np.reshape(covariances, (len(mean), -1))
            * np.outer(varying_mask, varying_mask)
        )
        fitted[name] = PrincipalAxes(
            np.array(mean, float), loadings, variances / variances.sum()
        )
    return fitted


@dataclass(frozen=True)
class SparsePrincipalAxes:
    """Sparse PCA results: a loadings ``vector`` per ``word``, the projected mean and per-axis population variances."""

    loadings: DataFrame
    centre: np.ndarray
    variances: np.ndarray


def _with_document_shares(documents: DataFrame, entries: DataFrame) -> DataFrame:
    """Add each document's ``share`` of the total ``uses`` to its entries and materialize the result."""
    total_uses = documents.agg(F.sum("uses")).first()[0] or 1
    shares = documents.select("document", (F.col("uses") / total_uses).alias("share"))
    return materialize(
        entries.select("document", "word", F.col("value").cast("double")).join(
            shares, "document"
        )
    )


def _fit_sparse_axes(
    entries: DataFrame, num_components: int, seed: int, tolerance: float
) -> SparsePrincipalAxes:
    """Fit the leading axes by subspace iteration (Halko, Martinsson and Tropp, 2011).

    Iteration stops when the relative residuals are within ``tolerance``. Each pass multiplies a tall-and-skinny basis
    by the second-moment matrix using two joins. Centring, the convergence check and the basis update need only the
    Gram matrix of the mean, basis and product.
    """
    width = full_width = num_components + max(num_components, _OVERSAMPLING_DIMS)
    weighted = entries.withColumn("value", F.col("value") * F.col("share"))
    means = weighted.groupBy("word").agg(F.sum("value").alias("mean"))
    basis = materialize(
        means.withColumn("vector", matrices.random_vector("word", width, seed))
    )
    for _ in range(_MAX_PASSES):
        projected = matrices.sparse_product(entries, basis, "word", "document", width)
        product = matrices.sparse_product(
            weighted, projected, "document", "word", width
        ).toDF("word", "product")
        concatenated = F.concat(F.array("mean"), "vector", "product")
        stacked = materialize(
            basis.join(product, "word").select(
                "word", "mean", concatenated.alias("all")
            )
        )
        release_materialized(basis)
        gram = matrices.gram_matrix(stacked, "all", 1 + 2 * width)

        # The matrices below are coefficients over the stacked columns: M represents stacked @ M.
        mean, raw_basis, raw_product = np.split(
            np.eye(1 + 2 * width), [1, 1 + width], axis=1
        )
        normalizer = matrices.orthonormalizer(raw_basis.T @ gram @ raw_basis)
        ortho_basis = raw_basis @ normalizer
        cov_product = raw_product @ normalizer - mean @ (mean.T @ gram @ ortho_basis)
        variances, rotation = matrices.leading_eigenpairs(
            ortho_basis.T @ gram @ cov_product, matrices.RANK_TOLERANCE * gram[0, 0]
        )
        axes = ortho_basis @ rotation
        cov_product = cov_product @ rotation
        sq_residuals = np.diag(cov_product.T @ gram @ cov_product) - variances**2
        if np.all((sq_residuals <= (tolerance * variances) ** 2)[:num_components]):
            axes = matrices.pad_columns(axes, num_components)
            loadings = stacked.select(
                "word", matrices.times_matrix("all", axes).alias("vector")
            )
            return SparsePrincipalAxes(
                loadings,
                gram[0] @ axes,
                matrices.pad_columns(variances[None], num_components)[0],
            )
        # With a full-rank basis, shifting by half the smallest variance damps unwanted directions twice as fast.
        shift = variances[-1] / 2 if len(variances) == full_width else 0
        shifted = (cov_product - shift * axes) / variances
        next_basis = shifted @ matrices.orthonormalizer(shifted.T @ gram @ shifted)
        basis = materialize(
            stacked.select(
                "word", "mean", matrices.times_matrix("all", next_basis).alias("vector")
            )
        )
        width = next_basis.shape[1]
        release_materialized(stacked)
    raise RuntimeError(
        f"the principal axes are still moving after {_MAX_PASSES} passes"
    )


def explained_variance(
    documents: DataFrame, entries: DataFrame, num_components: int, seed: int = 0
) -> DataFrame:
    """Return each leading axis's sample variance and explained share. Inputs are as in ``with_sparse_components``."""
    num_docs = documents.agg(F.sum("uses")).first()[0] or 0
    entries = _with_document_shares(documents, entries)
    bessel_correction = num_docs / (num_docs - 1) if num_docs > 1 else 0.0
    word_variances = entries.groupBy("word").agg(
        F.expr("sum(share * value * value) - pow(sum(share * value), 2) AS spread")
    )
    vocab_size, population_variance = word_variances.agg(
        F.count("*"), or_zero(F.sum("spread"))
    ).first()
    total_variance = max(population_variance, 0.0) * bessel_correction
    variances = (
        _fit_sparse_axes(entries, num_components, seed, tolerance=0.01).variances
        * bessel_correction
    )
    shares = (
        variances / total_variance
        if total_variance >= 1e-12
        else np.zeros(num_components)
    )
    component_stats = enumerate(
        zip(variances.tolist(), shares.tolist(), np.cumsum(shares).tolist()), 1
    )
    schema = """
        component_no int, documents bigint, vocabulary bigint, total_variance double, variance double,
        explained_share double, cumulative_share double"""
    return create_small_dataframe(
        entries.sparkSession,
        [
            (i, num_docs, vocab_size, total_variance, *stats)
            for i, stats in component_stats
        ],
        schema,
    )


def with_sparse_components(
    documents: DataFrame,
    entries: DataFrame,
    num_components: int,
    seed: int = 0,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add ``components``, each document's projection onto the leading axes. Axes beyond the matrix rank yield 0.

    ``documents`` needs ``document`` and its frequency, ``uses``. ``entries`` needs ``document``, ``word``
    and ``value``. The matrix is never centred explicitly, so it stays sparse.
    """
    entries = _with_document_shares(documents, entries)
    axes = _fit_sparse_axes(entries, num_components, seed, tolerance)
    loadings = materialize(axes.loadings)
    centre = axes.centre
    sums = F.array(
        *(
            exact_sum(F.col("value") * F.get("vector", axis))
            for axis in range(num_components)
        )
    )
    projected = (
        entries.join(loadings, "word").groupBy("document").agg(sums.alias("components"))
    )
    centred = F.array(
        *(
            or_zero(F.get("components", axis)) - offset
            for axis, offset in enumerate(centre.tolist())
        )
    )
    return documents.join(projected, "document", "left").withColumn(
        "components", centred
    )
