"""Column standardisation and null imputation using table-wide statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from seqlytics.functions.numeric import ColumnLike, as_column, spread
from seqlytics.operators.distributions import cumulative_counts, quantile


def z_score(value: ColumnLike, mean: float | None, stddev: float | None) -> Column:
    """Return the z-score for a given mean and standard deviation, or 0 if ``stddev`` is zero or None."""
    return (as_column(value) - mean) / stddev if stddev else F.lit(0.0)


def fit_z_scores(train_df: DataFrame, columns: Sequence[ColumnLike]) -> list[Column]:
    """Return a population z-score expression per column, using its mean and standard deviation in ``train_df``.

    The expressions apply to any DataFrame with the same columns, so holdout rows can be excluded from the fit.
    A constant column is only centred, and the score is null if ``train_df`` is empty.
    """
    column_stats = train_df.agg(
        *(
            F.struct(
                F.avg(column).alias("mean"),
                spread(column).alias("spread"),
                F.min(column).alias("least"),
            )
            for column in columns
        )
    ).first()
    return [
        (
            as_column(column)
            - F.lit(stats.mean if stats.spread else stats.least).cast("double")
        )
        / (stats.spread or 1.0)
        for column, stats in zip(columns, column_stats)
    ]


def compute_imputation_stats(df: DataFrame, value_col: str) -> Row:
    """Return the ``mean``, exact ``median`` and ``mode`` (smallest on ties) of a column's non-null values."""
    counts = cumulative_counts(df, [], value_col)
    return counts.agg(
        (F.sum(F.col("value") * F.col("rows")) / F.sum("rows")).alias("mean"),
        quantile(0.5).alias("median"),
        F.min_by("value", F.struct(-F.col("rows"), "value")).alias("mode"),
    ).first()


def impute(df: DataFrame, value_col: str) -> DataFrame:
    """Add the imputed columns ``<value_col>_by_mean``, ``<value_col>_by_median`` and ``<value_col>_by_mode``."""
    stats = compute_imputation_stats(df, value_col).asDict()
    return df.withColumns(
        {
            f"{value_col}_by_{name}": F.coalesce(value_col, F.lit(stat).cast("double"))
            for name, stat in stats.items()
        }
    )
