"""Exact quantiles, top-percent thresholds, histograms, group shares and correlations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqlytics.functions.arrays import collect_map, densify
from seqlytics.functions.numeric import ColumnLike, pearson, integer_divide
from seqlytics.operators import ordered
from seqlytics.sources.workspace import materialize


def share_of_group(value: ColumnLike, *keys: str) -> Column:
    """Divide a value by its group total, or return null if that is zero. Meant for small, pre-aggregated groups."""
    return F.try_divide(value, F.sum(value).over(Window.partitionBy(*keys)))


def cumulative_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the cumulative frequency table of each group's distinct non-null values.

    Each ``value`` has its count (``rows``), cumulative count (``rows_up_to``) and group total (``group_rows``).
    Order statistics are aggregates of this table. Unlike Spark's exact ``percentile``, this never
    holds all of a group's values in one task.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, F.col(value_col).alias("value"))
        .agg(F.count("*").alias("rows"))
    )
    groups = ordered.split_by_range(counts, keys, ["value"])
    return groups.add(
        rows_up_to=ordered.running_sum("rows"), group_rows=ordered.group_sum("rows")
    ).rows()


def quantile(probability: float) -> Column:
    """Aggregate ``cumulative_counts`` to the exact quantile, using linear interpolation."""
    position = (F.col("group_rows") - 1) * float(probability)
    lower = F.min(F.when(F.col("rows_up_to") > F.floor(position), F.col("value"))).cast(
        "double"
    )
    upper = F.min(F.when(F.col("rows_up_to") > F.ceil(position), F.col("value"))).cast(
        "double"
    )
    return F.when(lower == upper, lower).otherwise(
        lower + F.max(position - F.floor(position)) * (upper - lower)
    )


def top_share_threshold(percent: int | Column) -> Column:
    """Aggregate ``cumulative_counts`` to the largest value that more than ``percent`` % of rows meet or exceed."""
    rows_at_or_above = F.col("group_rows") - F.col("rows_up_to") + F.col("rows")
    return F.max(
        F.when(rows_at_or_above * 100 > F.col("group_rows") * percent, F.col("value"))
    )


def top_rank_threshold(percent: int) -> Column:
    """Aggregate ``cumulative_counts`` to the smallest value whose descending rank is below ``percent`` % of rows."""
    rank = F.col("group_rows") - F.col("rows_up_to") + 1
    return F.min(F.when(rank * 100 < F.col("group_rows") * percent, F.col("value")))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with one column per named quantile."""
    quantiles = [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]
    return cumulative_counts(df, keys, value_col).groupBy(*keys).agg(*quantiles)


def find_iqr_outliers(
    df: DataFrame, ids: Sequence[str], columns: Sequence[str], whisker: float = 1.5
) -> DataFrame:
    """Return the values more than ``whisker`` interquartile ranges below their column's Q1 or above its Q3."""
    values = df.unpivot(list(ids), list(columns), "column_name", "observed")
    margin = (F.col("q3") - F.col("q1")) * whisker
    fences = exact_quantiles(
        values, ["column_name"], "observed", {"q1": 0.25, "q3": 0.75}
    ).select(
        "column_name",
        (F.col("q1") - margin).alias("lower_fence"),
        (F.col("q3") + margin).alias("upper_fence"),
    )
    with_fences = values.join(materialize(fences), "column_name").select(
        *values.columns, "lower_fence", "upper_fence"
    )
    return with_fences.filter(
        ~F.col("observed").between(F.col("lower_fence"), F.col("upper_fence"))
    )


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, num_bins: int
) -> DataFrame:
    """Bin an integer column into equal-width bins between each group's min and max, including empty bins."""
    counts = materialize(
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    ranges = counts.groupBy(*keys).agg(
        F.min(value_col).alias("low"),
        (F.max(value_col) - F.min(value_col)).alias("width"),
    )
    bin_idx = F.least(
        integer_divide((F.col(value_col) - F.col("low")) * num_bins, F.col("width")),
        F.lit(num_bins - 1),
    )
    bin_no = F.when(F.col("width") == 0, 0).otherwise(bin_idx).cast("int")
    bin_counts = (
        counts.join(ranges, list(keys))
        .groupBy(*keys, "low", "width", bin_no.alias("bin_no"))
        .agg(F.sum("count").alias("rows"))
    )
    groups = bin_counts.groupBy(*keys, "low", "width").agg(
        collect_map("bin_no", "rows").alias("bins"), F.sum("rows").alias("total")
    )
    return groups.select(
        "*",
        F.posexplode(densify("bins", num_bins, F.lit(0))).alias("bin_no", "entities"),
    ).select(
        *keys,
        "bin_no",
        (F.col("low") + F.col("bin_no") * F.col("width") / num_bins).alias(
            "lower_edge"
        ),
        "entities",
        (F.col("entities") / F.col("total")).alias("probability"),
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every column pair in one pass, over the ``rows`` where both are non-null.

    Column pairs are exploded and partially aggregated map-side, so each task shuffles one row per pair.
    """
    names = sorted(columns)
    pairs = F.explode(
        F.lit([[first, second] for first, second in combinations(range(len(names)), 2)])
    )
    vectors = df.select(
        F.array(*(F.col(name).cast("double") for name in names)).alias("values")
    )
    exploded = vectors.select("values", pairs.alias("pair")).select(
        "values", F.get("pair", 0).alias("a"), F.get("pair", 1).alias("b")
    )
    x, y = F.get("values", "a"), F.get("values", "b")
    values = exploded.select(
        "a",
        "b",
        F.when(y.isNotNull(), x).alias("x"),
        F.when(x.isNotNull(), y).alias("y"),
    )
    correlations = values.groupBy("a", "b").agg(
        F.count("x").alias("rows"), pearson("x", "y").alias("correlation")
    )
    return correlations.select(
        F.get(F.lit(names), "a").alias("measure_a"),
        F.get(F.lit(names), "b").alias("measure_b"),
        "rows",
        "correlation",
    )
