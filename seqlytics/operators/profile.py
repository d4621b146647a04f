"""Column-level data profiling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqlytics.functions.numeric import finite, to_money, or_zero
from seqlytics.operators.ranking import top_k


def null_counts(df: DataFrame) -> DataFrame:
    """Return the null count and null fraction of each column, computed in a single pass."""
    counts = df.agg(
        F.count("*").alias("_rows"),
        *(F.count_if(F.isnull(name)).alias(name) for name in df.columns),
    )
    nulls = counts.unpivot("_rows", df.columns, "column_name", "nulls")
    return nulls.select(
        "column_name", "nulls", F.try_divide("nulls", "_rows").alias("null_fraction")
    )


def _format_as_string(name: str, data_type: str) -> Column:
    if data_type not in ("double", "float"):
        return F.col(name).cast("string")
    overflow_fallback = F.format_string("%.2f", F.col(name).cast("double"))
    return F.when(
        finite(name).isNotNull(),
        F.coalesce(to_money(name).cast("string"), overflow_fallback),
    )


def profile_columns(df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each column's ``top_n`` most frequent values, one per row, with its null fraction and distinct count.

    Distinct counts are exact. Values are compared as strings, with floating-point numbers rounded to two
    decimal places. An all-null column yields one row with a null value.
    """
    strings = df.select(
        *(
            _format_as_string(name, data_type).alias(name)
            for name, data_type in df.dtypes
        )
    )
    counts = (
        strings.unpivot([], df.columns, "column_name", "value_text")
        .groupBy("column_name", "value_text")
        .count()
    )
    is_null = F.isnull("value_text")
    column_stats = counts.groupBy("column_name").agg(
        (or_zero(F.sum(F.when(is_null, F.col("count")))) / F.sum("count")).alias(
            "null_fraction"
        ),
        F.count("value_text").alias("distinct_values"),
    )
    # Rank nulls last instead of filtering them out, so both branches reuse the same shuffle of the counts.
    top_values = top_k(
        counts,
        ["column_name"],
        [is_null, F.desc("count"), "value_text"],
        top_n,
        "value_rank",
    )
    return (
        top_values.filter(~is_null | (F.col("value_rank") == 1))
        .join(column_stats, "column_name")
        .withColumn("value_count", F.when(is_null, 0).otherwise(F.col("count")))
        .select(
            "column_name",
            "value_rank",
            "null_fraction",
            "distinct_values",
            "value_text",
            "value_count",
        )
    )
