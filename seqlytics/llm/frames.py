"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqlytics.functions.numeric import stable_uniform
from seqlytics.session import with_settings
from seqlytics.sources.workspace import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage, clean up its shuffle files, and return a scan of the result."""
    with with_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names."""
    tmp_col = temp_column_name()
    nested = df.withColumn(tmp_col, struct)
    return nested.withColumns(
        {
            field: F.col(tmp_col)[field]
            for field in nested.schema[tmp_col].dataType.names
        }
    ).drop(tmp_col)


def no_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so a side that grows with the corpus is never broadcast, however well it compresses."""
    return df.hint("merge")


def aggregate_per_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` so the result can be joined back to rows that may be skewed on that key.

    Spark splits a skewed join key across tasks only if both sides come directly from a shuffle. Returning
    the key as an aggregate prevents Spark from reusing this side's partitioning and skipping that shuffle.
    """
    group_col = temp_column_name()
    return no_broadcast(
        df.groupBy(F.col(key).alias(group_col))
        .agg(F.first(key).alias(key), *aggregates)
        .drop(group_col)
    )


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return one row for each of the ``size`` keys with the smallest hashes, or for every key if there are fewer."""
    n_keys = df.agg(F.approx_count_distinct(key)).first()[0]
    key_hash = stable_uniform(0, key)
    # Pre-filter so that each task does not emit its own top ``size`` rows.
    candidates = df.filter(key_hash < (1.3 * size + 100) / max(n_keys, 1))
    return candidates.dropDuplicates([key]).orderBy(key_hash).limit(size)
