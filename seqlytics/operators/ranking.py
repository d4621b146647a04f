"""Top-k selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqlytics.functions.numeric import ColumnLike

_NUM_SALT_BUCKETS = 256


def top_k(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    order: Sequence[ColumnLike],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group and number them from 1 in ``rank_col``.

    If ``k`` is within the window group limit threshold, Spark limits each group to ``k`` rows per task before
    the shuffle. For larger ``k``, a first pass over salted keys has the same effect.
    """

    def limit_per_group(input_df: DataFrame, *salt) -> DataFrame:
        window = Window.partitionBy(*keys, *salt).orderBy(*order)
        return input_df.withColumn(rank_col, F.row_number().over(window)).filter(
            F.col(rank_col) <= k
        )

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(df, F.pmod(F.xxhash64(*df.columns), _NUM_SALT_BUCKETS))
    return limit_per_group(df)


def first_per_group(
    df: DataFrame, keys: Sequence[ColumnLike], order: Sequence[ColumnLike]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row of each group by ``order``."""
    return top_k(df, keys, order, 1, "_rank").drop("_rank")
