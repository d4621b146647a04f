"""Partitioning helpers for compute-heavy stages that need more parallelism than their data size suggests."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that adaptive query execution should not coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def group_round_robin(df: DataFrame, id_col: str, num_tasks: int) -> GroupedData:
    """Group by ``task`` and a sequential id column, assigning groups to partitions round-robin.

    Hash partitioning a few expensive groups would give some tasks several groups and leave others idle.
    """
    return (
        df.withColumn("task", F.pmod(id_col, num_tasks).cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", id_col)
    )
