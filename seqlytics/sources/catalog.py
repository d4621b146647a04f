"""Catalog tables, bucketed so that joins and aggregations on the bucket key avoid a shuffle.

Each version is written to a new directory and takes over the table name only once the write completes. A failed
write therefore leaves the table unchanged, and jobs already reading it can finish. Cleanup of superseded versions
is left to the owner's retention policy.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.sources.workspace import glob_paths, qualify_path

BUCKETS = 16

_TABLE_NAME_PATTERN = re.compile(r"\w+(\.\w+)?", re.ASCII)
_VERSION_PATH_PATTERN = re.compile(
    r"(?P<folder>.*/(?P<number>\d+)-by-(?P<key>\w+)-in-(?P<buckets>\d+))/_SUCCESS",
    re.ASCII,
)


def _versions_dir(spark: SparkSession, name: str, table_dir: str | None) -> str:
    if not _TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not of the form table or database.table")
    return qualify_path(
        spark,
        f"{table_dir or spark.conf.get('spark.sql.warehouse.dir') + '/published'}/{name}",
    )


def publish_table(
    df: DataFrame,
    name: str,
    key: str,
    buckets: int = BUCKETS,
    table_dir: str | None = None,
) -> None:
    """Create or replace the table ``name``, bucketed and sorted by ``key``.

    Files are written under ``table_dir``, which defaults to a directory in the warehouse. Rebalancing writes a small
    bucket as one file and splits a skewed bucket across many tasks.
    """
    spark, version = df.sparkSession, time.time_ns()
    version_dir = (
        f"{_versions_dir(spark, name, table_dir)}/{version}-by-{key}-in-{buckets}"
    )
    rebalanced = (
        df.withColumn("_bucket", F.pmod(F.hash(key), buckets))
        .hint("rebalance", "_bucket")
        .drop("_bucket")
    )
    writer = rebalanced.write.format("parquet").bucketBy(buckets, key).sortBy(key)
    writer.option("path", version_dir).saveAsTable(f"{name}_{version}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {name}_{version} RENAME TO {name}")


def read_published(
    spark: SparkSession, name: str, table_dir: str | None = None
) -> DataFrame:
    """Read the published table ``name``.

    A catalog without a metastore loses its tables when the application ends. A missing table is therefore
    re-registered, with its bucketing, from its latest committed version.
    """
    pattern = f"{_versions_dir(spark, name, table_dir)}/*/_SUCCESS"
    if not spark.catalog.tableExists(name):
        versions = filter(
            None, map(_VERSION_PATH_PATTERN.fullmatch, glob_paths(spark, pattern))
        )
        if latest := max(
            versions, key=lambda version: int(version["number"]), default=None
        ):
            schema_ddl = spark.read.parquet(latest["folder"]).schema.toDDL()
            location = latest["folder"].replace("'", r"\'")
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet CLUSTERED BY ({latest['key']}) "
                f"SORTED BY ({latest['key']}) INTO {latest['buckets']} BUCKETS LOCATION '{location}'"
            )
    return spark.table(name)
