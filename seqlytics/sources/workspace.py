"""Manage intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from seqlytics.session import map_concurrently, enable_skew_join_optimization

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# (application ID, directory) pairs for mounts verified as readable from an executor.
_VERIFIED_MOUNTS: set[tuple[str, str]] = set()

# Thread-local Spark property holding the directory of the innermost ``scratch_scope``.
_SCRATCH_SCOPE_KEY = "seqlytics.scratch.scope"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves the same way inside a task."""
    fs, hadoop_path = _get_filesystem_and_path(spark, str(path))
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists. Works on any file system that Spark can read."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def is_write_committed(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark write to ``path`` has committed, based on its ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def is_shared_dir(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` is shared between the driver and the executors.

    On a cluster, a ``file:`` path may be a network mount or node-local disk. To distinguish them, one task tries to
    read a marker file written by the driver. This cannot detect a mount that is missing on only some nodes.
    """
    sc = spark.sparkContext
    directory = qualify_path(spark, directory)
    mount_key = sc.applicationId, directory
    if (
        sc.master.startswith("local")
        or not directory.startswith("file:")
        or mount_key in _VERIFIED_MOUNTS
    ):
        return True
    marker_path = f"{directory}/seqlytics-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, marker_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.writeBytes("shared")
    try:
        if spark.read.option("ignoreMissingFiles", True).text(marker_path).collect():
            _VERIFIED_MOUNTS.add(mount_key)
    finally:
        fs.delete(hadoop_path, False)
    return mount_key in _VERIFIED_MOUNTS


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that ``spark.checkpoint.dir`` names.

    Only a session on one machine may go without one or name a folder on that machine's own disk:
    other executors could not see it, and it would be lost with its machine. A folder that all
    machines mount under one path serves as well as a distributed file system.
    """
    sc = spark.sparkContext
    is_local = sc.master.startswith("local")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and is_local:
        sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="seqlytics-")).as_uri())
        checkpoint_dir = sc.getCheckpointDir()
    qualified_dir = checkpoint_dir and qualify_path(spark, checkpoint_dir)
    if not qualified_dir or not is_shared_dir(spark, qualified_dir):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on a file system that all executors share"
        )
    return qualified_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the shared directory. It is deleted when the application ends."""
    path = f"{spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE_KEY) or get_shared_dir(spark)}/seqlytics-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def _remove_scratch_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Intended for sessions that run many jobs in sequence.

    Consume or write the results inside the block. Output in a job's ``out_dir`` is kept, as are the tables of
    earlier jobs and of jobs in other threads.
    """
    sc = spark.sparkContext
    scope_dir = create_scratch_dir(spark)
    outer_scope_dir = sc.getLocalProperty(_SCRATCH_SCOPE_KEY)
    sc.setLocalProperty(_SCRATCH_SCOPE_KEY, scope_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_SCOPE_KEY, outer_scope_dir)
        _remove_scratch_dir(spark, scope_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and return a DataFrame that reads it back.

    This truncates the lineage in a way that survives executor loss and avoids recomputing a reused result.
    It also makes joins with the result safe: Spark has accurate size statistics, so it broadcasts the result
    only if it is small, and otherwise shuffles both sides, which lets AQE split skewed partitions.
    """
    spark = df.sparkSession
    enable_skew_join_optimization(spark)
    path = create_scratch_dir(spark)
    df.write.mode("append").parquet(path)
    materialized = spark.read.schema(df.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized] = path
    return materialized


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _MATERIALIZED_PATHS.pop(df, None):
            _remove_scratch_dir(df.sparkSession, path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return map_concurrently(dfs[0].sparkSession, materialize, dfs)
