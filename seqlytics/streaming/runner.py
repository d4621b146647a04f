"""Helpers for reading file streams, deduplicating them, and running streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from seqlytics.session import with_settings
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.tables import SCHEMAS

FILES_PER_BATCH = 1000

STATE_STORE_CONFIG = {
    # Keep state on executor disks instead of the JVM heap, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge sessions within each partition before the shuffle to reduce skew from high-volume users.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_REPORT_INTERVAL_SECONDS = 5

# A query copies the session config at startup, so jobs in other threads must wait until it has started.
_QUERY_START_LOCK = Lock()


class BatchReport(NamedTuple):
    """Metrics for one micro-batch: input rows, total state store rows, and rows dropped by the watermark."""

    query: str
    batch_id: int
    rows_read: int
    state_rows: int
    rows_dropped: int


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files under ``input_dir``, oldest first, using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(input_dir)


def deduplicate_stream(
    df: DataFrame, epoch_seconds: Column, max_delay: str | None, *output_cols: str
) -> DataFrame:
    """Deduplicate on a 128-bit digest of the full row, returning ``output_cols`` (default: all) and ``event_time``.

    With a ``max_delay`` such as '30 days', ``event_time`` propagates the watermark: rows behind it are dropped and
    their digests are evicted from state. Without one, ``event_time`` is null and no row is dropped as late.
    """
    digest = F.unhex(
        F.md5(
            F.to_json(
                F.struct(*df.columns),
                {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
            )
        )
    )
    event_time = (
        F.timestamp_seconds(epoch_seconds)
        if max_delay
        else F.lit(None).cast("timestamp")
    )
    hashed_df = df.select(
        *(output_cols or df.columns),
        digest.alias("digest"),
        event_time.alias("event_time"),
    )
    watermarked_df = (
        hashed_df.withWatermark("event_time", max_delay) if max_delay else hashed_df
    )
    return watermarked_df.dropDuplicates(["digest", "event_time"]).drop("digest")


def build_append_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Build an exactly-once Parquet append writer. Spark readers see only files from committed batches."""
    return df.writeStream.format("parquet").outputMode("append").option("path", path)


def _collect_batch_reports(
    name: str, query: StreamingQuery, after_batch: int
) -> list[BatchReport]:
    return [
        BatchReport(
            name,
            progress.batchId,
            progress.numInputRows,
            sum(operator.numRowsTotal for operator in progress.stateOperators),
            sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ),
        )
        for progress in query.recentProgress
        if progress.batchId > after_batch and "addBatch" in progress.durationMs
    ]


def run_streaming_queries(
    writers: Mapping[str, DataStreamWriter],
    store: Outputs,
    poll_seconds: float | None = None,
    on_batches: Callable[[list[BatchReport]], None] | None = None,
) -> None:
    """Run the named queries concurrently until all available files have been processed.

    With ``poll_seconds``, keep polling for new files at that interval until any query stops or fails. Checkpoints
    are written under ``store``, so the next call resumes where this one ended. The number of state partitions is
    fixed by ``spark.sql.shuffle.partitions`` on the first call.
    """
    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    active_queries = {}
    last_reported_batch = dict.fromkeys(writers, -1)
    try:
        with _QUERY_START_LOCK, with_settings(store.spark, STATE_STORE_CONFIG):
            for name, writer in writers.items():
                active_queries[name] = writer.trigger(**trigger).start(
                    checkpointLocation=store.path(f"progress/{name}")
                )
        while active_queries and (
            poll_seconds is None or len(active_queries) == len(writers)
        ):
            for name, query in list(active_queries.items()):
                if query.awaitTermination(_REPORT_INTERVAL_SECONDS):
                    del active_queries[name]
                if on_batches and (
                    reports := _collect_batch_reports(
                        name, query, last_reported_batch[name]
                    )
                ):
                    last_reported_batch[name] = reports[-1].batch_id
                    on_batches(reports)
    finally:
        for query in active_queries.values():
            query.stop()
