"""Streaming jobs for order burst detection and parcel status tracking.

Row digests and running aggregates are kept in Spark's state store, and each micro-batch updates only its own keys.
Unless ``max_delay`` is set, rows can arrive arbitrarily late and are still counted exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.parsing import once, parse_time
from seqlytics.functions.times import to_epoch
from seqlytics.plans.parcels.brushing import MIN_ORDERS, extract_payments
from seqlytics.plans.parcels.sequences import CONSIGN, SIGNED, is_valid_scan
from seqlytics.sources.outputs import Outputs
from seqlytics.streaming.runner import (
    FILES_PER_BATCH,
    build_append_writer,
    deduplicate_stream,
    read_file_stream,
    run_streaming_queries,
)
from seqlytics.streaming.upserts import UpsertTable

_BURST_KEY = ["merchant_id", "buyer_id", "hour_start"]


def aggregate_parcel_statuses(steps: DataFrame) -> DataFrame:
    """Return each order's latest step, step and failure counts, and consignment and signature times."""

    def step_time_for(action: str) -> Column:
        return F.when(F.col("step_action") == action, F.col("step_at"))

    latest_step = F.max(F.struct("step_at", "step_action"))
    return steps.groupBy("order_id").agg(
        latest_step["step_action"].alias("current_action"),
        latest_step["step_at"].alias("current_at"),
        F.count("*").alias("step_count"),
        F.count(step_time_for("FAILURE")).alias("failures"),
        F.min(step_time_for(CONSIGN)).alias("consigned_at"),
        F.max(step_time_for(SIGNED)).alias("signed_at"),
    )


def stream_order_bursts(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    min_orders: int = MIN_ORDERS,
    max_delay: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Process the available orders and upsert one alert per merchant, buyer and hour that reaches ``min_orders``."""
    store = Outputs(spark, out_dir)
    orders = read_file_stream(spark, inbox, "parcel_orders", files_per_batch)
    payments = deduplicate_stream(
        extract_payments(orders).dropna(), to_epoch("hour_start"), max_delay
    )
    hourly_counts = payments.groupBy(*_BURST_KEY, "event_time").agg(
        F.count("*").alias("order_count"),
        F.min("paid_at").alias("first_paid"),
        F.max("paid_at").alias("last_paid"),
    )
    bursts = hourly_counts.filter(F.col("order_count") >= min_orders).drop("event_time")
    alerts_table = UpsertTable(spark, store.path("alerts"), bursts.schema, _BURST_KEY)
    run_streaming_queries({"alerts": alerts_table.follow(bursts)}, store, poll_seconds)
    return alerts_table.read()


def stream_parcel_status(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    max_delay: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Process the available scans, upsert each order's status, and quarantine invalid scans in a separate table."""
    store = Outputs(spark, out_dir)
    scans = read_file_stream(spark, inbox, "parcel_steps", files_per_batch)
    parsed_scans = scans.withColumn("step_at", once(parse_time("step_time"))).dropna(
        subset=["step_at", "step_action"]
    )
    steps = deduplicate_stream(
        parsed_scans,
        to_epoch("step_at"),
        max_delay,
        "order_id",
        "step_action",
        "step_at",
    )
    statuses = aggregate_parcel_statuses(steps)
    invalid_scans = scans.filter(~is_valid_scan())
    status_table = UpsertTable(
        spark, store.path("status"), statuses.schema, ["order_id"]
    )
    writers = {
        "status": status_table.follow(statuses),
        "unreadable": build_append_writer(
            invalid_scans, store.path("unreadable_scans")
        ),
    }
    run_streaming_queries(writers, store, poll_seconds)
    return status_table.read()
