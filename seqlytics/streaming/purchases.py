"""Stream-stream join of checkouts to their page hits, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.times import to_epoch
from seqlytics.plans.audience.log import PAGE_HIT_TYPES, filter_paid_checkouts
from seqlytics.sources.files import read_parquet
from seqlytics.sources.outputs import Outputs
from seqlytics.streaming.runner import (
    FILES_PER_BATCH,
    build_append_writer,
    deduplicate_stream,
    read_file_stream,
    run_streaming_queries,
)

_PURCHASE_JOIN_KEY = ["session_id", "purchase_time"]


def match_purchases(
    hits: DataFrame, purchases: DataFrame, max_delay: str | None = None
) -> DataFrame:
    """Join paid checkouts to page hits on session ID and timestamp.

    Both streams are deduplicated first, so the output is distinct and duplicates never accumulate under a join key.
    """
    checkouts = filter_paid_checkouts(purchases).select(
        *_PURCHASE_JOIN_KEY, "user_id", "ec_id", "purchase_value", "num_items"
    )
    page_hits = hits.filter(F.col("hit_type").isin(*PAGE_HIT_TYPES)).select(
        "session_id", F.col("start_time").alias("purchase_time"), "hit_type", "page_url"
    )
    checkouts, page_hits = (
        deduplicate_stream(
            df.dropna(subset=_PURCHASE_JOIN_KEY), to_epoch("purchase_time"), max_delay
        )
        for df in (checkouts, page_hits)
    )
    # Spark evicts join state only if the watermark column is part of the join key.
    return checkouts.join(
        page_hits,
        [*_PURCHASE_JOIN_KEY, "event_time"] if max_delay else _PURCHASE_JOIN_KEY,
    ).drop("event_time")


def stream_purchase_match(
    spark: SparkSession,
    hits_inbox: str,
    purchases_inbox: str,
    out_dir: str,
    max_delay: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Process the available hits and checkouts, appending each new match to the output table exactly once."""
    store = Outputs(spark, out_dir)
    hits = read_file_stream(spark, hits_inbox, "ad_log", files_per_batch)
    matches = match_purchases(
        hits,
        read_file_stream(spark, purchases_inbox, "ad_purchases", files_per_batch),
        max_delay,
    )
    run_streaming_queries(
        {"matches": build_append_writer(matches, store.path("matches"))},
        store,
        poll_seconds,
    )
    return read_parquet(spark, store.path("matches"), matches.schema)
