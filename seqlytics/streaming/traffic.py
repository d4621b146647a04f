"""Streaming hourly traffic and visit aggregations over the ad log, each row emitted once when its window closes.

The log arrives as daily shards in date order. By default, a hit is on time if it occurred on its shard's date or the
day before. This rule depends only on the row, so results are independent of how shards are split into micro-batches.
It also bounds how far the watermark can advance without dropping on-time hits that have yet to arrive. Windows behind
the watermark are appended to the output table and evicted from the state store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from seqlytics.functions.numeric import or_zero
from seqlytics.functions.parsing import parse_date
from seqlytics.functions.times import (
    SECONDS_PER_DAY,
    from_epoch,
    hour_start,
    to_utc_instant,
)
from seqlytics.operators.bounded import create_small_dataframe
from seqlytics.sources.files import read_parquet, write_shards
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.workspace import make_dir
from seqlytics.streaming.runner import (
    FILES_PER_BATCH,
    BatchReport,
    build_append_writer,
    read_file_stream,
    run_streaming_queries,
)

GRACE_DAYS = 1
BATCHES_SCHEMA = "query string, batch_id bigint, rows_read bigint, state_rows bigint, rows_dropped bigint"

# Sentinel timestamp, in epoch seconds, later than any date with a four-digit year.
_END_OF_INPUT_EPOCH_SECONDS = 300_000_000_000


def is_on_time(grace_days: int = GRACE_DAYS) -> Column:
    """Check that the shard date is valid and the hit occurred on that date or up to ``grace_days`` earlier."""
    shard_date = parse_date(F.regexp_replace("shard_date", r"\A(....)(..)", "$1-$2-"))
    return F.coalesce(
        F.date_diff(shard_date, F.to_date("start_time")).between(0, grace_days),
        F.lit(False),
    )


def _explode_advertisers(hits: DataFrame) -> DataFrame:
    return hits.withColumn(
        "advertiser",
        F.explode(F.array_distinct(F.array_compact("ad_items.advertiser"))),
    )


def _hit_count_aggregates() -> list[Column]:
    return [
        F.count("*").alias("hits"),
        F.count_if(F.col("hit_type") == "transaction").alias("transactions"),
    ]


def hourly_traffic(tags: DataFrame) -> DataFrame:
    """Count hits, transactions and exact distinct users per ``advertiser`` and hour of ``event_time``.

    Streaming does not support distinct counts in a single aggregation, so this aggregates per user first. That also
    spreads a large advertiser across all tasks and keeps one state row per user in each group, regardless of volume.
    """
    per_user = tags.groupBy(
        F.window("event_time", "1 hour"), "advertiser", "user_id"
    ).agg(*_hit_count_aggregates())
    hourly_counts = per_user.groupBy(F.window("window", "1 hour"), "advertiser").agg(
        F.sum("hits").alias("hits"),
        F.sum("transactions").alias("transactions"),
        F.count("user_id").alias("users"),
    )
    window_start = from_epoch(F.unix_seconds("window.start")).alias("hour_start")
    return hourly_counts.select(
        "advertiser", window_start, "hits", "transactions", "users"
    )


def join_late_hits(hourly_counts: DataFrame, late_hits: DataFrame) -> DataFrame:
    """Add a ``late_hits`` count to the published hourly traffic, including hours that have only late hits."""
    late_counts = (
        _explode_advertisers(late_hits)
        .groupBy("advertiser", hour_start("start_time").alias("hour_start"))
        .count()
    )
    combined = hourly_counts.unionByName(
        late_counts.withColumnRenamed("count", "late_hits"), allowMissingColumns=True
    )
    aggregates = (
        or_zero(F.sum(name)).alias(name)
        for name in ("hits", "transactions", "users", "late_hits")
    )
    return combined.groupBy("advertiser", "hour_start").agg(*aggregates)


def visits(hits: DataFrame, max_gap: int = SECONDS_PER_DAY) -> DataFrame:
    """Sessionize each user's hits by ``event_time``, starting a new visit after a gap of over ``max_gap`` seconds."""
    sessions = hits.groupBy(
        "user_id", F.session_window("event_time", f"{max_gap} seconds")
    )
    time_bounds = F.min("start_time").alias("first_time"), F.max("start_time").alias(
        "last_time"
    )
    return sessions.agg(*time_bounds, *_hit_count_aggregates()).drop("session_window")


class WatermarkedAggregation:
    """Aggregates on-time hits by ``key`` with a watermark and appends closed windows to the table ``name``.

    End of input is signaled by a sentinel row in a second source, timestamped after all hits. It advances the
    watermark past all open windows, while its own window never closes. Batch metrics go to the ``batches`` table.
    """

    def __init__(self, store: Outputs, name: str, key: str, grace_days: int):
        self.out = store
        self.name = name
        self.key = key
        self.grace_days = grace_days

    def _with_watermark(self, hits: DataFrame) -> DataFrame:
        spark = self.out.spark
        sentinel_dir = self.out.path("end_of_input")
        make_dir(spark, sentinel_dir)
        sentinels = spark.readStream.schema("event_time timestamp").parquet(
            sentinel_dir, recursiveFileLookup=True
        )
        events = hits.withColumn(
            "event_time", to_utc_instant("start_time")
        ).unionByName(sentinels, allowMissingColumns=True)
        # The key must be non-nullable in the sentinel's batch too, or the state store would reject its schema. The
        # watermark delay has one extra day because a batch can end partway through a shard.
        return events.fillna("", self.key).withWatermark(
            "event_time", f"{self.grace_days + 1} days"
        )

    def _record(self, reports: list[BatchReport]) -> None:
        batch_metrics = create_small_dataframe(self.out.spark, reports, BATCHES_SCHEMA)
        batch_metrics.coalesce(1).write.mode("append").parquet(self.out.path("batches"))
        if any(report.rows_dropped for report in reports):
            self.out.table(
                "batches_out_of_order", batch_metrics.filter("rows_dropped > 0")
            )
            self._refuse_disorder()

    def _refuse_disorder(self) -> None:
        if self.out.has("batches_out_of_order"):
            raise RuntimeError(
                "a shard came out of order or after the end of the input, so published rows lack some of its hits; "
                "run the job again into a new folder"
            )

    def run(
        self,
        hits: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        late_writer: DataStreamWriter,
        finish: bool,
        poll_seconds: float | None,
    ) -> DataFrame:
        """Process the available hits, running ``late_writer`` concurrently, and return all windows closed so far."""
        self._refuse_disorder()
        closed_windows = aggregate(self._with_watermark(hits))
        writers = {
            self.name: build_append_writer(closed_windows, self.out.path(self.name))
        }
        run_streaming_queries(
            writers | {"late": late_writer}, self.out, poll_seconds, self._record
        )
        if finish and not self.out.has("end_of_input/end"):
            sentinel = self.out.spark.sql(
                f"SELECT timestamp_seconds({_END_OF_INPUT_EPOCH_SECONDS}) AS event_time"
            )
            sentinel.write.mode("append").parquet(self.out.path("end_of_input/end"))
            run_streaming_queries(writers, self.out, on_batches=self._record)
        return read_parquet(
            self.out.spark, self.out.path(self.name), closed_windows.schema
        )


def stream_closed_hours(
    spark: SparkSession,
    input_dir: str,
    out_dir: str,
    finish: bool = False,
    grace_days: int = GRACE_DAYS,
    files_per_batch: int | None = FILES_PER_BATCH,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Emit each advertiser's hourly traffic when the window closes, and write late hits to a separate table.

    Set ``finish`` to signal that no more shards will arrive, which closes all open windows.
    """
    store = Outputs(spark, out_dir)
    hits = read_file_stream(spark, input_dir, "ad_log", files_per_batch)
    on_time = is_on_time(grace_days)
    late_writer = build_append_writer(hits.filter(~on_time), store.path("late_hits"))
    advertiser_hits = _explode_advertisers(hits.filter(on_time)).select(
        "advertiser", "user_id", "hit_type", "start_time"
    )
    aggregation = WatermarkedAggregation(
        store, "closed_hours", "advertiser", grace_days
    )
    hourly_counts = aggregation.run(
        advertiser_hits, hourly_traffic, late_writer, finish, poll_seconds
    )
    return join_late_hits(
        hourly_counts, read_parquet(spark, store.path("late_hits"), hits.schema)
    )


def stream_closed_visits(
    spark: SparkSession,
    input_dir: str,
    out_dir: str,
    finish: bool = False,
    max_gap: int = SECONDS_PER_DAY,
    grace_days: int = GRACE_DAYS,
    files_per_batch: int | None = FILES_PER_BATCH,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Emit each user's visit when its session window closes, and write per-shard late row counts to ``late_counts``.

    Set ``finish`` to signal that no more shards will arrive, which closes all open visits.
    """
    store = Outputs(spark, out_dir)
    hits = read_file_stream(spark, input_dir, "ad_log", files_per_batch)
    on_time = is_on_time(grace_days)

    def write_late_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.groupBy("shard_date").agg(F.count("*").alias("late_rows"))
        write_shards(
            counts.withColumn("batch", F.lit(batch_id)),
            store.path("late_counts"),
            "batch",
        )

    late_writer = (
        hits.filter(~on_time)
        .select("shard_date")
        .writeStream.foreachBatch(write_late_counts)
    )
    user_hits = hits.filter(on_time & F.isnotnull("user_id")).select(
        "user_id", "hit_type", "start_time"
    )
    aggregation = WatermarkedAggregation(store, "closed_visits", "user_id", grace_days)
    return aggregation.run(
        user_hits, lambda df: visits(df, max_gap), late_writer, finish, poll_seconds
    )
