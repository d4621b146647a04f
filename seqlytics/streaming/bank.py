"""Streaming sessionization of bank transactions, where late rows can extend or merge existing sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seqlytics.functions.numeric import flag, or_zero
from seqlytics.functions.times import SECONDS_PER_DAY
from seqlytics.plans.bank.journey import CASH_EVENTS, parse_attributes
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.workspace import materialize, release_materialized
from seqlytics.streaming.runner import (
    FILES_PER_BATCH,
    deduplicate_stream,
    read_file_stream,
    run_streaming_queries,
)
from seqlytics.streaming.upserts import DELETED_COLUMN, UpsertTable

_PERIOD_SECONDS = 7 * SECONDS_PER_DAY

SESSIONS_SCHEMA = f"actor_id string, first_time bigint, last_time bigint, transactions bigint, amount double, {DELETED_COLUMN} boolean"


def _session_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial sessions into one session."""
    return [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("transactions").alias("transactions"),
        F.sum("amount").alias("amount"),
    ]


def build_partial_sessions(transactions: DataFrame, max_gap: int) -> DataFrame:
    """Pre-aggregate each customer's transactions into time buckets of ``max_gap`` seconds.

    A bucket is too short to contain a session boundary. This limits skew to one row per customer and bucket.
    """
    action_time = F.col("action_time")
    single_event_sessions = parse_attributes(transactions).withColumns(
        {
            "first_time": action_time,
            "last_time": action_time,
            "transactions": F.lit(1),
            "amount": or_zero("twd_amt"),
        }
    )
    return (
        single_event_sessions.groupBy(
            "actor_id", F.floor(action_time / max_gap).alias("stretch")
        )
        .agg(*_session_merge_aggregates())
        .drop("stretch")
    )


def compute_session_changes(
    stored_sessions: DataFrame, partial_sessions: DataFrame, max_gap: int
) -> DataFrame:
    """Return the new and updated sessions, plus tombstones for the stored sessions they supersede."""
    actor_window = Window.partitionBy("actor_id").orderBy("first_time")
    prev_max_end = F.max("last_time").over(
        actor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        stored_sessions.withColumn("stored_end", F.col("last_time"))
        .unionByName(partial_sessions, allowMissingColumns=True)
        .withColumn("is_break", flag(F.col("first_time") - prev_max_end > max_gap))
        .withColumn("session_no", F.sum("is_break").over(actor_window))
        .groupBy("actor_id", "session_no")
        .agg(
            *_session_merge_aggregates(),
            F.collect_list("stored_end").alias("stored_ends"),
            F.bool_or(F.isnull("stored_end")).alias("changed"),
        )
    )
    session_ends = merged.filter("changed").withColumn(
        "end", F.explode(F.array_union(F.array("last_time"), "stored_ends"))
    )
    is_superseded = F.col("end") != F.col("last_time")
    return session_ends.withColumns(
        {"last_time": F.col("end"), DELETED_COLUMN: is_superseded}
    ).select(*stored_sessions.columns, DELETED_COLUMN)


def stream_bank_sessions(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    max_gap: int = SECONDS_PER_DAY,
    max_delay: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Process the available journey rows and upsert each customer's sessions into the sessions table.

    The table is partitioned by session end week, so a batch skips partitions too old for its earliest row to affect.
    """
    store = Outputs(spark, out_dir)
    cash_events = read_file_stream(
        spark, inbox, "bank_journey", files_per_batch
    ).filter(F.col("event_name").isin(*CASH_EVENTS))
    transactions = deduplicate_stream(
        cash_events, F.col("action_time"), max_delay, "actor_id", "action_time", "attrs"
    )
    schema = StructType.fromDDL(SESSIONS_SCHEMA)
    period_expr = f"last_time DIV {_PERIOD_SECONDS}"
    sessions_table = UpsertTable(
        spark, store.path("sessions"), schema, ["actor_id", "last_time"], period_expr
    )

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        partial_sessions = materialize(build_partial_sessions(batch_df, max_gap))
        first_period = partial_sessions.selectExpr(
            f"(min(first_time) - {max_gap}BD) DIV {_PERIOD_SECONDS}"
        ).first()[0]
        if first_period is not None:
            stored_sessions = sessions_table.since(first_period, batch_id).join(
                partial_sessions, "actor_id", "left_semi"
            )
            sessions_table.upsert(
                compute_session_changes(stored_sessions, partial_sessions, max_gap),
                batch_id,
            )
        release_materialized(partial_sessions)

    run_streaming_queries(
        {"sessions": transactions.writeStream.foreachBatch(upsert_sessions)},
        store,
        poll_seconds,
    )
    return sessions_table.read()
