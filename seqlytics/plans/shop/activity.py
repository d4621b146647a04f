"""Distribution of shop traffic over time, users and products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.rules import first_match
from seqlytics.operators.distributions import histogram
from seqlytics.plans.shop.log import UNKNOWN, read_events

ALL_TYPES = "*"


def _explode_type_rollup() -> Column:
    return F.explode(F.array("event_type", F.lit(ALL_TYPES)))


def to_hour_index(timestamp_col: str) -> Column:
    """Return a unique integer index for each date and hour."""
    return F.unix_date(F.to_date(timestamp_col)).cast("bigint") * 24 + F.hour(
        timestamp_col
    )


def aggregate_activity_by_time(events: DataFrame) -> DataFrame:
    """Count events and exact distinct users, sessions and products by day, by hour and by both.

    Each ID is shuffled once per day and once overall, with a bitmask of the hours in which it occurs.
    This yields all eighteen distinct counts without duplicating the log for each one.
    """
    # Event counts share the distinct-count logic, with the hour as the ID and the row count as its weight.
    ids = events.select(
        "event_type",
        F.to_date("event_ts").alias("day"),
        F.hour("event_ts").alias("hour"),
        F.hour("event_ts").cast("string").alias("event_count"),
        F.col("user_id").cast("string").alias("users"),
        F.coalesce("user_session", F.lit(UNKNOWN)).alias("sessions"),
        F.col("product_id").cast("string").alias("products"),
    )
    measures = ["event_count", "users", "sessions", "products"]
    hour_bitmasks = (
        ids.unpivot(["event_type", "day", "hour"], measures, "measure", "id")
        .withColumn("event_type", _explode_type_rollup())
        .withColumn("day", F.explode(F.array("day", F.lit(None))))
        .groupBy("event_type", "day", "measure", "id")
        .agg(
            F.bit_or(F.expr("shiftleft(1, hour)")).alias("hours"),
            F.count("*").alias("rows"),
        )
    )
    is_all_hours = F.isnull("hour")
    is_all_days = F.isnull("day")
    weight = F.when(F.col("measure") == "event_count", F.col("rows")).otherwise(1)
    counts = (
        hour_bitmasks.withColumn("hour", F.explode(F.lit([None, *range(24)])))
        .filter(
            F.when(is_all_hours, ~is_all_days).otherwise(
                F.bit_get("hours", "hour") == 1
            )
        )
        .groupBy("day", "hour", "event_type")
        .agg(
            *(
                F.sum(F.when(F.col("measure") == name, weight)).alias(name)
                for name in measures
            )
        )
    )
    return counts.select(
        first_match([(is_all_hours, "day"), (is_all_days, "hour")], "day_hour").alias(
            "time_unit"
        ),
        F.concat_ws(
            " ",
            F.col("day").cast("string"),
            F.lpad(F.col("hour").cast("string"), 2, "0"),
        ).alias("time_slot"),
        "event_type",
        *measures,
    )


def compute_entity_measures(events: DataFrame) -> DataFrame:
    """Compute one ``value`` per measure, event type and user or product, plus a rollup across event types."""
    rollup_events = events.withColumn("event_type", _explode_type_rollup())
    interactions = rollup_events.select(
        "event_type",
        "user_id",
        F.lit(0).cast("bigint").alias("user_events"),
        F.col("product_id").alias("user_products"),
        F.col("category_id").alias("user_categories"),
        to_hour_index("event_ts").alias("user_hours"),
    ).unpivot(["event_type", "user_id"], None, "measure_name", "id")
    user_measures = (
        interactions.groupBy("measure_name", "event_type", "user_id", "id")
        .count()
        .groupBy("measure_name", "event_type", "user_id")
        .agg(
            F.sum(
                F.when(
                    F.col("measure_name") == "user_events", F.col("count")
                ).otherwise(1)
            ).alias("value")
        )
    )
    product_measures = rollup_events.groupBy("event_type", "product_id").agg(
        F.lit("product_events").alias("measure_name"), F.count("*").alias("value")
    )
    return user_measures.drop("user_id").unionByName(
        product_measures.drop("product_id")
    )


def shop_activity_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise shop traffic over time, per event type and overall."""
    return aggregate_activity_by_time(read_events(spark, data_dir))


def shop_measure_histograms(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Compute histograms of per-user and per-product activity to show its skew."""
    return histogram(
        compute_entity_measures(read_events(spark, data_dir)),
        ["measure_name", "event_type"],
        "value",
        bins,
    )
