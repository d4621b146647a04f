"""Pre-purchase behaviour and repurchase intervals of shoppers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.numeric import finite, or_zero
from seqlytics.functions.times import hours_between
from seqlytics.operators.distributions import pairwise_correlations
from seqlytics.plans.shop.activity import to_hour_index
from seqlytics.plans.shop.log import read_events
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.workspace import materialize

BROWSING_TYPES = {"view": "view", "cart": "cart", "remove": "remove_from_cart"}


def _aggregate_interactions(events: DataFrame) -> DataFrame:
    """Pre-aggregate to one row per user, event type and product or category, and one per user and pre-purchase hour.

    Including the product, category or hour in the grouping key avoids skew from very active users, and
    turns every downstream distinct count and distinct sum into a plain count or sum.
    """
    is_purchase = F.col("event_type") == "purchase"
    buyers = materialize(
        events.filter(is_purchase)
        .groupBy("user_id")
        .agg(F.min("event_ts").alias("first_purchase"))
    )
    is_pre_purchase = F.isnull("first_purchase") | (
        F.col("event_ts") <= F.col("first_purchase")
    )
    is_hour = F.col("facet") == "hour"
    facets = (
        events.join(buyers, "user_id", "left")
        .withColumns(
            {
                "product": F.col("product_id"),
                "category": F.col("category_id"),
                "hour": F.when(is_pre_purchase, to_hour_index("event_ts")),
            }
        )
        .unpivot(
            ["user_id", "first_purchase", "event_ts", "event_type", "price"],
            ["product", "category", "hour"],
            "facet",
            "id",
        )
        .filter(is_hour | is_purchase | is_pre_purchase)
        .withColumns(
            {
                "event_type": F.when(~is_hour, F.col("event_type")),
                "price": F.when(~is_hour, finite("price")),
            }
        )
    )
    group_keys = ["user_id", "first_purchase", "facet", "event_type", "id"]
    by_price = facets.groupBy(*group_keys, "price").agg(
        F.count("*").alias("events"),
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
    )
    return by_price.groupBy(*group_keys).agg(
        F.sum("events").alias("events"),
        F.sum(F.col("events") * F.col("price")).alias("value"),
        F.sum("price").alias("distinct_value"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def aggregate_pre_purchase_behaviour(events: DataFrame) -> DataFrame:
    """Aggregate each user's views, cart additions and removals up to their first purchase, plus all purchases.

    For users with no purchase, all events are included. ``*_product_value`` and ``*_category_value`` sum
    distinct prices per product or category, so repeated events on the same item do not inflate them.
    """

    def conditional_sum(value: Column, event_type: str, facet: str) -> Column:
        return or_zero(
            F.sum(
                F.when(
                    (F.col("event_type") == event_type) & (F.col("facet") == facet),
                    value,
                )
            )
        )

    measures = {}
    for name, event_type in BROWSING_TYPES.items():
        measures |= {
            f"{name}_count": conditional_sum(F.col("events"), event_type, "product"),
            f"{name}_products": conditional_sum(F.lit(1), event_type, "product"),
            f"{name}_categories": conditional_sum(F.lit(1), event_type, "category"),
            f"{name}_value": conditional_sum(F.col("value"), event_type, "product"),
            f"{name}_product_value": conditional_sum(
                F.col("distinct_value"), event_type, "product"
            ),
            f"{name}_category_value": conditional_sum(
                F.col("distinct_value"), event_type, "category"
            ),
        }
    measures |= {
        "purchases": conditional_sum(F.col("events"), "purchase", "product"),
        "purchase_products": conditional_sum(F.lit(1), "purchase", "product"),
        "purchase_value": conditional_sum(F.col("value"), "purchase", "product"),
        "first_seen": F.min("first_seen"),
        "last_seen": F.max("last_seen"),
        "first_purchase": F.min("first_purchase"),
        "active_hours": F.count(F.when(F.col("facet") == "hour", F.col("id"))),
    }
    user_measures = (
        _aggregate_interactions(events)
        .groupBy("user_id")
        .agg(*(value.alias(name) for name, value in measures.items()))
    )
    return user_measures.withColumns(
        {
            "total_hours": hours_between("first_seen", "last_seen"),
            "hours_to_purchase": hours_between("first_seen", "first_purchase"),
        }
    )


def compute_repurchase_gaps(events: DataFrame) -> DataFrame:
    """Count repeat buyers per category and average their per-buyer mean days between purchase dates."""
    purchase_dates = events.filter(F.col("event_type") == "purchase").select(
        "category_id", "user_id", F.to_date("event_ts").alias("day")
    )
    # Consecutive gaps sum to the last date minus the first, so computing their mean needs no sort.
    mean_gap = F.try_divide(F.datediff(F.max("day"), F.min("day")), F.count("*") - 1)
    repeat_buyers = (
        purchase_dates.distinct()
        .groupBy("category_id", "user_id")
        .agg(mean_gap.alias("gap"))
        .filter(F.col("gap").isNotNull())
    )
    return repeat_buyers.groupBy("category_id").agg(
        F.count("*").alias("repeat_buyers"), F.avg("gap").alias("mean_gap_days")
    )


def shop_behaviour_before_purchase(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per user summarising their browsing activity up to the first purchase."""
    return Outputs(spark, out_dir).export(
        "user_behaviour", aggregate_pre_purchase_behaviour(read_events(spark, data_dir))
    )


def behaviour_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of per-user behaviour measures to find those associated with purchasing."""
    user_measures = aggregate_pre_purchase_behaviour(read_events(spark, data_dir)).drop(
        "user_id", "first_seen", "last_seen", "first_purchase"
    )
    return pairwise_correlations(
        user_measures, user_measures.columns
    ).withColumnRenamed("rows", "users")


def category_repurchase_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean repurchase interval of repeat buyers in each category."""
    return compute_repurchase_gaps(read_events(spark, data_dir))
