"""Encode the days leading up to a shopper's first purchase as a sequence of behaviour states."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.arrays import collect_map, densify
from seqlytics.functions.rules import first_match
from seqlytics.operators.distributions import share_of_group
from seqlytics.operators.sequences import states_to_wide_format
from seqlytics.plans.shop.log import read_events
from seqlytics.sources.files import read_json
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.workspace import materialize

COUNTED_TYPES = {
    "views": "view",
    "carts": "cart",
    "favorites": "favorite",
    "purchases": "purchase",
}

# (month, day) of the annual sale, which attracts purchases from users who would not otherwise buy.
SALE_DAY = (11, 11)
MANY_CATEGORIES_THRESHOLD = 3


def daily_counts(events: DataFrame, lookback_days: int = 14) -> DataFrame:
    """Return an array of daily event counts for each cross-category buyer, ending on their first purchase date.

    A cross-category buyer has at least one view and purchases in at least three categories, excluding the sale day.
    """
    count_exprs = [
        F.count_if(F.col("event_type") == event_type).alias(name)
        for name, event_type in COUNTED_TYPES.items()
    ]
    category_counts = materialize(
        events.groupBy(
            "user_id", F.to_date("event_ts").alias("day"), "category_id"
        ).agg(*count_exprs)
    )

    is_non_sale_day = (F.month("day") != SALE_DAY[0]) | (
        F.dayofmonth("day") != SALE_DAY[1]
    )
    has_purchase = F.col("purchases") > 0
    user_stats = category_counts.groupBy("user_id").agg(
        F.min(F.when(has_purchase, F.col("day"))).alias("first_purchase_date"),
        F.bool_or(is_non_sale_day & (F.col("views") > 0)).alias("has_viewed"),
        F.count_distinct(
            F.when(is_non_sale_day & has_purchase, F.col("category_id"))
        ).alias("bought_categories"),
    )
    buyers = user_stats.filter(
        F.col("has_viewed") & (F.col("bought_categories") >= MANY_CATEGORIES_THRESHOLD)
    )

    active_days = (
        category_counts.groupBy("user_id", "day")
        .agg(
            *(F.sum(name).alias(name) for name in COUNTED_TYPES),
            F.count("*").alias("categories"),
        )
        .join(buyers, "user_id")
        .withColumn(
            "position", F.datediff("day", "first_purchase_date") + lookback_days
        )
        .filter(F.col("position").between(0, lookback_days))
    )
    fields = [*COUNTED_TYPES, "categories"]
    zero_counts = F.struct(*(F.lit(0).cast("bigint").alias(name) for name in fields))
    daily_activity = active_days.groupBy("user_id", "first_purchase_date").agg(
        collect_map("position", F.struct(*fields)).alias("days")
    )
    return daily_activity.withColumn(
        "days", densify("days", lookback_days + 1, zero_counts)
    )


def _classify_day(
    day: Column, browse_label: Column, intent_rules: list[tuple[Column, str]]
) -> Column:
    """Label a day by whether the user browsed and by the strongest intent they showed."""
    intent = first_match([(day["purchases"] > 0, "purchase"), *intent_rules])
    no_browse_label = F.coalesce(
        F.concat(F.lit("directly_"), intent), F.lit("no_browse")
    )
    return F.when(
        day["views"] > 0, F.concat_ws("_to_", browse_label, intent)
    ).otherwise(no_browse_label)


def _consideration_rules(day: Column) -> list[tuple[Column, str]]:
    return [(day["carts"] + day["favorites"] > 0, "add_to_consider")]


def basic_state(day: Column) -> Column:
    """Classify a day into one of six states, treating both cart and favourite events as consideration."""
    return _classify_day(day, F.lit("browse"), _consideration_rules(day))


def intent_state(day: Column) -> Column:
    """Classify a day into one of eight states, distinguishing cart events from favourite events."""
    return _classify_day(
        day,
        F.lit("browse"),
        [(day["carts"] > 0, "add_to_cart"), (day["favorites"] > 0, "add_to_favorite")],
    )


def breadth_state(day: Column) -> Column:
    """Classify a day into one of nine states, distinguishing browsing a few categories from browsing many."""
    browse_label = F.when(
        day["categories"] >= MANY_CATEGORIES_THRESHOLD, "browse_many_categories"
    ).otherwise("browse_few_categories")
    return _classify_day(day, browse_label, _consideration_rules(day))


STATE_SCHEMES: dict[str, Callable[[Column], Column]] = {
    "basic": basic_state,
    "intent": intent_state,
    "breadth": breadth_state,
}


def build_state_sequences(
    daily_activity: DataFrame, scheme: str = "basic"
) -> DataFrame:
    """Convert the output of ``daily_counts`` into one state and one category count per day."""
    return daily_activity.select(
        "user_id",
        "first_purchase_date",
        F.transform("days", STATE_SCHEMES[scheme]).alias("states"),
        F.col("days.categories").cast("array<int>").alias("categories"),
    )


def shopper_state_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lookback_days: int = 14,
    scheme: str = "basic",
) -> DataFrame:
    """Write each buyer's daily counts as JSON, for reuse with other schemes, and their states as CSV."""
    out = Outputs(spark, out_dir)
    daily_activity = daily_counts(read_events(spark, data_dir), lookback_days)
    sequences = build_state_sequences(
        read_json(
            spark, out.json("daily_counts", daily_activity), daily_activity.schema
        ),
        scheme,
    )
    out.csv(
        "daily_states",
        states_to_wide_format(sequences.drop("categories"), lookback_days + 1, "day"),
    )
    return sequences


def shopper_state_frequencies(
    spark: SparkSession, data_dir: str, lookback_days: int = 14
) -> DataFrame:
    """Count the days in each state under all three schemes, to identify states that are too rare to learn from."""
    days = daily_counts(read_events(spark, data_dir), lookback_days).select(
        F.explode("days").alias("day")
    )
    states = days.select(
        *(
            state_fn(F.col("day")).alias(name)
            for name, state_fn in STATE_SCHEMES.items()
        )
    )
    counts = (
        states.unpivot([], None, "scheme", "state")
        .groupBy("scheme", "state")
        .agg(F.count("*").alias("days"))
    )
    return counts.withColumn("share", share_of_group("days", "scheme"))
