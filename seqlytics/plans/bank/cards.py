"""Find frequent card users' favourite merchants for each day of the week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.numeric import or_zero
from seqlytics.functions.times import from_epoch, iso_weekday
from seqlytics.operators.ranking import first_per_group
from seqlytics.plans.bank.journey import UTC_OFFSET_HOURS, parse_attributes
from seqlytics.sources.tables import read_table
from seqlytics.sources.workspace import materialize


def _top_choice_per_group(
    purchase_totals: DataFrame, group_cols: list[str], choice_cols: list[str]
) -> DataFrame:
    """Return each group's top ``choice_cols`` values by purchase count, with ties broken by highest amount, then name."""
    totals = purchase_totals.groupBy(*group_cols, *choice_cols).agg(
        F.sum("purchases").alias("purchases"), F.sum("amount").alias("amount")
    )
    return first_per_group(
        totals,
        group_cols,
        [F.desc("purchases"), F.desc("amount"), *map(F.asc_nulls_last, choice_cols)],
    )


def find_favourite_merchants(
    journey: DataFrame, first_monday: str, last_week: int, min_purchases: int
) -> DataFrame:
    """Return the top category and town per frequent customer and weekday, with their top merchant for that pair.

    Week 0 starts on ``first_monday``. Frequent customers have at least ``min_purchases`` in weeks 1 to ``last_week``.
    """
    local_time = from_epoch("action_time", UTC_OFFSET_HOURS)
    week_index = F.floor(F.datediff(local_time, F.lit(first_monday)) / 7)
    purchases = parse_attributes(
        journey.filter(
            (F.col("event_name") == "card_purchase") & week_index.between(0, last_week)
        )
    )
    renamed = purchases.withColumnsRenamed(
        {"consumption_category_desc": "category", "loc_type_town": "town"}
    )
    totals = (
        renamed.withColumn("day_of_week", iso_weekday(local_time))
        .groupBy(
            "actor_id",
            "day_of_week",
            "category",
            "town",
            "merchant_name",
            "merchant_flag",
        )
        .agg(
            F.count("*").alias("purchases"),
            F.count_if(week_index >= 1).alias("recent"),
            F.sum(or_zero(F.col("twd_amt").try_cast("decimal(28,6)"))).alias("amount"),
        )
    )
    # Filter on town after materializing: pushing the predicate down would parse each row's JSON twice.
    purchase_totals = materialize(totals).filter(F.col("town").isNotNull())
    frequent_customers = (
        purchase_totals.groupBy("actor_id")
        .agg(F.sum("recent").alias("recent"))
        .filter(F.col("recent") >= min_purchases)
    )

    merchant_totals = purchase_totals.filter(F.col("merchant_flag") == "Y")
    top_category_towns = _top_choice_per_group(
        merchant_totals, ["actor_id", "day_of_week"], ["category", "town"]
    )
    top_merchants = _top_choice_per_group(
        merchant_totals, ["actor_id", "category", "town"], ["merchant_name"]
    )
    return (
        top_category_towns.join(frequent_customers, "actor_id", "left_semi")
        .join(top_merchants, ["actor_id", "category", "town"], "left")
        .select("actor_id", "day_of_week", "category", "town", "merchant_name")
    )


def weekday_favourite_merchant(
    spark: SparkSession,
    data_dir: str,
    first_monday: str = "2019-09-30",
    last_week: int = 8,
    min_purchases: int = 10,
) -> DataFrame:
    """Find the merchant to recommend to each frequent card user on each weekday."""
    return find_favourite_merchants(
        read_table(spark, data_dir, "bank_journey"),
        first_monday,
        last_week,
        min_purchases,
    )
