"""Buyer grading by spend, computed directly from checkout events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.numeric import flag, to_money, total
from seqlytics.functions.times import days_between
from seqlytics.operators import ordered
from seqlytics.operators.distributions import exact_quantiles
from seqlytics.plans.audience.log import filter_paid_checkouts
from seqlytics.session import run_concurrently
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.tables import read_table
from seqlytics.sources.workspace import materialize

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
MONTHLY_ORDER_THRESHOLDS = (1, 2, 4)
GRADE_COLS = ("item_quartile", "order_quartile", "frequency_class")


def deduplicate_orders(purchases: DataFrame) -> DataFrame:
    """Return paid checkouts, dropping duplicates that were resent in a later shard."""
    return filter_paid_checkouts(purchases.drop("shard_date").distinct())


def grade_buyers(purchases: DataFrame, as_of: str) -> DataFrame:
    """Compute each buyer's item value and order value quartiles, monthly frequency class and recency."""
    buyers = materialize(
        deduplicate_orders(purchases)
        .groupBy("user_id")
        .agg(
            (F.sum("purchase_value") / F.sum("num_items")).alias("item_value"),
            F.avg("purchase_value").alias("order_value"),
            F.count("*").alias("orders"),
            F.max("purchase_time").alias("latest"),
        )
    )
    values = buyers.unpivot([], ["item_value", "order_value"], "measure", "value")
    cutoffs, num_months = run_concurrently(
        purchases.sparkSession,
        lambda: {
            measure: quartiles
            for measure, *quartiles in exact_quantiles(
                values, ["measure"], "value", QUARTILES
            ).collect()
        },
        filter_paid_checkouts(purchases)
        .select(F.trunc("purchase_time", "month"))
        .distinct()
        .count,
    )

    def assign_quartile(measure: str) -> Column:
        return total(
            [
                F.lit(1),
                *(flag(F.col(measure) > cutoff) for cutoff in cutoffs.get(measure, ())),
            ]
        )

    return buyers.select(
        "user_id",
        "item_value",
        "order_value",
        assign_quartile("item_value").alias("item_quartile"),
        assign_quartile("order_value").alias("order_quartile"),
        total(
            flag(F.col("orders") >= threshold * num_months)
            for threshold in MONTHLY_ORDER_THRESHOLDS
        ).alias("frequency_class"),
        days_between("latest", F.lit(as_of).cast("timestamp_ntz")).alias(
            "recency_days"
        ),
    )


def compute_cumulative_spend(purchases: DataFrame, vip_percent: int = 20) -> DataFrame:
    """Compute each shop's running total by ascending buyer spend, flagging buyers in its top ``vip_percent`` as VIPs."""
    buyer_spend = (
        deduplicate_orders(purchases)
        .groupBy("ec_id", "user_id")
        .agg(to_money(F.sum("purchase_value")).alias("spend"))
    )
    buyers = ordered.split_by_range(buyer_spend, ["ec_id"], ["spend", "user_id"])
    cumulative = buyers.add(
        running=ordered.running_sum("spend"), revenue=ordered.group_sum("spend")
    ).rows()
    return cumulative.select(
        "ec_id",
        "user_id",
        F.col("spend").cast("double"),
        F.col("running").cast("double").alias("running_spend"),
        F.try_divide(
            100 * F.col("running").cast("double"), F.col("revenue").cast("double")
        ).alias("running_pct"),
        (F.col("running") * 100 >= F.col("revenue") * (100 - vip_percent)).alias("vip"),
    )


def buyer_quartile_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: str = "2020-04-01",
) -> DataFrame:
    """Grade all buyers, and write the buyer count for each grade and each combination of grades."""
    graded = grade_buyers(read_table(spark, data_dir, "ad_purchases"), as_of)
    grade_counts = (
        graded.groupBy(*GRADE_COLS)
        .count()
        .cube(*GRADE_COLS)
        .agg(F.sum("count").alias("buyers"))
    )
    Outputs(spark, out_dir).csv("grade_sizes", grade_counts)
    return graded


def vip_cumulative_spend(
    spark: SparkSession, data_dir: str, vip_percent: int = 20
) -> DataFrame:
    """Flag each shop's highest spenders, who together account for the top ``vip_percent`` of its revenue."""
    return compute_cumulative_spend(
        read_table(spark, data_dir, "ad_purchases"), vip_percent
    )
