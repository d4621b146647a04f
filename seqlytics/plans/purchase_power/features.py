"""Spending labels over hopping windows, called shifts, and the buyer features derived from them.

To predict month M, a model is trained on features from the shifts ending with month M-2 (stage
'train') against the labels of month M-1 (stage 'target'). It is then applied to the shifts ending
with month M-1 (stage 'predict').
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.arrays import collect_map
from seqlytics.functions.rules import one_hot
from seqlytics.operators.bounded import collect_at_most
from seqlytics.operators.timeseries import assign_periods, build_hopping_periods
from seqlytics.plans.audience.log import SHOP_ID_LIMIT
from seqlytics.plans.purchase_power.purchases import clean_purchases, read_extract
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.workspace import materialize

DEFAULT_PREDICTION_MONTH = "2020-03"
SHIFTS, HOP_DAYS, SPAN_DAYS = 10, 14, 30
ITEM_CUT, ORDER_CUT = 500, 1000
POWER_LABELS = ("item_low", "item_high", "order_low", "order_high")

# Each shop contributes at most two features: one for the shop and one for its industry.
MAX_FEATURES = SHIFTS + 2 * SHOP_ID_LIMIT

LABELS_SCHEMA = """
    stage string, shift_no int, user_id string, order_count bigint, item_value double, order_value double,
    item_label string, order_label string, frequent boolean, recency_days int"""
ACTIVITY_SCHEMA = "stage string, user_id string, feature string, feature_value int"


def build_shift_periods(month: str) -> list[dict]:
    """Return the train, predict and target shift date ranges for a ``yyyy-MM`` prediction month."""
    target_end = date.fromisoformat(f"{month}-01") - timedelta(1)
    target_start = target_end.replace(day=1)
    shifts_by_stage = {
        "train": build_hopping_periods(
            target_start - timedelta(1), SHIFTS, HOP_DAYS, SPAN_DAYS
        ),
        "predict": build_hopping_periods(target_end, SHIFTS, HOP_DAYS, SPAN_DAYS),
        "target": [(target_start, target_end)],
    }
    return [
        {
            "stage": stage,
            "shift_no": shift_no,
            "first_day": first_day,
            "last_day": last_day,
        }
        for stage, shifts in shifts_by_stage.items()
        for shift_no, (first_day, last_day) in enumerate(shifts)
    ]


def _assign_shifts(purchases: DataFrame, month: str) -> DataFrame:
    return assign_periods(
        purchases.withColumn("day", F.to_date("local_time")),
        "day",
        build_shift_periods(month),
    )


def build_shift_labels(
    purchases: DataFrame,
    month: str,
    item_cut: float = ITEM_CUT,
    order_cut: float = ORDER_CUT,
) -> DataFrame:
    """Compute mean item and order values, their low/high labels and recency per stage, shift and buyer."""
    buyer_stats = (
        _assign_shifts(purchases, month)
        .groupBy("stage", "shift_no", "user_id")
        .agg(
            F.count("*").alias("order_count"),
            (F.sum("purchase_value") / F.sum("num_items")).alias("item_value"),
            F.avg("purchase_value").alias("order_value"),
            F.min(F.datediff("last_day", "day")).alias("recency_days"),
        )
    )
    return buyer_stats.select(
        *buyer_stats.columns[:-1],
        F.when(F.col("item_value") <= item_cut, "item_low")
        .otherwise("item_high")
        .alias("item_label"),
        F.when(F.col("order_value") <= order_cut, "order_low")
        .otherwise("order_high")
        .alias("order_label"),
        (F.col("order_count") > 1).alias("frequent"),
        "recency_days",
    )


def unpivot_labels(labels: DataFrame) -> DataFrame:
    """Unpivot the item and order labels into one row per stage, shift, buyer and label."""
    return labels.select(
        "stage",
        "shift_no",
        "user_id",
        F.explode(F.array("item_label", "order_label")).alias("power_label"),
    )


def pivot_shift_membership(labels: DataFrame) -> DataFrame:
    """Pivot shifts into 0/1 indicator columns, with one row per stage, label and buyer who ever had that label."""
    flags = [
        F.max(indicator).alias(f"shift_{shift_no}")
        for shift_no, indicator in enumerate(one_hot("shift_no", range(SHIFTS)))
    ]
    return (
        unpivot_labels(labels.filter(F.col("stage") != "target"))
        .groupBy("stage", "power_label", "user_id")
        .agg(*flags)
    )


def aggregate_buyer_activity(purchases: DataFrame, month: str) -> DataFrame:
    """Count the distinct shifts with a purchase per stage, buyer and shop or industry."""
    feature_names = F.array(
        F.concat(F.lit("shop_"), "shop_id"), F.concat(F.lit("industry_"), "industry_id")
    )
    return (
        _assign_shifts(purchases, month)
        .filter(F.col("stage") != "target")
        .withColumn("feature", F.explode(feature_names))
        .groupBy("stage", "user_id", "feature")
        .agg(
            F.bit_count(F.bit_or(F.expr("shiftleft(1, shift_no)"))).alias(
                "feature_value"
            )
        )
    )


def build_candidate_features(labels: DataFrame, activity: DataFrame) -> DataFrame:
    """Build a sparse ``features`` map per stage, label and candidate (a buyer with that label in any shift)."""
    grouped = unpivot_labels(labels.filter(F.col("stage") != "target")).groupBy(
        "stage", "power_label", "user_id"
    )
    candidates = grouped.agg(
        collect_map(F.concat(F.lit("shift_"), "shift_no"), F.lit(1)).alias("shifts")
    )
    activity_features = activity.groupBy("stage", "user_id").agg(
        collect_map("feature", "feature_value").alias("places")
    )
    return candidates.join(activity_features, ["stage", "user_id"]).select(
        "stage",
        "power_label",
        "user_id",
        F.size("shifts").alias("active_shifts"),
        F.map_concat("shifts", "places").alias("features"),
    )


def explode_features(candidates: DataFrame) -> DataFrame:
    """Explode the feature maps into one row per candidate and non-zero feature."""
    return candidates.select(
        "stage",
        "power_label",
        "user_id",
        F.explode("features").alias("feature", "feature_value"),
    )


def pivot_buyer_activity(activity: DataFrame) -> DataFrame:
    """Pivot buyer activity into one column per shop and industry."""
    feature_names = sorted(
        name
        for (name,) in collect_at_most(
            activity.select("feature").distinct(), MAX_FEATURES, "features"
        )
    )
    buyers = activity.groupBy("stage", "user_id").agg(
        collect_map("feature", "feature_value").alias("places")
    )
    return buyers.selectExpr(
        "stage",
        "user_id",
        *(f"coalesce(places['{name}'], 0) AS `{name}`" for name in feature_names),
    )


def purchase_power_shift_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: str = DEFAULT_PREDICTION_MONTH,
    item_cut: float = ITEM_CUT,
    order_cut: float = ORDER_CUT,
) -> DataFrame:
    """Write the buyers' spending labels, partitioned by stage and shift."""
    labels = build_shift_labels(
        clean_purchases(read_extract(spark, data_dir)), month, item_cut, order_cut
    )
    return Outputs(spark, out_dir).table(
        f"labels_{month}", labels, partition_by=["stage", "shift_no"]
    )


def purchase_power_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: str = DEFAULT_PREDICTION_MONTH,
) -> DataFrame:
    """Write the wide buyer tables for training and prediction, and return candidate features in long format."""
    purchases = materialize(clean_purchases(read_extract(spark, data_dir)))
    activity = materialize(aggregate_buyer_activity(purchases, month))
    Outputs(spark, out_dir).csv(
        f"buyers_{month}", pivot_buyer_activity(activity), partition_by=["stage"]
    )
    return explode_features(
        build_candidate_features(build_shift_labels(purchases, month), activity)
    )


def purchase_power_membership(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_PREDICTION_MONTH
) -> DataFrame:
    """Return each buyer's label membership by shift, to assess the stability of spending levels."""
    return pivot_shift_membership(
        build_shift_labels(clean_purchases(read_extract(spark, data_dir)), month)
    )
