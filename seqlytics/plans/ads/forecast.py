"""Linear forecasting of an ad's link clicks from its recent statistics."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqlytics.functions.numeric import total
from seqlytics.ml.classifiers import to_feature_vector
from seqlytics.ml.metrics import r_squared
from seqlytics.operators.timeseries import build_supervised_windows
from seqlytics.plans.ads.costs import read_statistics
from seqlytics.sources.workspace import materialize

MEASURES = ("impressions", "link_clicks", "purchases", "cost")
PAST_DAYS = 7
HELD_OUT_PERCENT = 30


def build_daily_windows(statistics: DataFrame, past_days: int) -> DataFrame:
    """Return each day's link clicks as ``target``, with the preceding days' measures as ``past`` and a ``split``."""
    windows = build_supervised_windows(
        statistics, ["ad_id"], "stat_date", MEASURES, past_days, HELD_OUT_PERCENT
    )
    return windows.withColumnsRenamed(
        {"stat_date": "target_date", "link_clicks": "target"}
    )


def build_click_windows(statistics: DataFrame, past_days: int = PAST_DAYS) -> DataFrame:
    """Return each day's link clicks with the scaled statistics of the preceding days, split chronologically."""
    return build_daily_windows(statistics, past_days).select(
        "ad_id", "target_date", "split", F.col("scaled_past").alias("past"), "target"
    )


def with_r_squared(forecast: DataFrame) -> DataFrame:
    """Add ``r2``, the R squared of ``predicted`` against ``target`` within the row's split."""
    r2_by_split = forecast.groupBy("split").agg(
        r_squared("target", "predicted").alias("r2")
    )
    # Safe to broadcast: one row per split, so three rows at most.
    return forecast.join(F.broadcast(r2_by_split), "split").select(
        *forecast.columns, "r2"
    )


def forecast_clicks_linear(
    statistics: DataFrame, past_days: int = PAST_DAYS
) -> DataFrame:
    """Predict each window's clicks with one linear model for all ads, and add each split's R squared.

    The model predicts the residual from the recent mean clicks, using the recent and lifetime means of all
    measures as features. High-traffic ads have noisier counts, so their windows are down-weighted in the fit.
    """
    history_window = (
        Window.partitionBy("ad_id")
        .orderBy("stat_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lifetime_means = {
        f"lifetime_{name}": F.avg(name).over(history_window) for name in MEASURES
    }
    recent_means = {
        f"recent_{name}": total(F.col("past")[day][index] for day in range(past_days))
        / past_days
        for index, name in enumerate(MEASURES)
    }
    windows = build_daily_windows(
        statistics.withColumns(lifetime_means), past_days
    ).withColumns(recent_means)
    examples = materialize(
        windows.select(
            "ad_id", "target_date", "split", "target", *recent_means, *lifetime_means
        )
    ).withColumns(
        {
            "features": to_feature_vector([*recent_means, *lifetime_means]),
            "label": F.col("target") - F.col("recent_link_clicks"),
            "weight": 1 / (1 + F.col("recent_link_clicks")),
        }
    )
    train_df = examples.filter(F.col("split") == "train")
    has_label_variance = train_df.agg(F.min("label") < F.max("label")).first()[0]
    if has_label_variance:
        scored = (
            LinearRegression(solver="normal", regParam=1e-3, weightCol="weight")
            .fit(train_df)
            .transform(examples)
        )
    else:
        scored = examples.withColumn("prediction", F.lit(0.0))
    predicted = F.greatest(
        F.col("recent_link_clicks") + F.col("prediction"), F.lit(0.0)
    )
    forecast = scored.select(
        "ad_id", "target_date", "split", "target", predicted.alias("predicted")
    )
    return with_r_squared(forecast)


def ad_supervised_windows(
    spark: SparkSession, statistics_csv: str, past_days: int = PAST_DAYS
) -> DataFrame:
    """Build sliding-window examples for a sequence model from the daily ad statistics."""
    return build_click_windows(read_statistics(spark, statistics_csv), past_days)


def ad_click_forecast(
    spark: SparkSession, statistics_csv: str, past_days: int = PAST_DAYS
) -> DataFrame:
    """Forecast each ad's next-day link clicks, so that its budget can be reallocated a day earlier."""
    return forecast_clicks_linear(read_statistics(spark, statistics_csv), past_days)
