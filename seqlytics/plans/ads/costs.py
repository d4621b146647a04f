"""Ad cost metrics per impression, click and purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.numeric import ratio_or_sentinel
from seqlytics.sources.files import read_csv

STATISTICS_SCHEMA = """
    ad_id bigint, stat_date date, impressions bigint, link_clicks bigint, purchases bigint,
    cost double, revenue double"""

TWD_PER_USD = 30.3

# Sentinel cost per result, reported when an ad has spend but no clicks (CPC) or no purchases (CPA).
NO_RESULT_COST = 99_999


def read_statistics(spark: SparkSession, statistics_csv: str) -> DataFrame:
    """Read an ad platform's export, which has one row per ad and day."""
    return read_csv(spark, statistics_csv, STATISTICS_SCHEMA, mode="FAILFAST")


def compute_cost_metrics(
    statistics: DataFrame, exchange_rate: float = TWD_PER_USD
) -> DataFrame:
    """Convert cost and revenue to TWD and compute CPM, CPC, CPA and return on ad spend (ROAS)."""
    converted = statistics.withColumns(
        {
            "cost_twd": F.col("cost") * exchange_rate,
            "revenue_twd": F.col("revenue") * exchange_rate,
        }
    )
    return converted.drop("cost", "revenue").withColumns(
        {
            "cpm": F.try_divide("cost_twd", "impressions") * 1000,
            "cpc": ratio_or_sentinel("cost_twd", "link_clicks", NO_RESULT_COST),
            "cpa": ratio_or_sentinel("cost_twd", "purchases", NO_RESULT_COST),
            "roas": F.try_divide("revenue_twd", "cost_twd"),
        }
    )


def ad_cost_metrics(
    spark: SparkSession, statistics_csv: str, exchange_rate: float = TWD_PER_USD
) -> DataFrame:
    """Report each ad's daily cost metrics to identify underperforming ads."""
    return compute_cost_metrics(read_statistics(spark, statistics_csv), exchange_rate)
