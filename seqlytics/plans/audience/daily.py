"""Daily metrics per shop, aggregated by local date in multiple time zones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.numeric import or_zero
from seqlytics.functions.times import utc_to_local, shift_hours
from seqlytics.plans.audience.log import UTC_OFFSET_HOURS
from seqlytics.plans.audience.traffic import read_traffic

TIME_ZONES = ("Asia/Taipei", "America/New_York")


def build_daily_report(
    traffic: DataFrame, time_zones: Sequence[str] = TIME_ZONES
) -> DataFrame:
    """Aggregate hits, visitors, purchases, buyers, revenue and peak hour by shop, time zone and local date."""
    utc_time = shift_hours("local_time", -UTC_OFFSET_HOURS)
    zones = sorted(set(time_zones))
    time_by_zone = F.map_from_arrays(
        F.lit(zones), F.array(*(utc_to_local(utc_time, zone) for zone in zones))
    )
    localized = traffic.select("*", F.explode(time_by_zone).alias("time_zone", "clock"))
    is_purchase = F.col("hit_type") == "transaction"
    hourly_hits = F.array(*(F.count_if(F.hour("clock") == hour) for hour in range(24)))
    return localized.groupBy(
        "shop_id", "time_zone", F.to_date("clock").alias("local_date")
    ).agg(
        F.count("*").alias("hits"),
        F.count_distinct("user_id").alias("visitors"),
        F.count_if(is_purchase).alias("purchases"),
        F.count_distinct(F.when(is_purchase, F.col("user_id"))).alias("buyers"),
        or_zero(F.sum(F.when(is_purchase, F.col("purchase_value")))).alias("revenue"),
        (F.array_position(hourly_hits, F.array_max(hourly_hits)) - 1)
        .cast("int")
        .alias("peak_hour"),
    )


def client_daily_report(
    spark: SparkSession, data_dir: str, time_zones: list[str] | None = None
) -> DataFrame:
    """Report each shop's daily traffic, buyers and revenue in the given time zones, accounting for daylight saving."""
    return build_daily_report(read_traffic(spark, data_dir), time_zones or TIME_ZONES)
