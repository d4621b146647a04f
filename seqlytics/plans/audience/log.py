"""Shared definitions, daily shard loading and reach estimates for the ad network's hit log and checkouts.

A hit is attributed to every site in its ``ad_items`` array. Each element of that array is called a tag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.numeric import finite, or_zero
from seqlytics.functions.parsing import once, parse_decimal, parse_digits
from seqlytics.functions.times import compact_date, shift_hours
from seqlytics.sources.files import read_parquet, write_shards
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.tables import SCHEMAS, read_table

UTC_OFFSET_HOURS = 8
PAGE_HIT_TYPES = ("track", "transaction")
HOME_CURRENCIES = ("TWD", "NTD")

# Advertiser IDs at or above this limit are test accounts. It also bounds the size of any table with one row per shop.
SHOP_ID_LIMIT = 5000


def in_shard_range(first_shard: str | None, last_shard: str | None) -> Column:
    """Return whether ``shard_date`` is within an inclusive ``yyyyMMdd`` range. Either bound may be omitted."""
    start_condition = F.col("shard_date") >= first_shard if first_shard else F.lit(True)
    return (
        start_condition & (F.col("shard_date") <= last_shard)
        if last_shard
        else start_condition
    )


def read_shards(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    first_shard: str | None = None,
    last_shard: str | None = None,
) -> DataFrame:
    """Read a range of shards. Partition pruning skips the others if the table is partitioned by ``shard_date``."""
    return read_table(spark, data_dir, table_name).filter(
        in_shard_range(first_shard, last_shard)
    )


def tag_count() -> Column:
    """Return the number of tags in a hit."""
    return or_zero(F.array_size("ad_items"))


def has_advertiser(site: int) -> Column:
    """Return whether a hit has a tag for the site."""
    return F.array_contains("ad_items.advertiser", str(site))


def is_bot() -> Column:
    """Return whether a hit's user agent identifies it as a bot."""
    return F.substring_index("user_agent", ":", 1) == "bot"


def is_safari() -> Column:
    """Return whether a hit comes from Safari, which drops third-party cookies after one visit."""
    return F.col("user_agent").contains("safari")


def local_time() -> Column:
    """Convert a hit's ``start_time`` to local time in the network's home market."""
    return shift_hours("start_time", UTC_OFFSET_HOURS)


def explode_shop_tags(hits: DataFrame) -> DataFrame:
    """Explode hits into one row per tag with ``advertiser`` and ``shop_id``, dropping null users and test accounts."""
    tags = hits.filter(F.col("user_id").isNotNull()).withColumn(
        "advertiser", F.explode("ad_items.advertiser")
    )
    return tags.withColumn("shop_id", once(parse_digits("advertiser"))).filter(
        F.col("shop_id") < SHOP_ID_LIMIT
    )


def checkouts(purchases: DataFrame) -> DataFrame:
    """Parse ``num_items`` as a number and keep purchases with a non-null user and a positive item count."""
    parsed = purchases.withColumn(
        "num_items", once(parse_decimal("num_items"))
    ).withColumn("purchase_value", finite("purchase_value"))
    return parsed.filter(F.col("user_id").isNotNull() & (F.col("num_items") > 0))


def filter_paid_checkouts(purchases: DataFrame) -> DataFrame:
    """Return the checkouts with a positive value in the home currency."""
    return checkouts(purchases).filter(
        F.col("currency").isin(*HOME_CURRENCIES) & (F.col("purchase_value") > 0)
    )


def audit_shards(hits: DataFrame) -> DataFrame:
    """Count hits, tags, late hits (event date differs from shard date) and distinct users per shard."""
    return hits.groupBy("shard_date").agg(
        F.count("*").alias("hits"),
        F.sum(tag_count()).alias("tags"),
        F.count_if(compact_date("start_time") != F.col("shard_date")).alias(
            "late_hits"
        ),
        F.count_distinct("user_id").alias("users"),
    )


def estimate_shop_reach(hits: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Count tags and approximate distinct users per shop, by local month and overall (period 'all')."""
    periods = F.explode(
        F.array(F.date_format(F.to_date(local_time()), "yyyy-MM"), F.lit("all"))
    )
    return (
        explode_shop_tags(hits)
        .withColumn("reach_period", periods)
        .groupBy("shop_id", "reach_period")
        .agg(
            F.count("*").alias("tags"),
            F.approx_count_distinct("user_id", relative_error).alias("users"),
        )
    )


def ad_log_shard_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_shard: str | None = None,
    last_shard: str | None = None,
) -> DataFrame:
    """Load a range of the log into daily shards, overwriting only those partitions, and audit the full output table.

    The latest shard is reloaded at the end because it may have received new rows during the load. ``out_dir``
    can then be used as a data directory whose log supports partition pruning.
    """
    table_path = Outputs(spark, out_dir).path("ad_log.parquet")
    hits = read_shards(spark, data_dir, "ad_log", first_shard, last_shard)
    write_shards(hits, table_path, "shard_date")
    latest_shard = hits.agg(F.max("shard_date")).first()[0]
    if latest_shard is not None:
        write_shards(
            read_table(spark, data_dir, "ad_log").filter(
                F.col("shard_date") == latest_shard
            ),
            table_path,
            "shard_date",
        )
    return audit_shards(read_parquet(spark, table_path, SCHEMAS["ad_log"]))


def shop_reach_approx(
    spark: SparkSession, data_dir: str, relative_error: float = 0.02
) -> DataFrame:
    """Estimate each shop's distinct visitors in one pass, shuffling HyperLogLog sketches instead of user IDs."""
    return estimate_shop_reach(read_table(spark, data_dir, "ad_log"), relative_error)
