"""Extract bot-filtered page views and purchases, the base dataset for all audience reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.numeric import or_zero
from seqlytics.functions.rules import first_match
from seqlytics.functions.times import compact_date
from seqlytics.plans.audience import log
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.tables import read_table
from seqlytics.sources.workspace import materialize, materialize_all

DEFAULT_CLIENT_ID = 1253
DEVICE_CLASSES = ("pc", "tablet", "mobile")
OWN_ADS_SOURCE = "ownads"

TRAFFIC_SCHEMA = """
    user_id string, session_id string, local_time timestamp_ntz, hit_type string, shop_id bigint, industry_id int,
    page_url string, device_class string, purchase_value double, num_items double"""


def _is_suspicious() -> Column:
    return (log.tag_count() > 0) & (log.is_safari() | log.is_bot())


def _is_unreliable() -> Column:
    """Return an aggregate that flags unreliable users. Its input must include all of a user's suspicious hits."""
    safari_tag_count = F.sum(F.when(log.is_safari(), log.tag_count()).otherwise(0))
    return (
        (safari_tag_count == 1) | (F.count_if(_is_suspicious() & log.is_bot()) > 0)
    ).alias("unreliable")


def find_unreliable_users(hits: DataFrame) -> DataFrame:
    """Return the user IDs that do not identify a returning visitor: bots and Safari cookies with only one tag."""
    suspicious_hits = hits.filter(F.col("user_id").isNotNull() & _is_suspicious())
    return (
        suspicious_hits.groupBy("user_id")
        .agg(_is_unreliable())
        .filter("unreliable")
        .select("user_id")
    )


def get_reliable_site_visitors(hits: DataFrame, site: int) -> DataFrame:
    """Return a site's visitors, excluding unreliable users, in a single pass over the hits."""
    is_site_hit = log.has_advertiser(site)
    hits_by_user = hits.filter(is_site_hit | _is_suspicious()).groupBy("user_id")
    user_flags = hits_by_user.agg(
        F.bool_or(is_site_hit).alias("visited"), _is_unreliable()
    )
    return user_flags.filter("visited AND NOT unreliable").select("user_id")


def get_site_visitors(hits: DataFrame, site: int) -> DataFrame:
    """Return the distinct users with at least one hit for a site."""
    return hits.filter(log.has_advertiser(site)).select("user_id").distinct()


def extract_page_tags(hits: DataFrame) -> DataFrame:
    """Return the shop tags of non-bot page views and transactions whose event date matches their shard date."""
    is_on_time = F.col("shard_date") == compact_date("start_time")
    page_hits = hits.filter(
        F.col("hit_type").isin(*log.PAGE_HIT_TYPES)
        & ~F.col("user_agent").contains("bot")
        & is_on_time
    )
    return log.explode_shop_tags(page_hits)


def with_industry(df: DataFrame, industries: DataFrame) -> DataFrame:
    """Add ``industry_id`` by joining on ``shop_id``, defaulting to 0 if the industry is unknown."""
    industry_lookup = industries.select(F.col("ec_id").alias("shop_id"), "industry_id")
    return df.join(industry_lookup, "shop_id", "left").withColumn(
        "industry_id", or_zero("industry_id")
    )


def extract_traffic(
    hits: DataFrame,
    purchases: DataFrame,
    industries: DataFrame,
    shops: Sequence[int] | None = None,
) -> DataFrame:
    """Return the deduplicated page tags of reliable users, left-joined to paid checkouts on session and timestamp.

    Checkouts are deduplicated before the join to avoid fan-out. Hits are deduplicated after it,
    when they are already partitioned by the join keys.
    """
    device_class = first_match(
        ((F.col("user_agent").startswith(f"{name}:"), name) for name in DEVICE_CLASSES),
        "unknown",
    )
    tags = extract_page_tags(hits).filter(
        F.col("shop_id").isin(*shops) if shops else F.lit(True)
    )
    visits = tags.select(
        "user_id",
        "session_id",
        "start_time",
        "hit_type",
        "shop_id",
        "page_url",
        device_class.alias("device_class"),
    )
    paid_checkouts = log.filter_paid_checkouts(purchases).select(
        "session_id",
        F.col("purchase_time").alias("start_time"),
        "purchase_value",
        "num_items",
    )
    unreliable_users, paid_checkouts = materialize_all(
        find_unreliable_users(hits), paid_checkouts.distinct()
    )
    enriched_visits = (
        visits.join(unreliable_users, "user_id", "left_anti")
        .join(paid_checkouts, ["session_id", "start_time"], "left")
        .distinct()
    )
    return with_industry(enriched_visits, industries).select(
        "user_id",
        "session_id",
        log.local_time().alias("local_time"),
        "hit_type",
        "shop_id",
        "industry_id",
        "page_url",
        "device_class",
        "purchase_value",
        "num_items",
    )


def read_traffic(
    spark: SparkSession,
    data_dir: str,
    first_shard: str | None = None,
    last_shard: str | None = None,
    shops: Sequence[int] | None = None,
) -> DataFrame:
    """Read the source tables in ``data_dir`` and extract the traffic for a shard range."""
    hits, purchases = (
        log.read_shards(spark, data_dir, table_name, first_shard, last_shard)
        for table_name in ("ad_log", "ad_purchases")
    )
    return extract_traffic(
        hits, purchases, read_table(spark, data_dir, "shop_industries"), shops
    )


def get_cross_shop_traffic(
    traffic: DataFrame, visitors: DataFrame, industries: DataFrame
) -> DataFrame:
    """Return the visitors' deduplicated traffic at all shops in ``industries``, with referrer and local date parts."""
    url = F.col("page_url")
    referrer = first_match(
        [
            (url.contains(f"utm_source={OWN_ADS_SOURCE}"), OWN_ADS_SOURCE),
            (url.contains("utm_source=") & ~url.contains(OWN_ADS_SOURCE), "other_ad"),
        ],
        "organic",
    )
    visitor_traffic = traffic.join(materialize(visitors), "user_id", "left_semi").join(
        industries.select(F.col("ec_id").alias("shop_id")), "shop_id", "left_semi"
    )
    return visitor_traffic.select(
        "user_id",
        "local_time",
        F.to_date("local_time").alias("view_date"),
        F.month("local_time").alias("view_month"),
        F.dayofmonth("local_time").alias("view_day"),
        F.dayofweek("local_time").alias("view_weekday"),
        F.hour("local_time").alias("view_hour"),
        "hit_type",
        "shop_id",
        "industry_id",
        "page_url",
        referrer.alias("referrer"),
        "device_class",
        "purchase_value",
        "num_items",
    ).distinct()


def format_run_name(
    first_shard: str | None, last_shard: str | None, shops: Sequence[int] | None
) -> str:
    """Build the output name suffix that identifies a run's shops and shard range."""
    return f"{'-'.join(map(str, sorted(shops or ()))) or 'all'}_{first_shard or 'start'}_{last_shard or 'end'}"


def ad_traffic_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_shard: str | None = None,
    last_shard: str | None = None,
    shops: list[int] | None = None,
) -> DataFrame:
    """Overwrite the traffic table with a shard range's traffic, and export it as CSV named by shops and range."""
    store = Outputs(spark, out_dir)
    traffic = store.table(
        "traffic",
        read_traffic(spark, data_dir, first_shard, last_shard, shops),
        replace=True,
    )
    store.csv(
        f"traffic_{format_run_name(first_shard, last_shard, shops)}",
        traffic,
        replace=True,
    )
    return traffic


def ad_cross_shop_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    client: int = DEFAULT_CLIENT_ID,
    first_shard: str | None = None,
    last_shard: str | None = None,
) -> DataFrame:
    """Export the traffic of a client's visitors across all shops, for audience overlap analysis."""
    visitors = get_site_visitors(
        log.read_shards(spark, data_dir, "ad_log", first_shard, last_shard), client
    )
    traffic = read_traffic(spark, data_dir, first_shard, last_shard)
    cross_shop_traffic = get_cross_shop_traffic(
        traffic, visitors, read_table(spark, data_dir, "shop_industries")
    )
    return Outputs(spark, out_dir).export(f"visitors_of_{client}", cross_shop_traffic)
