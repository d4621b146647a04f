"""Extraction and cleaning of the retail purchases made by a news site's readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqlytics.functions.rules import first_match
from seqlytics.functions.text import substring_count
from seqlytics.plans.audience import log, traffic
from seqlytics.session import run_concurrently
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.tables import read_table
from seqlytics.sources.workspace import materialize, materialize_all

NEWS_SITE_ID = 1604
SITE_FIRST_SHARD = "20200101"
SITE_LAST_SHARD = "20200331"

# Bounds that cover every possible shard.
FIRST_SHARD, LAST_SHARD = "00010101", "99991231"

# Advertisers that sell no goods, and the shop that mislabels foreign-currency amounts as home currency.
NON_RETAIL_SHOPS = (
    100,
    155,
    292,
    387,
    708,
    787,
    824,
    1201,
    1202,
    1204,
    1213,
    1305,
    1497,
    1538,
    1555,
)
FOREIGN_CURRENCY_SHOP_ID = 1590

# URL substrings that identify a checkout page. Markers match exactly; keywords may also be capitalised.
CHECKOUT_MARKERS = ("oid=", "sucess")
CHECKOUT_KEYWORDS = (
    "complete",
    "finish",
    "order",
    "payment",
    "thank",
    "success",
    "trans",
    "result",
    "purchase",
    "deal",
)

# Shops with a mean unit price below this threshold record sign-ups or leads as purchases.
MIN_UNIT_PRICE = 50

EXTRACT_SCHEMA = """
    user_id string, local_time timestamp_ntz, hit_type string, shop_id bigint, industry_id int, page_url string,
    page_key string, purchase_value double, num_items double, content_ids string, currency string"""
CLEANED_SCHEMA = """
    user_id string, local_time timestamp_ntz, shop_id bigint, industry_id int, purchase_value double,
    num_items double, value_source string"""


def extract_purchases(
    hits: DataFrame,
    site_hits: DataFrame,
    purchases: DataFrame,
    industries: DataFrame,
    site: int,
) -> DataFrame:
    """Return the deduplicated retail checkouts in ``hits`` made by the site's reliable visitors in ``site_hits``."""
    visitors = traffic.get_reliable_site_visitors(site_hits, site)
    tags = traffic.extract_page_tags(hits).filter(
        ~F.col("shop_id").isin(site, *NON_RETAIL_SHOPS)
    )
    checkout_cols = ["purchase_value", "num_items", "content_ids", "currency"]
    checkouts = (
        log.checkouts(purchases)
        .select(
            "session_id", F.col("purchase_time").alias("start_time"), *checkout_cols
        )
        .distinct()
    )
    visitors, checkouts = materialize_all(visitors, checkouts)
    visitor_checkouts = tags.join(checkouts, ["session_id", "start_time"]).join(
        visitors, "user_id"
    )
    return (
        traffic.with_industry(visitor_checkouts, industries)
        .select(
            "user_id",
            log.local_time().alias("local_time"),
            "hit_type",
            "shop_id",
            "industry_id",
            "page_url",
            "page_key",
            *checkout_cols,
        )
        .distinct()
    )


def read_extract(
    spark: SparkSession,
    data_dir: str,
    first_shard: str | None = None,
    last_shard: str | None = None,
    site: int = NEWS_SITE_ID,
    site_first_shard: str = SITE_FIRST_SHARD,
    site_last_shard: str = SITE_LAST_SHARD,
) -> DataFrame:
    """Read the purchases in a shard range for users who visited the site within the separate site shard range."""
    return extract_purchases(
        log.read_shards(spark, data_dir, "ad_log", first_shard, last_shard),
        log.read_shards(spark, data_dir, "ad_log", site_first_shard, site_last_shard),
        log.read_shards(spark, data_dir, "ad_purchases", first_shard, last_shard),
        read_table(spark, data_dir, "shop_industries"),
        site,
    )


def _is_purchase() -> Column:
    """Return whether a hit is a transaction, or a checkout page that the shop logged as a plain page view."""
    url_patterns = [
        *CHECKOUT_MARKERS,
        *CHECKOUT_KEYWORDS,
        *map(str.capitalize, CHECKOUT_KEYWORDS),
    ]
    return (
        (F.col("hit_type") == "transaction")
        | F.col("page_key").contains("trans")
        | F.col("page_url").rlike("|".join(url_patterns))
    )


def _repair_item_counts(raw_purchases: DataFrame) -> DataFrame:
    """Recount items from ``content_ids`` where the unit price is below 1, then floor the unit price at 1."""
    is_underpriced = F.col("purchase_value") < F.col("num_items")
    content_id_count = substring_count("content_ids", F.lit(",")) + 1
    recounted = raw_purchases.withColumn(
        "num_items",
        F.when(is_underpriced, content_id_count).otherwise(F.col("num_items")),
    )
    return recounted.withColumn(
        "purchase_value",
        F.when(is_underpriced, F.col("num_items")).otherwise(F.col("purchase_value")),
    )


def _compute_retail_unit_prices(purchases: DataFrame) -> DataFrame:
    """Compute shop and industry mean unit prices for each retail shop, from rows with a non-null purchase value."""
    shop_totals = purchases.groupBy("shop_id", "industry_id").agg(
        F.sum("purchase_value").alias("value"),
        F.sum(F.when(F.col("purchase_value").isNotNull(), F.col("num_items"))).alias(
            "items"
        ),
        (F.count("*") / F.sum("num_items")).alias("constant_price"),
    )
    industry_window = Window.partitionBy("industry_id")
    prices = shop_totals.withColumns(
        {
            "shop_price": F.col("value") / F.col("items"),
            "industry_price": F.sum("value").over(industry_window)
            / F.sum("items").over(industry_window),
        }
    )
    # After imputation, a shop's mean unit price equals the price used to impute, so no second pass is needed.
    unit_price = F.coalesce("shop_price", "industry_price", "constant_price")
    return prices.filter(unit_price >= MIN_UNIT_PRICE).select(
        "shop_id", "shop_price", "industry_price"
    )


def clean_purchases(raw_purchases: DataFrame) -> DataFrame:
    """Keep valid home-currency retail purchases, imputing missing values and recording each ``value_source``."""
    is_home_currency = F.col("currency").isin(*log.HOME_CURRENCIES) & (
        F.col("shop_id") != FOREIGN_CURRENCY_SHOP_ID
    )
    repaired = _repair_item_counts(
        raw_purchases.filter(is_home_currency & _is_purchase())
    )
    purchases = materialize(
        repaired.select(
            "user_id",
            "local_time",
            "shop_id",
            "industry_id",
            "purchase_value",
            "num_items",
        )
    )
    value_sources = {
        "given": F.col("purchase_value"),
        "shop": F.col("num_items") * F.col("shop_price"),
        "industry": F.col("num_items") * F.col("industry_price"),
    }
    imputed_cols = {
        "purchase_value": F.coalesce(*value_sources.values(), F.lit(1.0)),
        "value_source": first_match(
            ((value.isNotNull(), name) for name, value in value_sources.items()),
            "constant",
        ),
    }
    # The price lookup has one row per shop, so SHOP_ID_LIMIT bounds the broadcast size.
    return (
        purchases.join(F.broadcast(_compute_retail_unit_prices(purchases)), "shop_id")
        .withColumns(imputed_cols)
        .select(*purchases.columns, "value_source")
    )


def format_extract_name(first_shard: str | None, last_shard: str | None) -> str:
    return f"purchases_{first_shard or 'start'}_{last_shard or 'end'}"


def purchase_power_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_shard: str | None = None,
    last_shard: str | None = None,
    site: int = NEWS_SITE_ID,
    site_first_shard: str = SITE_FIRST_SHARD,
    site_last_shard: str = SITE_LAST_SHARD,
) -> DataFrame:
    """Overwrite the table of readers' purchases and export it as CSV, named after the shard range."""
    store = Outputs(spark, out_dir)
    raw_purchases = read_extract(
        spark,
        data_dir,
        first_shard,
        last_shard,
        site,
        site_first_shard,
        site_last_shard,
    )
    purchases_table = store.table("purchases", raw_purchases, replace=True)
    store.csv(
        format_extract_name(first_shard, last_shard), purchases_table, replace=True
    )
    return purchases_table


def purchase_power_clean(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_shard: str | None = None,
    last_shard: str | None = None,
) -> DataFrame:
    """Clean a shard range's purchase export, creating it if missing, and write the input row and user counts."""
    store = Outputs(spark, out_dir)
    name = format_extract_name(first_shard, last_shard)
    raw_purchases = store.resume_csv(
        name,
        EXTRACT_SCHEMA,
        lambda: read_extract(spark, data_dir, first_shard, last_shard),
    )
    input_counts = raw_purchases.agg(
        F.count("*").alias("rows"), F.count_distinct("user_id").alias("users")
    )
    cleaned, _ = run_concurrently(
        spark,
        lambda: clean_purchases(raw_purchases),
        lambda: store.csv(f"{name}_size", input_counts),
    )
    return cleaned
