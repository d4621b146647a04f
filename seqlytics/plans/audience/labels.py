"""Segment each shop's users into core, potential, hesitant and passing groups, and flag top spenders as VIPs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.numeric import or_zero
from seqlytics.functions.rules import first_match
from seqlytics.operators.distributions import (
    cumulative_counts,
    top_rank_threshold,
    top_share_threshold,
)
from seqlytics.plans.audience import log
from seqlytics.plans.audience.traffic import (
    TRAFFIC_SCHEMA,
    read_traffic,
    format_run_name,
)
from seqlytics.session import run_concurrently
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.tables import read_table
from seqlytics.sources.workspace import materialize

USER_GROUPS = CORE, POTENTIAL, HESITANT, PASSING = range(4)
FREQUENT_PERCENT = 50
VIP_PERCENT = 20


def _total_spend() -> Column:
    return F.round(or_zero(F.sum("purchase_value")), 2).alias("spend")


def _user_group() -> Column:
    is_frequent_visitor = F.col("visits") > F.col("visit_cut")
    is_frequent_buyer = F.col("purchases") > F.col("purchase_cut")
    rules = [
        (is_frequent_visitor & is_frequent_buyer, CORE),
        (is_frequent_buyer, POTENTIAL),
        (is_frequent_visitor, HESITANT),
    ]
    return first_match(rules, PASSING).alias("user_group")


def compute_user_totals(traffic: DataFrame) -> DataFrame:
    """Aggregate visits, purchases and spend per shop and user."""
    purchase_count = F.count_if(F.col("hit_type") == "transaction")
    return traffic.groupBy("shop_id", "user_id").agg(
        F.count("*").alias("visits"), purchase_count.alias("purchases"), _total_spend()
    )


def compute_shop_thresholds(user_totals: DataFrame) -> DataFrame:
    """Compute per-shop thresholds: top 50% of users by visits and by purchases, top 20% of paying users by spend."""
    metrics = user_totals.select(
        "shop_id",
        F.col("visits").cast("double").alias("visit_cut"),
        F.col("purchases").cast("double").alias("purchase_cut"),
        F.when(F.col("spend") > 0, F.col("spend")).alias("spend_cut"),
    )
    counts = cumulative_counts(
        metrics.unpivot("shop_id", None, "measure", "value"),
        ["shop_id", "measure"],
        "value",
    )
    top_percents = {
        "visit_cut": FREQUENT_PERCENT,
        "purchase_cut": FREQUENT_PERCENT,
        "spend_cut": VIP_PERCENT,
    }
    return counts.groupBy("shop_id").agg(
        *(
            top_share_threshold(F.when(F.col("measure") == name, percent)).alias(name)
            for name, percent in top_percents.items()
        )
    )


def build_frequency_table(traffic: DataFrame) -> DataFrame:
    """Count users per shop, hit type and hit count, with the percentage of users at or above that count."""
    hit_counts = [
        F.count_if(F.col("hit_type") == hit_type).alias(hit_type)
        for hit_type in log.PAGE_HIT_TYPES
    ]
    user_hits = traffic.groupBy("shop_id", "user_id").agg(
        *hit_counts, F.count("*").alias("all")
    )
    counts = cumulative_counts(
        user_hits.unpivot("shop_id", [*log.PAGE_HIT_TYPES, "all"], "hit_type", "hits"),
        ["shop_id", "hit_type"],
        "hits",
    )
    at_least_pct = (
        100
        * (F.col("group_rows") - F.col("rows_up_to") + F.col("rows"))
        / F.col("group_rows")
    )
    return counts.select(
        "shop_id",
        "hit_type",
        F.col("value").alias("hits"),
        F.col("rows").alias("users"),
        at_least_pct.alias("at_least_pct"),
    )


def label_audience(traffic: DataFrame) -> DataFrame:
    """Return one row per shop and user with their totals, the shop's thresholds, ``user_group`` and ``vip`` flag."""
    user_totals = materialize(compute_user_totals(traffic))
    is_vip = F.coalesce(F.col("spend") > F.col("spend_cut"), F.lit(False))
    return user_totals.join(
        materialize(compute_shop_thresholds(user_totals)), "shop_id"
    ).select("*", _user_group(), is_vip.alias("vip"))


def label_audience_from_raw_logs(hits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Label users directly from the raw logs, without deduplicating hits and with approximate medians as thresholds."""
    user_agent = F.col("user_agent")
    tags = log.explode_shop_tags(
        hits.filter(
            F.col("hit_type").isin(*log.PAGE_HIT_TYPES)
            & ~log.is_safari()
            & ~user_agent.contains("bot")
        )
    )
    paid_checkouts = (
        log.filter_paid_checkouts(purchases)
        .select(
            "user_id",
            "session_id",
            "purchase_time",
            "ec_id",
            "purchase_value",
            "num_items",
        )
        .distinct()
    )
    checkouts_per_hit = (
        paid_checkouts.withColumnsRenamed(
            {"purchase_time": "start_time", "ec_id": "advertiser"}
        )
        .groupBy("session_id", "start_time", "advertiser")
        .agg(
            F.count("*").alias("checkouts"),
            F.sum("purchase_value").alias("purchase_value"),
        )
    )
    row_weight = F.coalesce("checkouts", F.lit(1))
    user_totals = materialize(
        tags.join(
            materialize(checkouts_per_hit),
            ["session_id", "start_time", "advertiser"],
            "left",
        )
        .groupBy("shop_id", "user_id")
        .agg(
            F.sum(row_weight).alias("visits"),
            F.sum(
                F.when(F.col("hit_type") == "transaction", row_weight).otherwise(0)
            ).alias("purchases"),
            _total_spend(),
        )
    )
    medians = user_totals.groupBy("shop_id").agg(
        F.percentile_approx("visits", 0.5, 1000).alias("visit_cut"),
        F.percentile_approx("purchases", 0.5, 1000).alias("purchase_cut"),
    )
    spend_counts = cumulative_counts(
        user_totals.filter(F.col("spend") > 0), ["shop_id"], "spend"
    )
    thresholds = medians.join(
        spend_counts.groupBy("shop_id").agg(
            top_rank_threshold(VIP_PERCENT).alias("vip_spend")
        ),
        "shop_id",
        "left",
    )
    is_vip = F.coalesce(F.col("spend") >= F.col("vip_spend"), F.lit(False))
    # Safe to broadcast: one row per shop, bounded by SHOP_ID_LIMIT.
    return user_totals.join(F.broadcast(thresholds), "shop_id").select(
        *user_totals.columns,
        "visit_cut",
        "purchase_cut",
        _user_group(),
        is_vip.alias("vip"),
    )


def audience_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shop: int | None = None,
    first_shard: str | None = None,
    last_shard: str | None = None,
) -> DataFrame:
    """Label the users in a shard range's traffic export, and write each shop's thresholds and group sizes.

    Reuses the export in ``out_dir`` from ``ad_traffic_extract`` or an earlier run, and writes it first if it is missing.
    """
    store = Outputs(spark, out_dir)
    filter_args = (first_shard, last_shard, None if shop is None else [shop])
    run_name = format_run_name(*filter_args)
    traffic = store.resume_csv(
        f"traffic_{run_name}",
        TRAFFIC_SCHEMA,
        lambda: read_traffic(spark, data_dir, *filter_args),
    )
    labels = label_audience(traffic)

    threshold_cols = ["visit_cut", "purchase_cut", "spend_cut"]
    group_sizes = [
        F.count_if(F.col("user_group") == group).alias(f"group_{group}")
        for group in USER_GROUPS
    ]
    run_concurrently(
        spark,
        lambda: store.csv(f"labels_{run_name}", labels.drop(*threshold_cols)),
        lambda: store.csv(
            f"cuts_{run_name}",
            labels.groupBy("shop_id", *threshold_cols).agg(
                *group_sizes, F.count_if("vip").alias("vips")
            ),
        ),
    )
    return labels.drop(*threshold_cols)


def audience_labels_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every shop's audience without building the traffic extract first."""
    return label_audience_from_raw_logs(
        read_table(spark, data_dir, "ad_log"),
        read_table(spark, data_dir, "ad_purchases"),
    )


def audience_frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shop's visit and purchase frequency distribution, to sanity-check the group thresholds."""
    return build_frequency_table(read_traffic(spark, data_dir))
