"""Reports that benchmark a client against its industry and compare its audience segments.

Window functions here run on shop- or industry-level aggregates, so ``SHOP_ID_LIMIT`` bounds their input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqlytics.functions.arrays import collect_map, densify
from seqlytics.functions.numeric import or_zero, ratio_or_zero
from seqlytics.operators.distributions import share_of_group
from seqlytics.plans.audience.labels import USER_GROUPS, label_audience
from seqlytics.plans.audience.traffic import DEFAULT_CLIENT_ID, read_traffic
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.tables import read_table
from seqlytics.sources.workspace import materialize


def compare_with_industry(traffic: DataFrame) -> DataFrame:
    """Compute visits, orders, revenue and derived ratios per shop, alongside the same metrics for its industry."""
    order_value = F.when(F.col("hit_type") == "transaction", F.col("purchase_value"))
    # Group visits without an order under a null buyer key, so that only buyers' IDs are shuffled.
    buyer_id = F.when(order_value.isNotNull(), F.col("user_id"))
    buyer_totals = traffic.groupBy(
        "industry_id", "shop_id", buyer_id.alias("buyer")
    ).agg(
        F.count("*").alias("visits"),
        F.count(order_value).alias("orders"),
        or_zero(F.sum(order_value)).alias("revenue"),
    )
    visits = F.sum("visits")
    orders = F.sum("orders")
    revenue = F.sum("revenue")
    metrics = {
        "visits": visits,
        "order_count": orders,
        "revenue": revenue,
        "order_value": F.try_divide(revenue, orders),
        "orders_per_buyer": F.try_divide(orders, F.count_distinct("buyer")),
        "conversion_pct": F.try_divide(100 * orders, visits),
    }
    grouped = buyer_totals.groupingSets(
        [["industry_id", "shop_id"], ["industry_id"]], "industry_id", "shop_id"
    )
    totals = grouped.agg(*(expr.alias(name) for name, expr in metrics.items()))
    industry_metrics = [
        F.max(F.when(F.isnull("shop_id"), F.col(name)))
        .over(Window.partitionBy("industry_id"))
        .alias(f"industry_{name}")
        for name in metrics
    ]
    return totals.select("shop_id", "industry_id", *metrics, *industry_metrics).filter(
        F.col("shop_id").isNotNull()
    )


def compute_hourly_shares(
    traffic: DataFrame, weight_col: str | None = None
) -> DataFrame:
    """Compute each hour of the day's share of shop and industry traffic, optionally weighted by ``weight_col``."""
    amount = F.sum(weight_col) if weight_col else F.count("*")
    hourly_totals = traffic.groupBy(
        "industry_id", "shop_id", F.hour("local_time").alias("hour")
    ).agg(amount.alias("amount"))
    hourly_maps = hourly_totals.groupBy("industry_id", "shop_id").agg(
        collect_map("hour", "amount").alias("hours")
    )
    dense_hours = hourly_maps.select(
        "industry_id",
        "shop_id",
        F.posexplode(densify("hours", 24, F.lit(0))).alias("view_hour", "amount"),
    )
    industry_hour_total, industry_total = (
        F.sum("amount").over(Window.partitionBy("industry_id", *extra_keys))
        for extra_keys in (["view_hour"], [])
    )
    shares = dense_hours.select(
        "shop_id",
        "view_hour",
        share_of_group("amount", "shop_id").alias("shop_share"),
        (industry_hour_total / industry_total).alias("industry_share"),
    )
    return shares.withColumn(
        "difference", F.col("shop_share") - F.col("industry_share")
    )


def compute_group_order_values(
    labelled_traffic: DataFrame, min_price: float, max_price: float
) -> DataFrame:
    """Compute user count, order count and average order value per shop and user group.

    Orders only count if their average item price is strictly between ``min_price`` and ``max_price``.
    """
    item_price = F.try_divide("purchase_value", "num_items")
    order_value = F.when(
        (F.col("hit_type") == "transaction")
        & (item_price > min_price)
        & (item_price < max_price),
        F.col("purchase_value"),
    )
    return labelled_traffic.groupBy("shop_id", "user_group").agg(
        F.count_distinct("user_id").alias("users"),
        F.count(order_value).alias("order_count"),
        F.avg(order_value).alias("order_value"),
    )


def _join_labels_to_other_shop_traffic(
    traffic: DataFrame, client: int, join_type: str
) -> DataFrame:
    """Join the client's audience labels to the traffic of all other shops on ``user_id``."""
    materialized_traffic = materialize(
        traffic.select(
            "shop_id", "industry_id", "user_id", "hit_type", "purchase_value"
        )
    )
    labels = materialize(
        label_audience(materialized_traffic.filter(F.col("shop_id") == client)).select(
            "user_id", "user_group", "vip"
        )
    )
    return materialized_traffic.filter(F.col("shop_id") != client).join(
        labels, "user_id", join_type
    )


def compute_industry_reach(
    traffic: DataFrame, industries: DataFrame, client: int
) -> DataFrame:
    """Count the client's users seen at other shops per group and industry, with raw and market-weighted shares."""
    reach = (
        _join_labels_to_other_shop_traffic(traffic, client, "inner")
        .groupBy("user_group", "industry_id")
        .agg(F.count_distinct("user_id").alias("users"))
    )
    weights = industries.groupBy("industry_id").agg(
        F.max("industry_weight").alias("weight")
    )
    return reach.join(weights, "industry_id", "left").select(
        *reach.columns,
        (100 * share_of_group("users", "user_group")).alias("share_pct"),
        (100 * share_of_group(F.col("users") * F.col("weight"), "user_group")).alias(
            "weighted_pct"
        ),
    )


def rank_baseline_differences(
    traffic: DataFrame, client: int, group_col: str, top: int, min_percent: float = 1.0
) -> DataFrame:
    """Return the shops or industries whose traffic share differs most between the client's audience and all users."""
    segment_filters = {
        "all": F.col("user_group").isNotNull(),
        **{f"group_{group}": F.col("user_group") == group for group in USER_GROUPS},
        "vip": F.col("vip"),
        "non_vip": ~F.col("vip"),
    }
    population_filters = {"baseline": F.lit(True), **segment_filters}
    grouped = _join_labels_to_other_shop_traffic(traffic, client, "left").groupBy(
        group_col
    )
    visit_counts = materialize(
        grouped.agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in population_filters.items()
            )
        )
    )
    totals = {
        name: total or 1
        for name, total in zip(
            population_filters,
            visit_counts.agg(*map(F.sum, population_filters)).first(),
        )
    }

    def share_pct(name: str) -> Column:
        return ratio_or_zero(100 * F.col(name), F.lit(totals[name]))

    # Rank with exact integer arithmetic so that floating-point rounding cannot break ties.
    exact_difference = (
        F.col("all").cast("decimal(19)") * totals["baseline"]
        - F.col("baseline").cast("decimal(19)") * totals["all"]
    )
    return (
        visit_counts.filter(
            F.greatest(*map(share_pct, population_filters)) >= min_percent
        )
        .orderBy(F.abs(exact_difference).desc(), group_col)
        .limit(top)
        .select(
            group_col,
            share_pct("baseline").alias("baseline_pct"),
            *(
                (share_pct(name) - share_pct("baseline")).alias(f"diff_{name}")
                for name in segment_filters
            ),
        )
    )


def client_industry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shop's revenue, order value, repeat rate and conversion with its industry's."""
    return compare_with_industry(read_traffic(spark, data_dir))


def client_hourly_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shop's hourly traffic distribution with its industry's."""
    return compute_hourly_shares(read_traffic(spark, data_dir))


def client_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shop's hourly revenue distribution with its industry's, omitting shops without orders."""
    orders = read_traffic(spark, data_dir).filter(
        (F.col("hit_type") == "transaction") & F.isnotnull("purchase_value")
    )
    return compute_hourly_shares(orders, "purchase_value")


def segment_order_values(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_price: float = 50,
    max_price: float = 10_000,
) -> DataFrame:
    """Write the traffic partitioned by user group and report each group's average order value."""
    traffic = materialize(read_traffic(spark, data_dir))
    user_groups = materialize(
        label_audience(traffic).select("shop_id", "user_id", "user_group")
    )
    labelled_traffic = Outputs(spark, out_dir).table(
        "traffic_by_group",
        traffic.join(user_groups, ["shop_id", "user_id"]),
        partition_by=["user_group"],
    )
    return compute_group_order_values(labelled_traffic, min_price, max_price)


def segment_industry_reach(
    spark: SparkSession, data_dir: str, client: int = DEFAULT_CLIENT_ID
) -> DataFrame:
    """Report the industries of the other shops that each of a client's user groups visits."""
    return compute_industry_reach(
        read_traffic(spark, data_dir),
        read_table(spark, data_dir, "shop_industries"),
        client,
    )


def segment_baseline_report(
    spark: SparkSession, data_dir: str, client: int = DEFAULT_CLIENT_ID, top: int = 20
) -> DataFrame:
    """Find the shops where a client's audience deviates most from the network baseline."""
    return rank_baseline_differences(
        read_traffic(spark, data_dir), client, "shop_id", top
    )


def segment_industry_baseline(
    spark: SparkSession, data_dir: str, client: int = DEFAULT_CLIENT_ID, top: int = 20
) -> DataFrame:
    """Find the industries where a client's audience deviates most from the network baseline."""
    return rank_baseline_differences(
        read_traffic(spark, data_dir), client, "industry_id", top
    )
