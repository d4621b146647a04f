"""Order brushing detection: buyers who place bursts of orders to inflate a merchant's sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.parsing import parse_time
from seqlytics.functions.times import hour_start
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.tables import SCHEMAS

MIN_ORDERS = 3
NO_SUSPECT = "0"
PAYMENT_COLUMNS = ("order_id", "merchant_id", "buyer_id", "pay_timestamp")


def extract_payments(orders: DataFrame) -> DataFrame:
    """Return each order's merchant, buyer, payment time and clock hour. Unparseable timestamps become null."""
    payments = orders.select(
        "order_id",
        "merchant_id",
        "buyer_id",
        parse_time("pay_timestamp").alias("paid_at"),
    )
    return payments.withColumn("hour_start", hour_start("paid_at"))


def count_hourly_orders(payments: DataFrame) -> DataFrame:
    """Count distinct payments per merchant, buyer and hour."""
    return (
        payments.distinct()
        .groupBy("merchant_id", "buyer_id", "hour_start")
        .agg(
            F.count("paid_at").alias("order_count"),
            F.min("paid_at").alias("first_paid"),
            F.max("paid_at").alias("last_paid"),
        )
    )


def find_suspects_by_merchant(
    orders: DataFrame, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """List each merchant's buyers with at least ``min_orders`` orders in one clock hour.

    Buyer IDs are sorted in ascending order and joined with '&'.
    """
    suspect_id = F.when(F.col("order_count") >= min_orders, F.col("buyer_id"))
    suspects = (
        count_hourly_orders(extract_payments(orders))
        .select("merchant_id", suspect_id.alias("suspect"))
        .distinct()
    )
    joined_ids = F.array_join(
        F.sort_array(F.collect_list("suspect")).cast("array<string>"), "&"
    )
    return suspects.groupBy("merchant_id").agg(
        F.when(F.count("suspect") > 0, joined_ids)
        .otherwise(NO_SUSPECT)
        .alias("suspects")
    )


def order_brushing_suspects(
    spark: SparkSession,
    orders_csv: str,
    out_dir: str | None = None,
    min_orders: int = MIN_ORDERS,
    multiline: bool = False,
) -> DataFrame:
    """Read orders from a CSV export and write the suspected buyers for each merchant."""
    store = Outputs(spark, out_dir)
    orders = store.load_csv(
        "orders",
        orders_csv,
        SCHEMAS["parcel_orders"],
        PAYMENT_COLUMNS,
        multiline=multiline,
    )
    return store.export("suspects", find_suspects_by_merchant(orders, min_orders))
