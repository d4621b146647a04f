"""Order summaries with lead times and item totals, and rating breakdowns derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.arrays import array_sum
from seqlytics.functions.numeric import ColumnLike, as_column, to_money
from seqlytics.functions.parsing import matches, parse_time
from seqlytics.functions.rules import range_label
from seqlytics.functions.text import null_to_empty
from seqlytics.functions.times import days_between, iso_weekday
from seqlytics.operators import ordered
from seqlytics.operators.distributions import share_of_group
from seqlytics.operators.sampling import balanced_sample
from seqlytics.session import run_concurrently
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.tables import SCHEMAS, read_table

LONG_LEAD_DAYS = 10

# Columns that the order summary reads from each input.
ORDER_COLUMNS = ("order_id", "review_score", "pay_timestamp", "item_det_info")
SCAN_COLUMNS = ("order_id", "step_action", "step_time")

# Bucket labels keyed by inclusive upper bound.
QUANTITY_RANGES = {
    20: "16-20",
    50: "21-50",
    100: "51-100",
    200: "101-200",
    500: "201-500",
    1000: "501-1000",
    2000: "1001-2000",
}
MONTH_THIRDS = {10: "begin", 20: "mid"}
DAY_PARTS = {5: "midnight", 11: "morning", 17: "afternoon"}


def read_parcels(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the order and carrier scan tables from ``data_dir``."""
    return read_table(spark, data_dir, "parcel_orders"), read_table(
        spark, data_dir, "parcel_steps"
    )


def parse_item_entries(item_list: ColumnLike) -> Column:
    """Parse semicolon-delimited ``item:quantity:amount`` entries into an array of structs, dropping malformed ones."""

    def parse_entry(entry: Column) -> Column:
        field_types = {"item_id": "bigint", "quantity": "bigint", "amount": "double"}
        return F.struct(
            *(
                F.split_part(entry, F.lit(":"), F.lit(position))
                .cast(field_types[name])
                .alias(name)
                for position, name in enumerate(field_types, 1)
            )
        )

    entries = F.filter(
        F.split(null_to_empty(item_list), ";"),
        lambda entry: matches(entry, r"\d{1,18}:\d{1,9}:\d+(\.\d+)?"),
    )
    return F.transform(entries, parse_entry)


def lead_bucket(lead_days: ColumnLike) -> Column:
    """Format lead days as a string, grouping values of ``LONG_LEAD_DAYS`` or more into one bucket."""
    return F.when(
        as_column(lead_days) >= LONG_LEAD_DAYS, f"{LONG_LEAD_DAYS}+"
    ).otherwise(as_column(lead_days).cast("string"))


def order_summary(orders: DataFrame, steps: DataFrame) -> DataFrame:
    """Return one row per reviewed order signed for at or after payment, with its lead time and item totals."""
    signed_times = (
        steps.filter(F.col("step_action") == "SIGNED")
        .groupBy("order_id")
        .agg(F.max(parse_time("step_time")).alias("signed_at"))
    )
    reviewed = orders.filter(F.isnotnull("review_score")).withColumn(
        "entries", parse_item_entries("item_det_info")
    )
    summary_columns = {
        "review_score": F.col("review_score"),
        "paid_at": parse_time("pay_timestamp"),
        "item_lines": F.size("entries").cast("bigint"),
        "quantity": array_sum("entries.quantity", "bigint"),
        "amount": array_sum("entries.amount"),
    }
    # Rows with the same order_id are duplicates. Unlike distinct(), any_value lets Spark prune unused columns.
    deduplicated = reviewed.groupBy("order_id").agg(
        *(F.any_value(value).alias(name) for name, value in summary_columns.items())
    )
    lead_days = days_between("paid_at", "signed_at")
    return (
        deduplicated.join(signed_times, "order_id")
        .filter(F.col("signed_at") >= F.col("paid_at"))
        .withColumns({"lead_days": lead_days, "lead_bucket": lead_bucket(lead_days)})
        .select(
            "order_id",
            "review_score",
            "paid_at",
            "signed_at",
            "lead_days",
            "lead_bucket",
            "item_lines",
            "quantity",
            "amount",
        )
    )


def compute_review_shares(summary: DataFrame) -> DataFrame:
    """Compute the rating distribution for each level of lead time, order size, payment time and delivery time."""
    factors = {
        "lead_bucket": F.col("lead_bucket"),
        "quantity": range_label(
            "quantity",
            {15: F.col("quantity").cast("string"), **QUANTITY_RANGES},
            "2000+",
        ),
    }
    for event in ("paid", "signed"):
        time_column = f"{event}_at"
        factors |= {
            f"{event}_month": F.month(time_column),
            f"{event}_weekday": iso_weekday(time_column),
            f"{event}_third": range_label(
                F.dayofmonth(time_column), MONTH_THIRDS, "bottom"
            ),
            f"{event}_daypart": range_label(F.hour(time_column), DAY_PARTS, "evening"),
        }
    levels = summary.select(
        "review_score",
        *(level.cast("string").alias(name) for name, level in factors.items()),
    )
    grouped = levels.unpivot("review_score", None, "factor", "factor_level").groupBy(
        "factor", "factor_level", "review_score"
    )
    return grouped.agg(F.count("*").alias("order_count")).withColumn(
        "share", share_of_group("order_count", "factor", "factor_level")
    )


def compute_rating_mix(summary: DataFrame) -> DataFrame:
    """Compute the distribution of lead times and item line counts for each rating."""
    levels = summary.select(
        "review_score", "lead_bucket", F.col("item_lines").cast("string")
    )
    grouped = levels.unpivot("review_score", None, "factor", "factor_level").groupBy(
        "review_score", "factor", "factor_level"
    )
    return grouped.agg(F.count("*").alias("order_count")).withColumn(
        "share", share_of_group("order_count", "review_score", "factor")
    )


def compute_revenue_curve(summary: DataFrame) -> DataFrame:
    """Rank each rating's orders by descending amount, with their share and cumulative share of its revenue."""
    rounded = to_money("amount")
    amounts = summary.select(
        "order_id",
        "review_score",
        rounded.alias("amount"),
        (-rounded).alias("smallness"),
    )
    ranked = ordered.split_by_range(
        amounts, ["review_score"], ["smallness", "order_id"]
    ).add(
        value_rank=ordered.row_number(),
        running=ordered.running_sum("amount"),
        revenue=ordered.group_sum("amount"),
    )
    amount, running_total, revenue = (
        F.col(name).cast("double") for name in ("amount", "running", "revenue")
    )
    return ranked.rows().select(
        "order_id",
        "review_score",
        amount,
        "value_rank",
        F.try_divide(amount, revenue).alias("share"),
        F.try_divide(running_total, revenue).alias("running_share"),
    )


def parcel_order_summary(
    spark: SparkSession,
    orders_csv: str,
    steps_csv: str,
    out_dir: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Build and write the order summary from the raw, headerless order and scan CSV files."""
    store = Outputs(spark, out_dir)
    csv_options = {"header": False, "multiline": multiline}
    orders, steps = run_concurrently(
        spark,
        lambda: store.load_csv(
            "orders", orders_csv, SCHEMAS["parcel_orders"], ORDER_COLUMNS, **csv_options
        ),
        lambda: store.load_csv(
            "steps", steps_csv, SCHEMAS["parcel_steps"], SCAN_COLUMNS, **csv_options
        ),
    )
    return store.export("order_summary", order_summary(orders, steps))


def parcel_review_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which delivery factors are associated with high and low ratings."""
    return compute_review_shares(order_summary(*read_parcels(spark, data_dir)))


def parcel_rating_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each rating's orders by lead time and item line count."""
    return compute_rating_mix(order_summary(*read_parcels(spark, data_dir)))


def parcel_value_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue concentration curve for each rating."""
    return compute_revenue_curve(order_summary(*read_parcels(spark, data_dir)))


def parcel_balanced_sample(
    spark: SparkSession, data_dir: str, seed: int = 0, most: int = 1000
) -> DataFrame:
    """Sample equal numbers of one- and five-star orders per lead time bucket to control for delivery speed."""
    rated = order_summary(*read_parcels(spark, data_dir)).select(
        "order_id", "lead_bucket", "review_score"
    )
    return balanced_sample(
        rated, "order_id", ["lead_bucket"], "review_score", (1, 5), most, seed
    )
