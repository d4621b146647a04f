"""Load, clean and profile the shop's event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.parsing import once, parse_time
from seqlytics.functions.times import hour_of_month, iso_weekday
from seqlytics.operators.profile import profile_columns
from seqlytics.session import run_concurrently
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.tables import SCHEMAS, read_table

UNKNOWN = "unknown"


def _event_ts() -> Column:
    return parse_time("event_time", " UTC")


def parse_event_times(raw_events: DataFrame) -> DataFrame:
    """Parse ``event_time`` into ``event_ts`` and drop events without a valid timestamp."""
    return raw_events.withColumn("event_ts", once(_event_ts())).filter(
        F.col("event_ts").isNotNull()
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shop events in ``data_dir`` that have a valid timestamp."""
    return parse_event_times(read_table(spark, data_dir, "shop_events"))


def clean_log(raw_events: DataFrame) -> DataFrame:
    """Parse timestamps, fill null brands and sessions, drop the mostly empty category code, and add date parts."""
    return (
        parse_event_times(raw_events)
        .fillna(UNKNOWN, ["brand", "user_session"])
        .select(
            "event_ts",
            "event_type",
            "product_id",
            "category_id",
            "brand",
            "price",
            "user_id",
            "user_session",
        )
        .withColumns(
            {
                "event_month": F.month("event_ts"),
                "event_day": F.dayofmonth("event_ts"),
                "event_hour": F.hour("event_ts"),
                "event_minute": F.minute("event_ts"),
                "day_of_week": iso_weekday("event_ts"),
                "timeblock": hour_of_month("event_ts"),
            }
        )
    )


def shop_log_clean(
    spark: SparkSession,
    log_csv: str,
    out_dir: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Clean the raw CSV log and write it for later analysis, quarantining corrupt records and invalid timestamps."""
    out = Outputs(spark, out_dir)
    raw_events = out.load_csv(
        "events", log_csv, SCHEMAS["shop_events"], multiline=multiline
    )
    cleaned, _ = run_concurrently(
        spark,
        lambda: out.export("clean_log", clean_log(raw_events)),
        lambda: out.csv("rejected_events", raw_events.filter(_event_ts().isNull())),
    )
    return cleaned


def column_profile(
    spark: SparkSession, data_dir: str, table: str = "shop_events"
) -> DataFrame:
    """Return each column's null rate, distinct count and five most frequent values."""
    return profile_columns(read_table(spark, data_dir, table))
