"""Ingest the dialysis ward's raw feed files into typed, validated readings.

A session is one patient on one day. After ingestion it has at most one reading per feed and second,
so downstream steps can safely partition a window by session, but never by patient alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.numeric import ColumnLike, finite, integer_divide
from seqlytics.functions.parsing import once, strip_file_marks
from seqlytics.functions.text import null_to_empty
from seqlytics.operators.ranking import first_per_group
from seqlytics.session import run_concurrently
from seqlytics.sources.files import read_csv
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.tables import MACHINE_CHANNELS
from seqlytics.sources.workspace import materialize

SESSION_KEYS = ["patient_id", "session_date"]
TIME_COLUMN = "second_of_day"

# Ultrafiltration rate and blood flow: the machine channels that affect blood pressure most.
KEY_CHANNELS = ("ufrate", "effectivebf")

FEED_FIELDS = {
    "pressure": ("systole", "mean_pressure", "diastolic", "pulserate"),
    "wearable": ("spo2", "hr"),
    "machine": tuple(MACHINE_CHANNELS),
}

_RECORD_KEY_SCHEMA = "patient_no string, daidate string, daitime string"
_FIELD_SCHEMAS = {
    feed: ", ".join(
        f"{name} {'double' if feed == 'machine' else 'string'}" for name in names
    )
    for feed, names in FEED_FIELDS.items()
}

# Files use either the combined schema, where each row populates only its own feed's columns, or a per-feed schema.
FILE_SCHEMA = f"record_id bigint, feed string, {_RECORD_KEY_SCHEMA}, {', '.join(_FIELD_SCHEMAS.values())}"
FEED_SCHEMAS = {
    feed: f"record_id bigint, {_RECORD_KEY_SCHEMA}, {fields}"
    for feed, fields in _FIELD_SCHEMAS.items()
}

# Dates use the ROC calendar (year 1 is 1912). The cuffs send an empty diastolic value to mean the default below.
ROC_YEAR_OFFSET = 1911
DEFAULT_DIASTOLIC = 68


def _read_csv_lines(spark: SparkSession, directory: str, schema: str) -> DataFrame:
    """Recursively read CSV files, skipping blank lines. Device files are small, so they are read without splitting."""
    lines = read_csv(spark, directory, schema, multiline=True, recursiveFileLookup=True)
    return lines.withColumn("source_file", F.col("_metadata.file_path")).dropna(
        "all", subset=lines.columns[:4]
    )


def _nest_feed_fields(lines: DataFrame) -> DataFrame:
    structs = (F.struct(*names).alias(feed) for feed, names in FEED_FIELDS.items())
    return lines.select(
        "record_id", "feed", "patient_no", "daidate", "daitime", "source_file", *structs
    )


def read_feed_files(
    spark: SparkSession, feed_dir: str, folder_per_feed: bool = False
) -> DataFrame:
    """Read all feed files into records with one struct column per feed.

    With ``folder_per_feed``, each feed is read from a subdirectory named after it, using that feed's own schema.
    """
    if not folder_per_feed:
        return _nest_feed_fields(_read_csv_lines(spark, feed_dir, FILE_SCHEMA))
    feed_dfs = (
        _read_csv_lines(spark, f"{feed_dir}/{feed}", schema).withColumn(
            "feed", F.lit(feed)
        )
        for feed, schema in FEED_SCHEMAS.items()
    )
    return _nest_feed_fields(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), feed_dfs)
    )


def _parse_integer(text: ColumnLike) -> Column:
    """Parse the integer part (up to 18 digits) of an unsigned number, returning null for invalid input."""
    digits = F.regexp_extract(strip_file_marks(text), r"\A(\d{1,18})(?:\.\d+)?\z", 1)
    return F.nullif(digits, F.lit("")).cast("bigint")


def _split_digit_pairs(col_name: str) -> tuple[Column, Column, Column]:
    """Split an integer such as YYYMMDD or HHMMSS into its leading digits and last two digit pairs."""
    return (
        integer_divide(col_name, 10_000),
        integer_divide(col_name, 100) % 100,
        F.col(col_name) % 100,
    )


def _parse_record_keys(records: DataFrame) -> DataFrame:
    """Add patient ID, session date and time columns, set to null where parsing fails."""
    filename_date = F.substring(
        F.substring_index(strip_file_marks("source_file"), "/", -1), 14, 7
    )
    year, month, day = _split_digit_pairs("day_code")
    hour, minute, second = _split_digit_pairs("clock")
    parsed_cols = {
        "feed": strip_file_marks("feed"),
        "patient_id": _parse_integer("patient_no"),
        "day_code": _parse_integer(
            F.when(F.col("feed") == "wearable", filename_date).otherwise(
                F.col("daidate")
            )
        ),
        "clock": _parse_integer("daitime"),
        "session_date": F.when(
            year.between(1, 999),
            F.concat_ws("-", year + ROC_YEAR_OFFSET, month, day).try_cast("date"),
        ),
    }
    for name, expr in parsed_cols.items():
        records = records.withColumn(name, once(expr))
    return records.withColumn(
        TIME_COLUMN,
        F.when(
            (hour < 24) & (minute < 60) & (second < 60),
            (hour * 3600 + minute * 60 + second).cast("int"),
        ),
    )


def _cast_and_validate(records: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Cast each record's values and add an ``accepted`` flag. Rejected records keep their input as JSON in ``raw``."""
    columns = {
        name: _parse_integer(f"{feed}.{name}")
        for feed in ("pressure", "wearable")
        for name in FEED_FIELDS[feed]
    }
    is_diastolic_empty = strip_file_marks("pressure.diastolic") == ""
    columns["diastolic"] = F.when(is_diastolic_empty, DEFAULT_DIASTOLIC).otherwise(
        columns["diastolic"]
    )
    columns |= {name: finite(f"machine.{name}") for name in channels}

    has_valid_keys = (
        F.isnotnull("patient_id")
        & F.isnotnull("session_date")
        & F.isnotnull(TIME_COLUMN)
    )
    is_accepted = has_valid_keys & null_to_empty("feed").isin(*FEED_FIELDS)
    columns |= {
        "accepted": is_accepted,
        "raw": F.when(~is_accepted, F.to_json(F.struct(*records.columns))),
    }
    return (
        _parse_record_keys(records)
        .withColumns(columns)
        .select("feed", *SESSION_KEYS, TIME_COLUMN, "record_id", *columns)
    )


def _deduplicate_accepted(typed_df: DataFrame) -> DataFrame:
    return first_per_group(
        typed_df.filter("accepted").drop("accepted", "raw"),
        [TIME_COLUMN, *SESSION_KEYS, "feed"],
        ["record_id"],
    )


def readings(records: DataFrame, channels: Sequence[str] = KEY_CHANNELS) -> DataFrame:
    """Return typed readings with the given machine channels, deduplicated to the first per feed, patient and time.

    Records with an unknown feed or an invalid patient ID, date or time are dropped.
    """
    pruned_df = records.withColumn(
        "machine", F.struct(*(f"machine.{name}" for name in channels))
    )
    return _deduplicate_accepted(_cast_and_validate(pruned_df, channels))


def dialysis_ingest(
    spark: SparkSession,
    feed_dir: str,
    out_dir: str | None = None,
    folder_per_feed: bool = False,
) -> DataFrame:
    """Load the feed files into a typed table partitioned by feed, and quarantine rejected lines.

    Wearables do not record the date, so it is parsed from their file names. The table contains all machine
    channels, while the returned DataFrame includes only ``KEY_CHANNELS``.
    """
    out = Outputs(spark, out_dir)
    typed_df = materialize(
        _cast_and_validate(
            read_feed_files(spark, feed_dir, folder_per_feed), MACHINE_CHANNELS
        )
    )
    readings_df, _ = run_concurrently(
        spark,
        lambda: out.table(
            "readings", _deduplicate_accepted(typed_df), partition_by=["feed"]
        ),
        lambda: typed_df.filter(~F.col("accepted"))
        .select("raw")
        .write.text(out.path("rejected_lines.json")),
    )
    return readings_df.drop(
        *(name for name in MACHINE_CHANNELS if name not in KEY_CHANNELS)
    )
