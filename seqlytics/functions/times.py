"""Date parts and durations for ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seqlytics.functions.numeric import ColumnLike, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the whole seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("bigint")


def hours_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return seconds_between(start, end) / SECONDS_PER_HOUR


def days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of 24-hour periods from ``start`` to ``end``, rounded down."""
    return F.floor(
        (as_column(end) - as_column(start)).cast("decimal(20,6)") / SECONDS_PER_DAY
    ).cast("int")


def shift_hours(timestamp: ColumnLike, hours: int) -> Column:
    """Shift a timestamp forward by a fixed offset of ``hours``."""
    return as_column(timestamp) + F.make_dt_interval(hours=F.lit(hours))


def from_epoch(seconds: ColumnLike, utc_offset_hours: int = 0) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz`` at a fixed UTC offset."""
    return shift_hours(
        _epoch() + as_column(seconds).try_cast("interval second"), utc_offset_hours
    )


def to_epoch(timestamp: ColumnLike) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since the Unix epoch."""
    return seconds_between(_epoch(), timestamp)


def to_utc_instant(utc_timestamp: ColumnLike) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the ``timestamp`` type that watermarks require, in any session time zone."""
    return F.timestamp_seconds(
        (as_column(utc_timestamp) - _epoch()).cast("decimal(20,6)")
    )


def utc_to_local(utc_timestamp: ColumnLike, time_zone: str) -> Column:
    """What the clocks of a named zone, such as 'America/New_York', show at a UTC time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_timestamp)


def iso_weekday(timestamp: ColumnLike) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(timestamp) + 1


def hour_of_month(timestamp: ColumnLike) -> Column:
    """Return the zero-based hour within the month."""
    return (F.dayofmonth(timestamp) - 1) * 24 + F.hour(timestamp)


def hour_start(timestamp: ColumnLike) -> Column:
    """Truncate a timestamp to the hour."""
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def compact_date(date: ColumnLike) -> Column:
    """Format a date or timestamp as a ``yyyyMMdd`` string."""
    return F.lpad(
        (F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)).cast(
            "string"
        ),
        8,
        "0",
    )
