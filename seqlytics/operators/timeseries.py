"""Time series operators: sessionization, gap filling, trends, hopping periods and supervised learning windows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seqlytics.functions.arrays import collect_map
from seqlytics.functions.numeric import (
    ColumnLike,
    as_column,
    flag,
    or_zero,
    total,
    integer_divide,
)
from seqlytics.functions.rules import first_match
from seqlytics.operators import ordered
from seqlytics.sources.workspace import materialize


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_breakers: Sequence[str],
    max_gap: float,
) -> DataFrame:
    """Add a 1-based ``step_no``, the ``gap`` since the previous row, and ``session_no``.

    A new session starts whenever the gap exceeds ``max_gap``.
    """
    gap = or_zero(F.col(time_col) - F.col("_previous"))
    return (
        ordered.split_by_range(df, keys, [time_col, *tie_breakers])
        .add(step_no=ordered.row_number(), _previous=ordered.lag(time_col))
        .add(session_no=ordered.running_sum(flag(gap > max_gap)))
        .rows()
        .withColumn("gap", gap)
        .drop("_previous")
    )


def interpolate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Linearly interpolate nulls by row position in up to 63 columns.

    Trailing nulls are forward-filled, and leading nulls are left as they are.

    ``df`` must be materialized and unique on ``keys`` and ``order_by``. The first ordering column, such as a date,
    must split each group into bounded partitions. Nulls are rare, so only null cells and their neighbours are sorted.
    """
    null_mask = total(
        F.shiftleft(F.isnull(name).cast("bigint"), index)
        for index, name in enumerate(columns)
    )
    rows = df.select(
        *keys, *order_by, null_mask.alias("gaps"), F.array(*columns).alias("values")
    )
    numbered = ordered.split_by_leading_column(rows, keys, order_by).add(
        position=ordered.row_number(),
        gaps_before=ordered.lag("gaps"),
        gaps_after=ordered.lead("gaps"),
    )
    near_null_mask = (
        F.col("gaps").bitwiseOR(or_zero("gaps_before")).bitwiseOR(or_zero("gaps_after"))
    )
    cells = (
        numbered.rows()
        .filter(near_null_mask != 0)
        .select("*", F.posexplode("values").alias("place", "value"))
        .filter(F.bit_get(near_null_mask, "place") == 1)
    )

    known_point = F.when(F.isnotnull("value"), F.struct("position", "value"))
    series = ordered.split_by_range(
        cells.select(*keys, *order_by, "place", "position", "value"),
        [*keys, "place"],
        ["position"],
    )
    before, after = F.col("before"), F.col("after")
    fraction = (F.col("position") - before["position"]) / (
        after["position"] - before["position"]
    )
    interpolated = F.coalesce(
        before["value"] + (after["value"] - before["value"]) * fraction, before["value"]
    )
    null_cells = (
        series.add(
            before=ordered.last_known(known_point),
            after=ordered.next_known(known_point),
        )
        .rows()
        .filter(F.isnull("value"))
    )
    fill_values = null_cells.groupBy(*keys, *order_by).agg(
        collect_map("place", interpolated).alias("_fills")
    )
    filled_cols = {
        name: F.coalesce(name, F.try_element_at("_fills", F.lit(index)))
        for index, name in enumerate(columns)
    }
    return (
        df.join(fill_values, [*keys, *order_by], "left")
        .withColumns(filled_cols)
        .select(*df.columns)
    )


def fill_from_session_then_entity(
    df: DataFrame,
    entity_col: str,
    session_col: str,
    time_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Fill nulls with the session's first non-null value, then nulls and zeros with the entity's non-zero mean.

    Each session is one window partition, so its size must be bounded; an entity may have any number of sessions.
    """
    session_window = (
        Window.partitionBy(entity_col, session_col)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    session_fills = {
        name: F.coalesce(name, F.first(name, ignorenulls=True).over(session_window))
        for name in columns
    }
    filled = materialize(
        df.withColumns(session_fills).withColumns(
            {name: F.nullifzero(name) for name in columns}
        )
    )
    entity_means = materialize(
        filled.groupBy(entity_col).agg(
            F.struct(*(F.avg(name).alias(name) for name in columns)).alias("_mean")
        )
    )
    return (
        filled.join(entity_means, entity_col)
        .withColumns({name: F.coalesce(name, f"_mean.{name}") for name in columns})
        .drop("_mean")
    )


def lagged_delta(value: ColumnLike, window: WindowSpec) -> Column:
    """Return the change between the two preceding rows, to avoid leaking the current value; 0 in the first two rows."""
    return F.when(F.row_number().over(window) <= 2, 0).otherwise(
        F.lag(value, 1).over(window) - F.lag(value, 2).over(window)
    )


def build_hopping_periods(
    anchor: date, count: int, hop_days: int, span_days: int
) -> list[tuple[date, date]]:
    """Return the start and end dates of ``count`` periods, with end dates stepping back from ``anchor``."""
    end_dates = [anchor - timedelta(hop_days * step) for step in range(count)]
    return [(end - timedelta(span_days), end) for end in end_dates]


def assign_periods(
    df: DataFrame, date_col: ColumnLike, periods: Sequence[Mapping]
) -> DataFrame:
    """Emit each row once per period that contains its date (``first_day`` to ``last_day``), with the period's fields."""
    all_periods = F.array(
        *(
            F.struct(*(F.lit(value).alias(name) for name, value in period.items()))
            for period in periods
        )
    )
    matching_periods = F.filter(
        all_periods,
        lambda period: as_column(date_col).between(
            period["first_day"], period["last_day"]
        ),
    )
    return df.select("*", F.inline(matching_periods))


def build_horizon_windows(
    df: DataFrame,
    series_window: WindowSpec,
    inputs: Column,
    target: Column,
    past_rows: int,
    target_rows: int,
) -> DataFrame:
    """Add ``past`` (preceding inputs) and ``targets`` (current and following targets), dropping incomplete windows.

    ``inputs`` and ``target`` must be non-null. Each series is one window partition, so its size must be bounded.
    """
    past = F.collect_list(inputs).over(series_window.rowsBetween(-past_rows, -1))
    targets = F.collect_list(target).over(series_window.rowsBetween(0, target_rows - 1))
    windows = df.withColumns({"past": past, "targets": targets})
    return windows.filter(
        (F.size("past") == past_rows) & (F.size("targets") == target_rows)
    )


def chronological_split(
    position: Column, count: Column, holdout_percent: int
) -> Column:
    """Label the last ``holdout_percent`` of positions 'test', that share of the rest 'validation', others 'train'."""
    validation_end = count - integer_divide(count * holdout_percent, 100)
    train_end = validation_end - integer_divide(validation_end * holdout_percent, 100)
    return first_match(
        [(position <= train_end, "train"), (position <= validation_end, "validation")],
        "test",
    )


def build_supervised_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Sequence[str],
    lookback: int,
    holdout_percent: int,
) -> DataFrame:
    """Keep rows with ``lookback`` preceding rows, adding those as ``past`` and ``scaled_past``, plus a ``split`` label.

    Each group's windows are split chronologically into 'train', 'validation' and 'test'. ``scaled_past`` is
    min-max scaled using only the values in the group's 'train' windows. There is one row per group and period,
    so the number of periods bounds the window partition size.
    """
    group_window = Window.partitionBy(*keys)
    series_window = group_window.orderBy(time_col)
    values = F.array(*(F.col(name).cast("double") for name in measures))
    windows = df.withColumns(
        {
            "past": F.collect_list(values).over(
                series_window.rowsBetween(-lookback, -1)
            ),
            "_window": F.row_number().over(series_window) - lookback,
            "_windows": F.count("*").over(group_window) - lookback,
        }
    )
    is_train_input = (
        chronological_split(F.col("_window") + 1, F.col("_windows"), holdout_percent)
        == "train"
    )
    train_values = [
        F.when(is_train_input, F.col(name).cast("double")) for name in measures
    ]
    ranges = F.array(
        *(
            F.struct(
                F.min(value).over(group_window).alias("low"),
                F.max(value).over(group_window).alias("high"),
            )
            for value in train_values
        )
    )

    def min_max_scale(value: Column, bounds: Column) -> Column:
        return (value - bounds["low"]) / F.when(
            bounds["high"] > bounds["low"], bounds["high"] - bounds["low"]
        ).otherwise(1.0)

    return (
        windows.withColumn("_ranges", ranges)
        .filter(F.col("_window") >= 1)
        .withColumn(
            "split",
            chronological_split(F.col("_window"), F.col("_windows"), holdout_percent),
        )
        .withColumn(
            "scaled_past",
            F.transform("past", lambda row: F.zip_with(row, "_ranges", min_max_scale)),
        )
        .drop("_window", "_windows", "_ranges")
    )
