"""Join types that Spark does not provide, implemented without a Cartesian product."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from seqlytics.functions.numeric import ColumnLike
from seqlytics.functions.rules import first_match
from seqlytics.operators import ordered
from seqlytics.operators.bounded import collect_at_most

MAX_OPTIONS = 2000


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    forward: bool = False,
    strict: bool = False,
    bounded_groups: bool = False,
) -> DataFrame:
    """Join each left row to the nearest earlier right row with the same keys, or the nearest later if ``forward``.

    ``strict`` excludes exact time matches, and unmatched rows get nulls. Both sides are unioned into one
    timeline, so the cost is a sort rather than a range join. Groups are range-partitioned to handle skew unless
    ``bounded_groups`` guarantees that they are small. The right side must be unique on the keys and time.
    """
    right_cols = [name for name in right.columns if name not in (*keys, time_col)]
    right_tiebreak = -1 if forward == strict else 1
    timeline = left.withColumns(
        {"_time": F.col(time_col), "_turn": F.lit(0)}
    ).unionByName(
        right.filter(F.col(time_col).isNotNull()).select(
            *keys,
            F.col(time_col).alias("_time"),
            F.lit(right_tiebreak).alias("_turn"),
            F.struct(*right_cols).alias("_right"),
        ),
        allowMissingColumns=True,
    )
    groups = (ordered.unsplit if bounded_groups else ordered.split_by_range)(
        timeline, keys, ["_time", "_turn"]
    )
    matched = groups.add(
        _match=(ordered.next_known if forward else ordered.last_known)("_right")
    ).rows()
    match = F.when(F.col("_time").isNotNull(), F.col("_match"))
    return matched.filter(F.col("_turn") == 0).select(
        *left.columns, *(match[name].alias(name) for name in right_cols)
    )


def aggregate_since_previous(
    grid: DataFrame,
    samples: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregations: Mapping[str, Column],
    *,
    bounded_groups: bool = False,
) -> DataFrame:
    """Add aggregates of the samples in the interval [previous grid time, current grid time) to each grid row."""
    interval_ends = grid.select(*keys, time_col, F.col(time_col).alias("_end"))
    binned = asof_join(
        samples,
        interval_ends,
        keys,
        time_col,
        forward=True,
        strict=True,
        bounded_groups=bounded_groups,
    )
    intervals = binned.groupBy(*keys, F.col("_end").alias(time_col)).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return grid.join(intervals, [*keys, time_col], "left")


def select_best_option(
    options: DataFrame,
    order_by: Sequence[ColumnLike],
    predicate: Callable[[Row], Column],
    result_col: str,
) -> Column:
    """Return ``result_col`` of the first option in ``order_by`` order that matches the row, or null if none does.

    ``options`` is a small lookup table of at most ``MAX_OPTIONS`` rows. It is compiled into one expression that
    short-circuits on the first match, avoiding both a nested-loop join and a shuffle to pick the best option.
    """
    rows = collect_at_most(options.orderBy(*order_by), MAX_OPTIONS, "options")
    typed_null = F.lit(None).cast(options.schema[result_col].dataType)
    return (
        first_match(
            [(predicate(option), option[result_col]) for option in rows], typed_null
        )
        if rows
        else typed_null
    )
