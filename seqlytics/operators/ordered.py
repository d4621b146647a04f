"""Skew-resistant window functions for groups of any size.

A standard window sends a whole group to one task. Here each group is split into contiguous slices that
are windowed independently. State carried over from other slices, such as the running total or the last
non-null value, comes from a table with one summary row per slice::

    ordered.split_by_range(events, ["user"], ["time"]).add(step=ordered.row_number()).rows()
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seqlytics.functions.numeric import ColumnLike, as_column, or_zero
from seqlytics.sources.workspace import materialize

_SLICE_COL = "_slice"


@dataclass(frozen=True)
class _WindowFrames:
    """Window specs that share the same partition keys and order columns."""

    keys: Sequence[str]
    order: Sequence[str]

    @property
    def whole(self) -> WindowSpec:
        return Window.partitionBy(*self.keys)

    @property
    def sorted(self) -> WindowSpec:
        return self.whole.orderBy(*self.order)

    def from_start(self, end: int) -> WindowSpec:
        return self.sorted.rowsBetween(Window.unboundedPreceding, end)

    def from_end(self, end: int) -> WindowSpec:
        # Spark evaluates unbounded-following frames in quadratic time, so reverse the sort order instead.
        return self.whole.orderBy(*map(F.desc, self.order)).rowsBetween(
            Window.unboundedPreceding, end
        )


@dataclass(frozen=True)
class Scan:
    """A window function in four steps: window within a slice, summarise it, window across slices, and merge."""

    within: Callable[[_WindowFrames], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, _WindowFrames], Column]
    merge: Callable[[Column, Column], Column] = F.coalesce


def running_sum(value: ColumnLike) -> Scan:
    """Compute the group's cumulative sum up to and including the current row, treating nulls as zero."""
    return Scan(
        within=lambda windows: F.sum(or_zero(value)).over(windows.from_start(0)),
        summary=lambda sort_key: F.sum(or_zero(value)),
        across=lambda summary, windows: F.sum(summary).over(windows.from_start(-1)),
        merge=lambda within, across: within + or_zero(across),
    )


def row_number() -> Scan:
    """Number the rows of each group, starting at 1."""
    return running_sum(F.lit(1))


def group_sum(value: ColumnLike) -> Scan:
    """Sum the values over the whole group."""
    return Scan(
        within=lambda windows: F.sum(value).over(windows.whole),
        summary=lambda sort_key: F.sum(value),
        across=lambda summary, windows: F.sum(summary).over(windows.whole),
        merge=lambda within, across: F.coalesce(across, within),
    )


def lag(value: ColumnLike) -> Scan:
    """Return the previous row's value, or null for the first row of a group."""
    wrapped = F.struct(as_column(value).alias("value"))
    return Scan(
        within=lambda windows: F.lag(wrapped).over(windows.sorted),
        summary=lambda sort_key: F.max_by(wrapped, sort_key),
        across=lambda summary, windows: F.lag(summary).over(windows.sorted),
        merge=lambda within, across: F.coalesce(within, across)["value"],
    )


def lead(value: ColumnLike) -> Scan:
    """Return the next row's value, or null for the last row of a group."""
    wrapped = F.struct(as_column(value).alias("value"))
    return Scan(
        within=lambda windows: F.lead(wrapped).over(windows.sorted),
        summary=lambda sort_key: F.min_by(wrapped, sort_key),
        across=lambda summary, windows: F.lead(summary).over(windows.sorted),
        merge=lambda within, across: F.coalesce(within, across)["value"],
    )


def last_known(value: ColumnLike) -> Scan:
    """Forward fill: return the last non-null value at or before the current row."""
    return Scan(
        within=lambda windows: F.last(value, ignorenulls=True).over(
            windows.from_start(0)
        ),
        summary=lambda sort_key: F.max_by(
            value, F.when(as_column(value).isNotNull(), sort_key)
        ),
        across=lambda summary, windows: F.last(summary, ignorenulls=True).over(
            windows.from_start(-1)
        ),
    )


def next_known(value: ColumnLike) -> Scan:
    """Backward fill: return the first non-null value at or after the current row."""
    return Scan(
        within=lambda windows: F.last(value, ignorenulls=True).over(
            windows.from_end(0)
        ),
        summary=lambda sort_key: F.min_by(
            value, F.when(as_column(value).isNotNull(), sort_key)
        ),
        across=lambda summary, windows: F.last(summary, ignorenulls=True).over(
            windows.from_end(-1)
        ),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame of ordered groups split into slices. ``slice_count`` is None if it depends on the data."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    slice_count: int | None
    is_placed: bool = True

    def add(self, **scans: Scan) -> OrderedGroups:
        """Add one column per scan. Chained calls can reference columns added by earlier calls."""
        windows = _WindowFrames([*self.keys, _SLICE_COL], self.order)
        df = self._one_task_per_slice().withColumns(
            {f"_within_{name}": scan.within(windows) for name, scan in scans.items()}
        )
        across = {name: F.lit(None) for name in scans}
        if self.slice_count != 1:
            df = self._join_summaries(df, scans)
            across = {name: F.col(f"_across_{name}") for name in scans}
        merged = [
            scan.merge(F.col(f"_within_{name}"), across[name]).alias(name)
            for name, scan in scans.items()
        ]
        passthrough_cols = [name for name in self.frame.columns if name not in scans]
        return replace(
            self, frame=df.select(*passthrough_cols, *merged), is_placed=True
        )

    def rows(self) -> DataFrame:
        return self.frame.drop(_SLICE_COL)

    def _one_task_per_slice(self) -> DataFrame:
        """Repartition by slice id, since hash partitioning would put several equal-sized ranges in one task.

        If adaptive query execution (AQE) coalesced a small table into a single range, no shuffle is needed.
        """
        if self.is_placed:
            return self.frame
        return (
            self.frame.coalesce(1)
            if self.slice_count == 1
            else self.frame.repartitionById(self.slice_count, _SLICE_COL)
        )

    def _join_summaries(self, df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        windows = _WindowFrames(self.keys, [_SLICE_COL])
        sort_key = F.struct(*self.order)
        summaries = self.frame.groupBy(*self.keys, _SLICE_COL).agg(
            *(
                scan.summary(sort_key).alias(f"_summary_{name}")
                for name, scan in scans.items()
            )
        )
        across = [
            scan.across(F.col(f"_summary_{name}"), windows).alias(f"_across_{name}")
            for name, scan in scans.items()
        ]
        multi_slice_groups = (
            summaries.select(
                *self.keys,
                _SLICE_COL,
                *across,
                F.count("*").over(windows.whole).alias("_slices"),
            )
            .filter(F.col("_slices") > 1)
            .drop("_slices")
        )
        if self.slice_count is None:
            return df.join(multi_slice_groups, [*self.keys, _SLICE_COL], "left")
        # Safe to broadcast: only a range's first and last groups can span slices, so at most two rows per slice.
        join_key = F.struct(*self.keys, _SLICE_COL)
        lookup = F.broadcast(
            multi_slice_groups.withColumn("_piece", join_key).drop(
                *self.keys, _SLICE_COL
            )
        )
        return df.withColumn("_piece", join_key).join(lookup, "_piece", "left")


def split_by_range(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> OrderedGroups:
    """Range-partition the rows into slices of roughly equal size, regardless of key skew.

    The order is ascending. Rows with equal keys and order values share a slice, so end ``order`` with a tie-breaker.
    The result is materialized because resampling would produce different range boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            _SLICE_COL, F.spark_partition_id()
        )
    )
    return OrderedGroups(
        partitioned, keys, order, max(1, len(partitioned.inputFiles())), is_placed=False
    )


def split_by_leading_column(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> OrderedGroups:
    """Create one slice per value of the first order column, such as a date. It and the keys must be non-null."""
    return OrderedGroups(df.withColumn(_SLICE_COL, F.col(order[0])), keys, order, None)


def unsplit(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> OrderedGroups:
    """Keep each group in a single slice. Use for groups of bounded size, such as one row per second of a day."""
    return OrderedGroups(df.withColumn(_SLICE_COL, F.lit(0)), keys, order, 1)
