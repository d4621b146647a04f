"""Safe arithmetic that never raises, and statistical aggregates."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Correlations with a smaller magnitude are treated as floating-point noise.
NEGLIGIBLE_CORRELATION = 1e-12


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def finite(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), as_column(value))


def or_zero(value: ColumnLike) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def total(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(add, columns)


def ratio_or_zero(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide two columns, returning 0 where the result is undefined."""
    return or_zero(F.try_divide(numerator, denominator))


def ratio_or_sentinel(
    numerator: ColumnLike, denominator: ColumnLike, sentinel: float
) -> Column:
    """Divide two columns, returning ``sentinel`` for a non-zero value divided by zero and null for 0 / 0."""
    is_infinite = (as_column(denominator) == 0) & (as_column(numerator) != 0)
    return F.when(is_infinite, float(sentinel)).otherwise(
        F.try_divide(numerator, denominator)
    )


def integer_divide(numerator: ColumnLike, denominator: Column | int) -> Column:
    """Divide integers, truncating towards zero. Exact for all 64-bit values."""
    return F.call_function(
        "div", as_column(numerator).cast("bigint"), F.lit(denominator).cast("bigint")
    )


def divide_half_even(numerator: Column, denominator: Column | int) -> Column:
    """Divide two non-negative integers with exact half-even (banker's) rounding."""
    quotient = integer_divide(numerator, denominator)
    return quotient + flag(2 * (numerator % denominator) + quotient % 2 > denominator)


def to_money(value: ColumnLike) -> Column:
    """Cast an amount to a decimal with scale 2, so that sums are exact and independent of row order."""
    return as_column(value).try_cast("decimal(32,2)")


def stable_hash(seed: int, *values: ColumnLike) -> Column:
    """Return a deterministic 64-bit hash of the seed and values."""
    return F.xxhash64(F.lit(seed), *values)


def stable_uniform(seed: int, *values: ColumnLike) -> Column:
    """Return a hash-based uniform value in [0, 1). Unlike ``rand``, it is stable across retries and repartitioning."""
    return F.shiftrightunsigned(stable_hash(seed, *values), 11) / float(2**53)


def exact_sum(value: ColumnLike) -> Column:
    """Sum a group's values to 15 decimal places, giving a result that is independent of row order."""
    return F.sum(as_column(value).cast("decimal(28,15)")).cast("double")


def coefficient_of_variation(value: ColumnLike, *, sample: bool = False) -> Column:
    """Return a group's population or sample standard deviation divided by its mean."""
    stddev = F.stddev_samp(value) if sample else F.stddev_pop(value)
    return F.try_divide(stddev, F.avg(value))


def spread(value: ColumnLike) -> Column:
    """Return a group's population standard deviation, or null if all values are equal."""
    return F.when(F.min(value) < F.max(value), F.stddev_pop(value))


def pearson(x: ColumnLike, y: ColumnLike) -> Column:
    """Return a group's Pearson correlation, or 0 if undefined or negligible. Expects both values to be non-null."""
    correlation = finite(F.try_divide(F.covar_pop(x, y), spread(x) * spread(y)))
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))
    return F.when(F.abs(correlation) >= NEGLIGIBLE_CORRELATION, clamped).otherwise(0.0)
