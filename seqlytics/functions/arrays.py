"""Helpers for building, padding and combining array columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement
from math import prod

from pyspark.sql import Column
from pyspark.sql import functions as F

from seqlytics.functions.numeric import ColumnLike, as_column, flag


def collect_ordered(value: ColumnLike, *order_by: ColumnLike) -> Column:
    """Aggregate a group's values into an array sorted by ``order_by``. Callers must limit the group size first."""
    sort_keys = [
        as_column(key).alias(f"key_{index}") for index, key in enumerate(order_by)
    ]
    return F.sort_array(
        F.collect_list(F.struct(*sort_keys, as_column(value).alias("value")))
    )["value"]


def collect_map(key: ColumnLike, value: ColumnLike) -> Column:
    """Aggregate a group's rows into a map. Keys must be unique, and callers must limit the group size first."""
    return F.map_from_entries(F.collect_list(F.struct(key, value)))


def densify(sparse_map: ColumnLike, length: int, default: Column) -> Column:
    """Convert a map keyed by indices 0 to ``length - 1`` into a dense array, filling gaps with ``default``."""
    indices = F.sequence(F.lit(0), F.lit(length - 1))
    return F.transform(
        indices, lambda index: F.coalesce(F.try_element_at(sparse_map, index), default)
    )


def take_last(values: ColumnLike, length: int | Column) -> Column:
    """Return the last ``length`` elements of an array, or the whole array if it is shorter."""
    return F.slice(values, F.greatest(F.size(values) - length, F.lit(0)) + 1, length)


def pad_left(values: ColumnLike, length: int | Column, pad_value: Column) -> Column:
    """Left-pad an array with ``pad_value`` to exactly ``length`` elements. Longer arrays keep their last elements."""
    return F.concat(
        F.array_repeat(pad_value, F.lit(length) - F.size(values)),
        take_last(values, length),
    )


def count_occurrences(values: ColumnLike, target: object) -> Column:
    """Count the occurrences of ``target`` in an array."""
    return F.size(values) - F.size(F.array_remove(values, target))


def array_sum(values: ColumnLike, data_type: str = "double") -> Column:
    """Sum the elements of an array, returning 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def one_hot_rows(ids: ColumnLike, width: int | Column) -> Column:
    """One-hot encode an array of ids in the range 0 to ``width - 1``, producing one vector per id."""
    indices = F.sequence(F.lit(0), F.lit(width) - 1)
    return F.transform(
        ids,
        lambda hot_id: F.transform(
            indices, lambda index: flag(index == hot_id).cast("tinyint")
        ),
    )


def polynomial_terms(values: Sequence[ColumnLike], degree: int = 2) -> list[Column]:
    """Return all polynomial terms up to ``degree``, ordered by degree: 1, a, b, a*a, a*b, b*b."""
    factors = [as_column(value).cast("double") for value in values]
    monomials = (
        terms
        for size in range(degree + 1)
        for terms in combinations_with_replacement(factors, size)
    )
    return [prod(terms, start=F.lit(1.0)) for terms in monomials]
