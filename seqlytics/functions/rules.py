"""First-match rules, range bucketing and indicator columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from seqlytics.functions.numeric import ColumnLike, as_column, flag


def first_match(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching ``(condition, value)`` rule."""
    first, *rest = rules
    return reduce(lambda acc, rule: acc.when(*rule), rest, F.when(*first)).otherwise(
        default
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions, F.lit(False))


def keyword_class(
    texts: Sequence[ColumnLike],
    classes: Sequence[str] | Mapping[str, Sequence[str]],
    default: str,
) -> Column:
    """Return the first class with a keyword in any of the texts. In a plain list, each class name is its keyword."""
    keywords_by_class = (
        classes if isinstance(classes, Mapping) else {name: [name] for name in classes}
    )
    return first_match(
        (
            (
                any_of(
                    as_column(text).contains(keyword)
                    for text in texts
                    for keyword in keywords
                ),
                name,
            )
            for name, keywords in keywords_by_class.items()
        ),
        default,
    )


def range_label(
    value: ColumnLike, upper_bounds: Mapping[float, Any], overflow_label: Any
) -> Column:
    """Bucket a value by inclusive upper bounds and return the bucket's label. Nulls are preserved."""
    rules = [
        (as_column(value) <= bound, upper_bounds[bound])
        for bound in sorted(upper_bounds)
    ]
    return first_match([*rules, (as_column(value).isNotNull(), overflow_label)])


def one_hot(value: ColumnLike, levels: Iterable) -> list[Column]:
    """Return one 0/1 indicator column per level. Omit a level to make it the baseline."""
    return [flag(as_column(value) == level) for level in levels]
