"""Strict parsers for timestamps, numbers and JSON fields in string columns. Malformed input yields null."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from seqlytics.functions.numeric import ColumnLike, as_column, finite

DATE_PATTERN = r"\d{4}-\d\d-\d\d"
TIMESTAMP_PATTERN = DATE_PATTERN + r" \d\d:\d\d:\d\d"
DECIMAL_PATTERN = r"-?\d+(\.\d+)?"


def once(value: Column) -> Column:
    """Wrap an expression so that it is evaluated only once when the resulting column is filtered on.

    Predicate pushdown inlines a projected expression into the filter, so a parsed column would be
    re-parsed for every reference. Spark does not push filters on a generator's output below it.
    """
    return F.explode(F.array(value))


def matches(text: ColumnLike, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_time(text: ColumnLike, suffix: str = "") -> Column:
    """Parse exactly ``yyyy-MM-dd HH:mm:ss`` followed by ``suffix`` as a ``timestamp_ntz``, or null if invalid."""
    return F.when(
        matches(text, TIMESTAMP_PATTERN + suffix),
        F.substring(text, 1, 19).try_cast("timestamp_ntz"),
    )


def parse_date(text: ColumnLike) -> Column:
    """Parse exactly ``yyyy-MM-dd`` as a date, or null if invalid."""
    return F.when(matches(text, DATE_PATTERN), as_column(text).try_cast("date"))


def parse_digits(text: ColumnLike, max_digits: int | None = None) -> Column:
    """Parse a string containing only ASCII digits as a bigint."""
    return F.when(
        matches(text, rf"\d{{1,{max_digits or ''}}}"),
        as_column(text).try_cast("bigint"),
    )


def parse_decimal(text: ColumnLike) -> Column:
    """Parse a plain decimal string such as ``2``, ``2.0`` or ``-1`` as a finite double."""
    return F.when(
        matches(text, DECIMAL_PATTERN), finite(as_column(text).try_cast("double"))
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def parse_json_document(text: ColumnLike, fields_ddl: str) -> Column:
    """Parse JSON once for ``json_text`` and ``json_number``. Returns null unless it is exactly one well-formed value.

    Spark's parsers ignore anything after the first value. To detect trailing content, the text is wrapped in an
    array and followed by a checksum, its own hash, which the input cannot forge. The faster variant parser also
    rejects duplicate keys, so such input falls back to ``from_json``. The fallback reads only ``fields_ddl``, a
    schema with variant leaves, and keeps the last value of each duplicate key.
    """
    checksum = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"list":['), text, F.lit(',{"seal":"'), checksum, F.lit('"}]}')
    )
    parsed_struct = F.from_json(
        wrapped,
        f"list array<struct<{fields_ddl}, seal: string>>, broken string",
        {"columnNameOfCorruptRecord": "broken"},
    )
    fallback = _let(
        parsed_struct,
        lambda row: F.when(row["broken"].isNull(), F.to_variant_object(row)),
    )
    return _let(
        F.coalesce(F.try_parse_json(wrapped), fallback),
        lambda document: F.when(
            F.try_variant_get(document, "$.list[1].seal", "string") == checksum,
            document,
        ),
    )


def json_text(document: ColumnLike, field_path: str) -> Column:
    """Extract the field at a dotted path such as ``outer.inner`` as a string."""
    return F.try_variant_get(document, f"$.list[0].{field_path}", "string")


def json_number(document: ColumnLike, field_path: str) -> Column:
    """Extract a field as a double if it is a finite JSON number or a plain decimal string."""
    text = json_text(document, field_path)
    has_exponent = (
        F.schema_of_variant(
            F.try_variant_get(document, f"$.list[0].{field_path}", "variant")
        )
        == "DOUBLE"
    )
    return F.coalesce(
        parse_decimal(text), F.when(has_exponent, finite(text.try_cast("double")))
    )


def strip_file_marks(text: ColumnLike) -> Column:
    """Remove the byte order marks, double quotes and surrounding spaces left by file exports."""
    return F.trim(F.replace(F.replace(text, F.lit("\ufeff")), F.lit('"')))
