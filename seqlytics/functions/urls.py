"""Lenient parsing of URLs found in logs, which strict URI parsers often reject."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seqlytics.functions.numeric import ColumnLike

_ORIGIN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://([^/?#]*))?"


def _decode(text: Column) -> Column:
    """Decode form-encoded text, preserving percent signs that do not start a valid escape sequence."""
    return F.try_url_decode(F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"))


def url_host(url: ColumnLike) -> Column:
    """Extract the URL authority, the part between ``//`` and the path."""
    return F.regexp_extract(url, _ORIGIN, 1)


def url_path(url: ColumnLike) -> Column:
    """Extract the percent-decoded path, excluding the host, query and fragment."""
    return _decode(
        F.replace(
            F.regexp_extract(url, _ORIGIN + "([^?#]*)", 2), F.lit("+"), F.lit("%2B")
        )
    )


def url_parameter(url: ColumnLike, name: str) -> Column:
    """Extract and decode the first value of a query parameter, or an empty string if it is missing."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return _decode(F.regexp_extract(query, rf"(?:^|&)\Q{name}\E=([^&]*)", 1))


def canonical_article_url(url: ColumnLike) -> Column:
    """Canonicalise an article URL: strip tracking parameters, lower-case ``ID`` and remove the mobile path segment."""
    base_url = F.substring_index(url, "&", 1)
    return F.replace(
        F.replace(base_url, F.lit("ID"), F.lit("id")), F.lit("/m/"), F.lit("/")
    )
