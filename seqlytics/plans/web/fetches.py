"""Filter, deduplicate and parse crawled page fetches."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlytics.functions import html
from seqlytics.operators.ranking import first_per_group


def get_successful_fetches(pages: DataFrame, page_kind: str) -> DataFrame:
    """Return the fetches of ``page_kind`` with HTTP status 200 and non-null HTML."""
    return pages.filter(
        (F.col("page_kind") == page_kind)
        & (F.col("http_status") == 200)
        & F.isnotnull("html")
    )


def get_latest_fetches(pages: DataFrame, page_kind: str) -> DataFrame:
    """Return the latest successful fetch of each URL, so that stale copies are never parsed."""
    return first_per_group(
        get_successful_fetches(pages, page_kind),
        ["url"],
        [F.desc("fetched_at"), F.desc("fetch_id")],
    )


def parse_fetches(
    fetches: DataFrame, parse_page: Callable[[html.Element], Any], result_type: str
) -> DataFrame:
    """Apply ``parse_page`` to each fetch's HTML and return ``url``, ``fetch_id`` and the result as ``page``."""
    return fetches.select(
        "url", "fetch_id", html.extract("html", parse_page, result_type).alias("page")
    )
