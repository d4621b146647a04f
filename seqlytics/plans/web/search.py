"""Parse search result pages and analyse ranking factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions import html
from seqlytics.functions.numeric import pearson
from seqlytics.functions.text import substring_count
from seqlytics.functions.urls import url_parameter
from seqlytics.plans.web.fetches import get_successful_fetches, parse_fetches
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.tables import read_table

# CSS class for each rich result type.
RICH_RESULTS = {"snippets": "snippet", "reviews": "review", "questions": "qa"}
TEXT_FIELDS = ("title", "description", "link")


def _extract_page_results(page: html.Element) -> list[dict]:
    return [
        {
            "title": html.extract_text(result.find("h3")),
            "description": html.extract_text(result.find("span", "st")),
            "link": next((anchor.get("href") for anchor in result.find_all("a")), ""),
            **{
                name: len(list(result.find_all("div", css_class)))
                for name, css_class in RICH_RESULTS.items()
            },
        }
        for result in page.find_all("div", "g")
    ]


def parse_results(pages: DataFrame) -> DataFrame:
    """Parse search pages into one row per page and result, with a zero-based rank."""
    fields = [
        *(f"{name}: string" for name in TEXT_FIELDS),
        *(f"{name}: int" for name in RICH_RESULTS),
    ]
    searches = parse_fetches(
        get_successful_fetches(pages, "search"),
        _extract_page_results,
        f"array<struct<{', '.join(fields)}>>",
    )
    ranked = searches.withColumn("search_term", url_parameter("url", "q")).select(
        "*", F.posexplode("page").alias("result_rank", "result")
    )
    return ranked.select("fetch_id", "result_rank", "search_term", "result.*")


def compute_rank_factors(results: DataFrame) -> DataFrame:
    """Compute each factor's total and correlation with rank per page. A negative correlation means better ranking."""
    phrase = F.lower("search_term")
    keywords = {
        "first": F.substring_index(phrase, " ", 1),
        "last": F.substring_index(phrase, " ", -1),
        "phrase": phrase,
    }
    keyword_counts = [
        substring_count(F.lower(field), keyword).alias(f"{field}_{name}")
        for field in TEXT_FIELDS
        for name, keyword in keywords.items()
    ]
    factors = results.select(
        "fetch_id", "result_rank", *keyword_counts, *RICH_RESULTS
    ).unpivot(["fetch_id", "result_rank"], None, "factor", "value")
    return factors.groupBy("fetch_id", "factor").agg(
        F.sum("value").alias("total"),
        pearson("value", "result_rank").alias("correlation"),
    )


def search_results_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the results of all crawled searches with their rank and rich-result counts."""
    return Outputs(spark, out_dir).export(
        "search_results", parse_results(read_table(spark, data_dir, "crawled_pages"))
    )


def search_rank_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how keyword counts and rich results correlate with rank for each search."""
    return compute_rank_factors(
        parse_results(read_table(spark, data_dir, "crawled_pages"))
    )
