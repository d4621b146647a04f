"""Word segmentation for Chinese product titles and article text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.operators.segmentation import segment
from seqlytics.plans.web.articles import parse_articles
from seqlytics.plans.web.products import parse_products
from seqlytics.sources.files import read_word_list
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.tables import read_table


def read_word_lists(
    spark: SparkSession, data_dir: str, user_words_file: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the user dictionary (words that must not be split) and the general dictionary from ``data_dir``.

    If given, ``user_words_file`` is read instead of the ``user_words`` table.
    """
    user_words = (
        read_word_list(spark, user_words_file)
        if user_words_file
        else read_table(spark, data_dir, "user_words")
    )
    return user_words, read_table(spark, data_dir, "dictionary_words")


def extract_page_texts(pages: DataFrame) -> DataFrame:
    """Extract article bodies and product titles into a single ``text`` column."""
    article_bodies = parse_articles(pages).select(
        "url", F.lit("article").alias("page_kind"), F.col("body_text").alias("text")
    )
    return article_bodies.union(
        parse_products(pages).select("url", F.lit("product"), "title")
    )


def chinese_word_segmentation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    user_words_file: str | None = None,
    learned_length: int = 0,
) -> DataFrame:
    """Segment all pages into words and write the result.

    Set ``learned_length`` to 4 to also merge characters into out-of-vocabulary words.
    """
    texts = extract_page_texts(read_table(spark, data_dir, "crawled_pages"))
    segmented = segment(
        texts,
        ["page_kind", "url"],
        *read_word_lists(spark, data_dir, user_words_file),
        learned_length,
    )
    return Outputs(spark, out_dir).table("segmented_text", segmented)
