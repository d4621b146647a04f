"""Content profiles per reader and title word counts per audience segment for a news site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.arrays import collect_ordered
from seqlytics.functions.text import words
from seqlytics.functions.urls import canonical_article_url
from seqlytics.operators.vocabulary import stop_word_list, without_words
from seqlytics.plans.audience import log
from seqlytics.plans.audience.labels import label_audience
from seqlytics.plans.audience.traffic import read_traffic
from seqlytics.plans.web.articles import read_articles
from seqlytics.session import run_concurrently
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.tables import read_table
from seqlytics.sources.workspace import materialize

NEWS_SITE_ID = 1347


def get_reader_urls(
    hits: DataFrame,
    site: int,
    first_shard: str | None = None,
    last_shard: str | None = None,
) -> DataFrame:
    """Return the distinct article URLs that each reader of a site viewed in a shard range.

    Bots and single-hit Safari cookies are excluded. They are detected from all hits, including those outside the range.
    """
    is_site_bot = log.has_advertiser(site) & log.is_bot()
    suspicious_hits_by_user = hits.filter(log.is_safari() | is_site_bot).groupBy(
        "user_id"
    )
    user_flags = suspicious_hits_by_user.agg(
        ((F.count_if(log.is_safari()) == 1) | F.bool_or(is_site_bot)).alias(
            "unreliable"
        )
    )
    hits_in_range = hits.filter(log.in_shard_range(first_shard, last_shard))
    page_views = (
        hits_in_range.filter(log.has_advertiser(site))
        .select("user_id", "page_url")
        .dropna()
    )
    reliable_views = page_views.join(
        materialize(user_flags.filter("unreliable")), "user_id", "left_anti"
    )
    return reliable_views.select(
        "user_id", canonical_article_url("page_url").alias("url")
    ).distinct()


def build_content_profiles(reader_urls: DataFrame, articles: DataFrame) -> DataFrame:
    """Return each reader's article count and the distinct titles and keywords of their crawled articles.

    To limit skew, the texts are range-partitioned so that a heavy reader's are sorted and concatenated across many
    tasks. Only the final merge of a reader's partial results runs in a single task.
    """
    article_fields = reader_urls.join(articles, "url", "left").unpivot(
        "user_id", ["title", "keywords"], "field", "text"
    )
    text_counts = article_fields.groupBy("user_id", "field", "text").count()
    partitioned = text_counts.repartitionByRange("user_id", "field", "text").withColumn(
        "slice", F.spark_partition_id()
    )

    def concat_ordered(text: Column, order_by: str) -> Column:
        return F.array_join(collect_ordered(F.nullif(text, F.lit("")), order_by), " / ")

    def value_for_field(field: str, col_name: str) -> Column:
        return F.when(F.col("field") == field, F.col(col_name))

    partial_aggregates = partitioned.groupBy("user_id", "field", "slice").agg(
        F.sum("count").alias("count"),
        concat_ordered(F.col("text"), "text").alias("text"),
    )
    return partial_aggregates.groupBy("user_id").agg(
        F.sum(value_for_field("title", "count")).alias("urls"),
        concat_ordered(value_for_field("title", "text"), "slice").alias("titles"),
        concat_ordered(value_for_field("keywords", "text"), "slice").alias("keywords"),
    )


def segments() -> Column:
    """Return an array of a labelled user's segments: their group number, plus 'vip' for VIPs."""
    return F.array_compact(
        F.array(F.col("user_group").cast("string"), F.when(F.col("vip"), "vip"))
    )


def count_title_words(
    reader_urls: DataFrame,
    articles: DataFrame,
    labels: DataFrame,
    stop_words: DataFrame,
) -> DataFrame:
    """Count word occurrences in viewed titles per segment, counting each title once per reader.

    Readers are pre-aggregated by title, so a popular title is tokenised only once per segment.
    """
    reader_titles = (
        reader_urls.join(articles, "url")
        .join(labels, "user_id")
        .select("user_id", "user_group", "vip", "title")
        .distinct()
    )
    title_counts = (
        reader_titles.withColumn("segment", F.explode(segments()))
        .groupBy("segment", "title")
        .count()
    )
    tokens = without_words(
        title_counts.withColumn("word", F.explode(words("title"))), stop_words
    )
    return tokens.groupBy("segment", "word").agg(F.sum("count").alias("occurrences"))


def reader_content_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: int = NEWS_SITE_ID,
    first_shard: str | None = None,
    last_shard: str | None = None,
) -> DataFrame:
    """Write the article URLs that each reader of a site viewed, and build reader profiles from titles and keywords."""
    hits = read_table(spark, data_dir, "ad_log")
    store = Outputs(spark, out_dir)
    reader_urls, articles = run_concurrently(
        spark,
        lambda: store.table(
            f"reader_urls_{site}", get_reader_urls(hits, site, first_shard, last_shard)
        ),
        lambda: materialize(
            read_articles(spark, data_dir).select("url", "title", "keywords")
        ),
    )
    return build_content_profiles(reader_urls, articles)


def segment_reading_words(
    spark: SparkSession,
    data_dir: str,
    site: int = NEWS_SITE_ID,
    stop_words_file: str | None = None,
) -> DataFrame:
    """Count the words in the titles that each audience segment reads, as input for a word cloud."""
    reader_urls, articles, labels = run_concurrently(
        spark,
        lambda: get_reader_urls(read_table(spark, data_dir, "ad_log"), site),
        lambda: materialize(read_articles(spark, data_dir).select("url", "title")),
        lambda: materialize(
            label_audience(read_traffic(spark, data_dir, shops=[site])).select(
                "user_id", "user_group", "vip"
            )
        ),
    )
    return count_title_words(
        reader_urls, articles, labels, stop_word_list(spark, stop_words_file)
    )
