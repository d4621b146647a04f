"""Reader interests on a news site: reader clustering and word counts for a shop's audience segments."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.arrays import array_sum
from seqlytics.functions.text import LETTER_OR_DIGIT
from seqlytics.ml.kmeans import kmeans_sweep, nearest_centre
from seqlytics.ml.matrices import sparse_product
from seqlytics.operators.segmentation import segment
from seqlytics.operators.vocabulary import stop_word_list, without_words
from seqlytics.plans.audience.labels import label_audience
from seqlytics.plans.audience.reading import NEWS_SITE_ID, get_reader_urls, segments
from seqlytics.plans.audience.traffic import DEFAULT_CLIENT_ID, read_traffic
from seqlytics.plans.text.articles import article_weighted_vectors
from seqlytics.plans.text.chinese import read_word_lists
from seqlytics.plans.text.terms import unit_vectors
from seqlytics.plans.web.articles import read_articles
from seqlytics.session import run_concurrently
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.tables import read_table
from seqlytics.sources.workspace import materialize

CONTENT_FIELDS = ["title", "keywords", "description"]
NUM_INTEREST_CLUSTERS = 12
CENTRE_TOLERANCE = 0.018


def compute_reader_vectors(
    urls: DataFrame, article_vectors: DataFrame, size: int
) -> DataFrame:
    """Return each reader's count of ``articles`` that have a vector, and the normalised mean of those vectors."""
    valid_vectors = materialize(
        article_vectors.dropna(subset="vector").select("url", "vector")
    )
    views = materialize(
        urls.join(valid_vectors, "url", "left_semi").withColumn("value", F.lit(1.0))
    )
    vector_sums = sparse_product(views, valid_vectors, "url", "user_id", size)
    reader_vectors = unit_vectors(
        vector_sums, size, "user_id", "vector"
    ).withColumnRenamed("id", "user_id")
    return (
        views.groupBy("user_id")
        .agg(F.count("*").alias("articles"))
        .join(reader_vectors, "user_id")
    )


def assign_interest_clusters(
    readers: DataFrame, k: int = NUM_INTEREST_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Cluster readers with k-means, adding the ``cluster_no``, ``centre`` and ``distance`` of the nearest centre."""
    readers = materialize(readers)
    rounded_vector = F.transform(
        "vector", lambda value: F.rint(value * 1e9) / 1e9
    ).alias("vector")
    points = materialize(
        readers.groupBy(rounded_vector).agg(F.array(F.count("*")).alias("counts"))
    )
    clusters = kmeans_sweep(points, [k], CENTRE_TOLERANCE, seed).select(
        "cluster_no", "centre"
    )
    centres = np.array([centre for _, centre in sorted(clusters.collect())])
    assigned = readers.withColumn("cluster_no", nearest_centre("vector", centres)).join(
        clusters, "cluster_no", "left"
    )
    distance = F.sqrt(
        array_sum(F.zip_with("vector", "centre", lambda x, y: (x - y) ** 2))
    )
    return assigned.select(
        *readers.columns, "cluster_no", "centre", distance.alias("distance")
    )


def count_content_words(
    urls: DataFrame, fields: DataFrame, labels: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Count occurrences and distinct readers by segment, field and word, deduplicating texts per reader."""
    hashed_fields = fields.withColumn("text_id", F.sha2("text", 256))
    tokens = hashed_fields.dropDuplicates(["field", "text_id"]).select(
        "field", "text_id", F.explode("words").alias("word")
    )
    content_words = without_words(
        tokens.filter(F.col("word").rlike(LETTER_OR_DIGIT)), stop_words
    )
    word_counts = materialize(content_words.groupBy("field", "text_id", "word").count())

    segment_views = urls.join(labels, "user_id").select(
        "user_id", "url", F.explode(segments()).alias("segment")
    )
    reader_texts = (
        segment_views.join(hashed_fields, "url")
        .select("segment", "user_id", "field", "text_id")
        .distinct()
    )
    return (
        reader_texts.join(word_counts, ["field", "text_id"])
        .groupBy("segment", "field", "word")
        .agg(
            F.sum("count").alias("occurrences"),
            F.count_distinct("user_id").alias("readers"),
        )
    )


def reader_interest_clusters(
    spark: SparkSession,
    data_dir: str,
    vectors_file: str,
    size: int,
    out_dir: str | None = None,
    site: int = NEWS_SITE_ID,
    k: int = NUM_INTEREST_CLUSTERS,
) -> DataFrame:
    """Cluster a site's readers by the pre-trained word vectors of the articles they viewed; write the assignments."""
    urls = get_reader_urls(read_table(spark, data_dir, "ad_log"), site)
    readers = compute_reader_vectors(
        urls, article_weighted_vectors(spark, data_dir, vectors_file, size), size
    )
    return Outputs(spark, out_dir).table(
        f"reader_clusters_{site}", assign_interest_clusters(readers, k)
    )


def segment_content_words(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    client: int = DEFAULT_CLIENT_ID,
    site: int = NEWS_SITE_ID,
    stop_words_file: str | None = None,
) -> DataFrame:
    """Write tokenized article titles, keywords and descriptions, and count the words read by a client's segments."""

    def write_tokenized_fields() -> DataFrame:
        texts = materialize(
            read_articles(spark, data_dir).unpivot(
                "url", CONTENT_FIELDS, "field", "text"
            )
        )
        tokenized = segment(
            texts.withColumn("text", F.lower("text")),
            ["url", "field"],
            *read_word_lists(spark, data_dir),
        )
        return Outputs(spark, out_dir).table(
            "segmented_fields", texts.join(tokenized, ["url", "field"])
        )

    urls, fields, labels = run_concurrently(
        spark,
        lambda: get_reader_urls(read_table(spark, data_dir, "ad_log"), site),
        write_tokenized_fields,
        lambda: materialize(
            label_audience(read_traffic(spark, data_dir, shops=[client]))
        ),
    )
    return count_content_words(
        urls, fields, labels, stop_word_list(spark, stop_words_file)
    )
