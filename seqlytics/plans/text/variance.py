"""PCA explained variance, for choosing the number of principal components for a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.ml.pca import explained_variance
from seqlytics.operators.vocabulary import stop_word_list
from seqlytics.plans.bank.components import tokenize_locations, count_words
from seqlytics.plans.text.articles import read_article_texts, score_matrix
from seqlytics.session import run_concurrently
from seqlytics.sources.tables import read_table


def text_explained_variance(
    spark: SparkSession,
    data_dir: str,
    location_components: int = 10,
    article_components: int = 50,
) -> DataFrame:
    """Report the explained variance per principal component for the location and article corpora."""

    def compute_location_variance() -> DataFrame:
        locations, tokens = tokenize_locations(
            read_table(spark, data_dir, "bank_journey")
        )
        return explained_variance(locations, count_words(tokens), location_components)

    def compute_article_variance() -> DataFrame:
        matrix = score_matrix(
            read_article_texts(spark, data_dir), stop_word_list(spark)
        )
        return explained_variance(*matrix, article_components)

    location_variance, article_variance = run_concurrently(
        spark, compute_location_variance, compute_article_variance
    )
    return location_variance.select(F.lit("location").alias("corpus"), "*").union(
        article_variance.select(F.lit("article"), "*")
    )
