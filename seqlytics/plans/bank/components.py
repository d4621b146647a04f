"""Reduce the dimensionality of free-text ATM locations and high-cardinality action classes with PCA."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.arrays import collect_ordered
from seqlytics.functions.text import LETTER_OR_DIGIT, words
from seqlytics.ml.pca import with_sparse_components
from seqlytics.plans.bank.features import read_features
from seqlytics.plans.bank.journey import parse_attributes
from seqlytics.sources.tables import read_table
from seqlytics.sources.workspace import materialize

# Generic suffixes that appear in most location names and carry no signal.
LOCATION_STOP_WORDS = ("store", "station")


def tokenize_locations(
    journey: DataFrame, min_doc_freq: float = 0.001, max_doc_freq: float = 0.99
) -> tuple[DataFrame, DataFrame]:
    """Return the ATM locations (``document``, ``uses``) and their in-vocabulary tokens (``word`` at position ``place``).

    The vocabulary keeps non-stop words with a relative document frequency from ``min_doc_freq`` to ``max_doc_freq``.
    Each distinct location is tokenised once and weighted by its usage count.
    """
    location_counts = (
        parse_attributes(journey)
        .groupBy(F.col("atm_location").alias("document"))
        .agg(F.count("atm_location").alias("uses"))
    )
    locations = materialize(location_counts.filter(F.col("uses") > 0))
    total_uses = locations.agg(F.sum("uses")).first()[0] or 1
    tokens = locations.select(
        "*",
        F.posexplode(words("document", LETTER_OR_DIGIT + "{2,}")).alias(
            "place", "word"
        ),
    )
    doc_freqs = (
        tokens.drop("place")
        .distinct()
        .groupBy("word")
        .agg((F.sum("uses") / total_uses).alias("share"))
    )
    vocabulary = doc_freqs.filter(
        F.col("share").between(min_doc_freq, max_doc_freq)
        & ~F.col("word").isin(*LOCATION_STOP_WORDS)
    )
    return locations, tokens.join(materialize(vocabulary), "word", "left_semi")


def count_words(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("document", "word").agg(F.count("*").alias("value"))


def compute_location_components(
    journey: DataFrame, num_components: int = 5
) -> DataFrame:
    """Return each ATM location's usage count, in-vocabulary words and the principal components of its word counts."""
    locations, tokens = tokenize_locations(journey)
    components = with_sparse_components(
        locations, count_words(tokens), num_components, tolerance=1e-4
    )
    location_words = tokens.groupBy("document").agg(
        collect_ordered("word", "place").alias("words")
    )
    return components.join(location_words, "document", "left").select(
        F.col("document").alias("atm_location"),
        "uses",
        F.coalesce("words", F.array()).alias("words"),
        "components",
    )


def compute_action_components(
    features: DataFrame, num_components: int = 4
) -> DataFrame:
    """Return each action class's transaction count and the principal components of its one-hot vector."""
    class_counts = materialize(
        features.groupBy(F.col("action_class").alias("document")).agg(
            F.count("*").alias("uses")
        )
    )
    one_hot_entries = class_counts.select(
        "document", F.col("document").alias("word"), F.lit(1.0).alias("value")
    )
    return with_sparse_components(class_counts, one_hot_entries, num_components).toDF(
        "action_class", "transactions", "components"
    )


def bank_location_components(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Encode ATM locations as ``count`` principal components for use as model features."""
    return compute_location_components(
        read_table(spark, data_dir, "bank_journey"), count
    )


def bank_action_components(
    spark: SparkSession, data_dir: str, count: int = 4
) -> DataFrame:
    """Encode action classes as ``count`` principal components, a compact alternative to one-hot encoding."""
    return compute_action_components(read_features(spark, data_dir), count)
