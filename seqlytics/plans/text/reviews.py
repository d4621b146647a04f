"""Encode reviews as token id sequences and predict their ratings with naive Bayes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.arrays import take_last
from seqlytics.functions.numeric import or_zero
from seqlytics.functions.text import LETTER_OR_DIGIT, words
from seqlytics.ml.classifiers import most_likely_class
from seqlytics.operators.bounded import collect_at_most
from seqlytics.operators.sampling import stratified_split
from seqlytics.operators.vocabulary import build_vocabulary, encode_tokens
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.tables import read_table
from seqlytics.sources.workspace import materialize

# Keep runs of punctuation and emoji as tokens, since they are as informative as a review's words.
TOKEN_PATTERN = rf"{LETTER_OR_DIGIT}+|[^\s\p{{L}}\p{{Nd}}]+"
MAX_RATINGS = 100


def build_token_sequences(
    reviews: DataFrame, labels: DataFrame, out: Outputs
) -> DataFrame:
    """Encode each review's in-vocabulary words as ids, left-truncated to the length of the longest training review.

    ``padding`` is the number of positions needed to reach that length. The labelled reviews form the training set,
    and their vocabulary is written to ``out``.
    """
    training_ids = labels.select("doc_id", F.lit(True).alias("training"))
    flagged_reviews = reviews.join(training_ids, "doc_id", "left").fillna(
        {"training": False}
    )
    tokenized = flagged_reviews.withColumn(
        "tokens", words("text", LETTER_OR_DIGIT + "+")
    )
    indexed_tokens = build_vocabulary(
        tokenized.filter("training"), "tokens", by_frequency=True, first_id=1
    )
    vocabulary = out.table("vocabulary", indexed_tokens)
    max_length = vocabulary.agg(F.max("last_place")).first()[0] or 0
    truncated_ids = take_last("token_ids", max_length)
    encoded = encode_tokens(tokenized, ["doc_id", "training"], "tokens", vocabulary)
    return encoded.withColumns(
        {"token_ids": truncated_ids, "padding": max_length - F.size(truncated_ids)}
    )


def compute_word_log_likelihoods(
    tokens: DataFrame, class_counts: dict[int, int]
) -> DataFrame:
    """Compute the Laplace-smoothed log-likelihood of each ``word`` in the labelled ``tokens`` for each rating.

    Ratings are weighted equally, regardless of their review counts in ``class_counts``. Log-likelihoods are scaled
    by 1e6 and rounded to integers so that their sums do not depend on summation order.
    """
    mean_class_count = sum(class_counts.values()) / len(class_counts)
    weighted_counts = (
        F.count_if(F.col("rating") == rating) * (mean_class_count / class_count)
        for rating, class_count in class_counts.items()
    )
    word_counts = materialize(
        tokens.groupBy("word").agg(F.array(*weighted_counts).alias("counts"))
    )
    smoothed_counts = [
        F.get("counts", class_index) + 1 for class_index in range(len(class_counts))
    ]
    totals = word_counts.agg(*map(F.sum, smoothed_counts)).first()
    log_likelihoods = (
        F.rint(1e6 * F.log(count / total)).cast("bigint")
        for count, total in zip(smoothed_counts, totals)
    )
    return word_counts.select("word", F.array(*log_likelihoods).alias("evidence"))


def predict_ratings(reviews: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """Fit class-weighted naive Bayes on the training split's words and punctuation, and predict all review ratings."""
    labelled = (
        labels.select("doc_id", F.col("quality").alias("rating"))
        .dropna()
        .join(reviews, "doc_id", "left_semi")
    )
    splits = materialize(
        stratified_split(labelled, "doc_id", ["rating"], {"validation": 0.2}, seed)
    )
    train = splits.filter(F.col("split") == "train")
    class_counts = dict(
        sorted(
            collect_at_most(
                train.groupBy("rating").count(), MAX_RATINGS, "different ratings"
            )
        )
    )
    review_splits = (
        reviews.join(splits, "doc_id", "left")
        .select("doc_id", "rating", "split")
        .fillna({"split": "predict"})
    )
    if not class_counts:
        return review_splits.withColumn("predicted", F.lit(None).cast("int"))

    # With a plain explode, Spark would push a non-empty array filter down to the scan and tokenize every text twice.
    word = F.explode_outer(words("text", TOKEN_PATTERN)).alias("word")
    log_likelihoods = compute_word_log_likelihoods(
        reviews.join(train, "doc_id").select("rating", word).dropna(), class_counts
    )
    class_scores = F.array(
        *(
            F.sum(F.get("evidence", class_index))
            for class_index in range(len(class_counts))
        )
    )
    review_scores = (
        reviews.select("doc_id", word)
        .join(log_likelihoods, "word")
        .groupBy("doc_id")
        .agg(class_scores.alias("scores"))
    )
    predicted_rating = F.get(
        F.lit(list(class_counts)), or_zero(most_likely_class("scores"))
    )
    return review_splits.join(review_scores, "doc_id", "left").select(
        *review_splits.columns, predicted_rating.alias("predicted")
    )


def review_token_sequences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode the reviews for a sequence model, and write the vocabulary with its counts."""
    return build_token_sequences(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "labels"),
        Outputs(spark, out_dir),
    )


def review_rating_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Train a bag-of-words rating classifier, and write the predicted rating of each unlabelled review."""
    out = Outputs(spark, out_dir)
    predictions = out.table(
        "predictions",
        predict_ratings(
            read_table(spark, data_dir, "documents"),
            read_table(spark, data_dir, "labels"),
            seed,
        ),
    )
    out.csv(
        "predicted_ratings",
        predictions.filter(F.col("split") == "predict").select("doc_id", "predicted"),
    )
    return predictions
