"""Predict review ratings with a recurrent neural network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.parsing import once
from seqlytics.functions.text import words
from seqlytics.ml.classifiers import most_likely_class
from seqlytics.ml.local_sgd import Schedule, read_weights, write_losses, write_weights
from seqlytics.ml.metrics import class_report
from seqlytics.ml.sequence_models import (
    classify_segments,
    init_network_weights,
    fit_segment_classifier,
)
from seqlytics.operators.bounded import collect_at_most
from seqlytics.operators.parallelism import shuffle_partition_count
from seqlytics.operators.sampling import split_labelled
from seqlytics.plans.text.reviews import MAX_RATINGS, TOKEN_PATTERN
from seqlytics.session import run_concurrently
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.tables import read_table
from seqlytics.sources.workspace import materialize_all

SEGMENT_WORDS = 48
NUM_HASH_BUCKETS = 2**13


def build_review_segments(
    reviews: DataFrame,
    token_ids: int = NUM_HASH_BUCKETS,
    segment_words: int = SEGMENT_WORDS,
) -> DataFrame:
    """Split each review's word and punctuation tokens into segments of token ids.

    Tokens are hashed into ``token_ids`` buckets, which keeps the model size fixed.
    """
    hashed_ids = F.transform(
        words("text", TOKEN_PATTERN),
        lambda token: F.pmod(F.xxhash64(token), token_ids).cast("int"),
    )
    segment_starts = F.sequence(
        F.lit(1), F.greatest(F.size("ids"), F.lit(1)), F.lit(segment_words)
    )
    segments = F.transform(
        segment_starts, lambda start: F.slice("ids", start, segment_words)
    )
    repartitioned = reviews.repartition(
        shuffle_partition_count(reviews.sparkSession), "doc_id"
    )
    encoded = repartitioned.select("doc_id", once(hashed_ids).alias("ids")).filter(
        F.size("ids") > 0
    )
    return encoded.select(
        "doc_id", F.posexplode_outer(segments).alias("segment_no", "sequence")
    )


def _read_ratings(model_store: Outputs) -> list[int]:
    """Read a saved model's rating values, in class index order."""
    rows = collect_at_most(
        model_store.read_csv("ratings", "rating int"), MAX_RATINGS, "different ratings"
    )
    return sorted(row.rating for row in rows)


def review_recurrent_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    units: int = 16,
    layers: int = 1,
    token_ids: int = NUM_HASH_BUCKETS,
    segment_words: int = SEGMENT_WORDS,
    max_epochs: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Predict each review's rating from its full text using learned embeddings and LSTMs.

    ``probabilities`` is ordered by the training set's ratings, ascending. A review with no tokens gets the lowest
    rating, and predictions are null if the training set has no ratings. The model, loss history, validation metrics
    and predicted ratings of unlabelled reviews are saved. To skip training, set ``model_dir`` to the ``out_dir`` of
    a previous training run.
    """
    out = Outputs(spark, out_dir)
    reviews = read_table(spark, data_dir, "documents")
    model_store = Outputs(spark, model_dir) if model_dir else out
    weights = read_weights(model_store) if model_dir else None
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS rating"
    )
    segments, review_ratings = materialize_all(
        build_review_segments(
            reviews, len(weights["embedding"]) if weights else token_ids, segment_words
        ),
        reviews.select("doc_id").join(labels, "doc_id", "left"),
    )
    splits = split_labelled(
        review_ratings, "doc_id", "rating", {"validation": 0.2}, seed
    )
    if not weights:
        out.csv("ratings", splits.filter("split = 'train'").select("rating").distinct())
    ratings = _read_ratings(model_store)
    classes = F.lit(ratings).cast("array<int>")
    if not weights:
        labelled = splits.withColumn(
            "label", (F.array_position(classes, F.col("rating")) - 1).cast("int")
        )
        initial_weights = init_network_weights(
            units, [units] * layers, max(len(ratings), 1), token_ids, seed
        )
        schedule = Schedule(max_epochs, dropout=0.3, minibatch=64, seed=seed)
        weights, loss_history = fit_segment_classifier(
            segments, labelled, "doc_id", initial_weights, schedule
        )
        run_concurrently(
            spark,
            lambda: write_weights(out, weights),
            lambda: write_losses(out, loss_history),
        )

    classified = classify_segments(segments, splits, "doc_id", weights)
    predicted_rating = F.get(classes, most_likely_class("probabilities"))
    predictions = out.table(
        "predictions", classified.withColumn("predicted", predicted_rating)
    )
    validation, unlabelled = (
        predictions.filter(F.col("split") == name) for name in ("validation", "predict")
    )
    out.csv("predicted_ratings", unlabelled.select("doc_id", "predicted"))
    if ratings:
        out.csv(
            "validation_report",
            class_report(validation, "rating", "predicted", ratings),
        )
    return predictions
