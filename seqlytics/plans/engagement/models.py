"""Train one class-weighted classifier per engagement type, using either contextual or text features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.numeric import flag
from seqlytics.ml.classifiers import to_feature_vector, fit_classifier, signed_log
from seqlytics.ml.embeddings import train_word_vectors, with_text_vector
from seqlytics.ml.metrics import binary_classification_report
from seqlytics.operators.sampling import stratified_split
from seqlytics.plans.engagement.features import (
    TARGETS,
    ID_COLUMNS,
    LIST_SEPARATOR,
    MEDIA_TYPES,
    parse_posts,
    build_post_features,
)
from seqlytics.session import map_concurrently, run_concurrently
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.tables import read_table
from seqlytics.sources.workspace import materialize

TEST_FRACTION = 0.33

# Maps each embedding column to its source list field and embedding dimension.
TEXT_VECTORS = {"text_vector": ("tokens", 10), "hashtag_vector": ("hashtags", 5)}


def score_targets(posts: DataFrame, seed: int = 0) -> DataFrame:
    """Fit one classifier per target on materialized posts with ``features``, adding ``split`` and ``probabilities``."""
    split_df = stratified_split(
        posts, "line_id", ["source_file"], {"test": TEST_FRACTION}, seed
    )
    is_scoring = F.col("source_file") == "scoring"
    examples = split_df.withColumn(
        "split", F.when(is_scoring, "predict").otherwise(F.col("split"))
    )
    train_df = examples.filter(F.col("split") == "train")
    classifiers = map_concurrently(
        posts.sparkSession,
        lambda target: fit_classifier(
            LogisticRegression(regParam=0.01, maxIter=30),
            train_df,
            target,
            balanced=True,
        ),
        TARGETS,
    )
    scored_df = examples
    for target, classifier in zip(TARGETS, classifiers):
        scored_df = classifier.score_positive(scored_df, f"{target}_probability")
    return scored_df.select(
        *examples.drop("features").columns,
        F.array(*(f"{target}_probability" for target in TARGETS)).alias(
            "probabilities"
        ),
    )


def unpivot_targets(scored_df: DataFrame) -> DataFrame:
    """Unpivot to one row per line and target, with its label, probability and prediction."""
    target_scores = F.arrays_zip(
        F.lit(TARGETS).alias("goal"),
        F.array(*TARGETS).alias("outcome"),
        F.col("probabilities").alias("probability"),
    )
    return scored_df.select(*ID_COLUMNS, "split", F.inline(target_scores)).withColumn(
        "predicted", flag(F.col("probability") >= 0.5)
    )


def predict_from_context(lines: DataFrame, seed: int = 0) -> DataFrame:
    """Score every valid line using its media, link, domain and author/reader follower features."""
    features = build_post_features(lines)
    feature_cols = [
        signed_log(name) for name in features.drop(*ID_COLUMNS, *TARGETS).columns
    ]
    return score_targets(
        materialize(
            features.select(
                *ID_COLUMNS, *TARGETS, to_feature_vector(feature_cols).alias("features")
            )
        ),
        seed,
    )


def predict_from_text(lines: DataFrame, out: Outputs, seed: int = 0) -> DataFrame:
    """Fit and save token and hashtag embeddings on the training lines, then score every line using the saved ones."""
    array_cols = {
        field: F.array_remove(F.split(field, LIST_SEPARATOR), "")
        for field, _ in TEXT_VECTORS.values()
    }
    posts = materialize(
        parse_posts(lines)
        .withColumns(array_cols)
        .select(*ID_COLUMNS, *TARGETS, *MEDIA_TYPES, *array_cols)
    )
    training_df = posts.filter(F.col("source_file") == "training")

    def train_and_embed(output_col: str) -> DataFrame:
        field, size = TEXT_VECTORS[output_col]
        word_vectors = train_word_vectors(
            training_df.select(F.col(field).alias("words")),
            size,
            spare=size,
            passes=4,
            seed=seed,
        )
        saved_vectors = out.table(f"{field}_model", word_vectors)
        return with_text_vector(
            posts.select("line_id", field), field, saved_vectors, size, output_col
        ).drop(field)

    text_df, hashtag_df = map_concurrently(out.spark, train_and_embed, TEXT_VECTORS)
    embeddings_df = out.table(
        "vector_features",
        posts.drop(*array_cols).join(text_df, "line_id").join(hashtag_df, "line_id"),
    )
    features = array_to_vector(
        F.concat(*TEXT_VECTORS, F.array(*MEDIA_TYPES).cast("array<double>"))
    )
    return score_targets(embeddings_df.withColumn("features", features), seed)


def _export_predictions(predictions: DataFrame, out: Outputs) -> None:
    scoring_df = predictions.filter(F.col("split") == "predict").select(
        "goal", "post_id", "reader_id", "predicted"
    )
    out.csv("predictions", scoring_df, header=False, partition_by=["goal"])


def engagement_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write each target's predictions for the scoring lines, with its class weight and test confusion matrix."""
    out = Outputs(spark, out_dir)
    predictions = out.table(
        "scores",
        unpivot_targets(
            predict_from_context(read_table(spark, data_dir, "post_lines"), seed)
        ),
    )
    class_weight = F.try_divide(
        F.count_if(F.col("outcome") == 0), F.sum("outcome")
    ).alias("class_weight")
    weights = (
        predictions.filter(F.col("split") == "train").groupBy("goal").agg(class_weight)
    )
    report = binary_classification_report(
        predictions.filter(F.col("split") == "test"), "outcome", "predicted", ["goal"]
    )
    run_concurrently(
        spark,
        lambda: out.csv("test_report", weights.join(report, "goal", "full")),
        lambda: _export_predictions(predictions, out),
    )
    return predictions.select(
        "line_id", "goal", "outcome", "split", "probability", "predicted"
    )


def engagement_text_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write each target's text-based predictions for the scoring lines, along with the embeddings used."""
    out = Outputs(spark, out_dir)
    scored_df = out.table(
        "scores",
        predict_from_text(read_table(spark, data_dir, "post_lines"), out, seed),
    )
    _export_predictions(unpivot_targets(scored_df), out)
    return scored_df.select("line_id", "split", *TEXT_VECTORS, "probabilities")
