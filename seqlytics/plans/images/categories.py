"""Classify product photos by category.

The product is first segmented from the background and clutter. Its silhouette, normalised for position and scale,
and its hue histogram then feed a softmax regression, which is regularised to avoid overfitting to noisy labels.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.ml.classifiers import most_likely_class
from seqlytics.operators.bounded import to_arrow_lists, collect_at_most
from seqlytics.operators.parallelism import shuffle_partition_count
from seqlytics.operators.sampling import split_labelled
from seqlytics.plans.images.photos import (
    IMAGE_SIZE,
    compute_area_weights,
    to_image_array,
    write_tensors,
)
from seqlytics.session import run_concurrently
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.tables import read_table
from seqlytics.sources.workspace import materialize

MAX_CATEGORIES = 5000
VALIDATION_FRACTION = 0.2

_SILHOUETTE_SIZE = 7
_HUE_BINS = 18


def compute_product_mask(picture: np.ndarray) -> np.ndarray:
    """Return a mask of pixels within a threshold of the product colour and closer to it than to the background.

    Each row's background is estimated from its left and right borders. The product colour is the median of the
    most salient pixels, with salience weighted towards the centre.
    """
    side = len(picture)
    border_width = max(1, side // 16)
    centre_dist_sq = np.linspace(-1, 1, side) ** 2
    background = np.median(
        np.hstack([picture[:, :border_width], picture[:, -border_width:]]),
        axis=1,
        keepdims=True,
    )
    background_dist = np.linalg.norm(picture - background, axis=2)
    salience = np.minimum(background_dist, 0.2) * np.exp(
        -centre_dist_sq[:, None] - centre_dist_sq
    )
    product_dist = np.linalg.norm(
        picture - np.median(picture[salience >= np.quantile(salience, 0.95)], axis=0),
        axis=2,
    )
    return product_dist <= np.minimum(background_dist, max(0.3, product_dist.min()))


def photo_features(picture: np.ndarray) -> np.ndarray:
    """Return the product's centred, downsampled silhouette concatenated with its hue histogram."""
    mask = compute_product_mask(picture)
    coords = np.argwhere(mask if mask.any() else ~mask) + 0.5
    crop_radius = 1.7 * np.sqrt(coords.var(axis=0).sum()) + 0.5
    row_weights, col_weights = (
        compute_area_weights(
            centre - crop_radius, centre + crop_radius, len(mask), _SILHOUETTE_SIZE
        )
        for centre in coords.mean(axis=0)
    )

    # Project each pixel onto the complex plane, where its angle is the hue and its magnitude is the chroma.
    hue_vectors = picture[mask] @ np.exp(2j * np.pi * np.arange(3) / 3)
    bin_weights = np.exp(
        6
        * (
            np.cos(
                np.angle(hue_vectors)[:, None]
                - 2 * np.pi * np.arange(_HUE_BINS) / _HUE_BINS
            )
            - 1
        )
    )
    hue_histogram = (
        np.minimum(5 * np.abs(hue_vectors), 1) @ bin_weights / max(len(hue_vectors), 1)
    )
    return np.append(row_weights @ mask @ col_weights.T, hue_histogram)


def _extract_image_features(pixels_col: str) -> Column:
    def extract(tensors: pa.Array) -> pa.Array:
        return to_arrow_lists(
            np.array(list(map(photo_features, to_image_array(tensors))))
        )

    return F.arrow_udf(extract, "array<double>")(pixels_col)


def predict_categories(
    tensors: DataFrame, reg_param: float = 0.03, seed: int = 0
) -> DataFrame:
    """Split the readable stored tensors, stratified by category, and predict each one's most likely trained class."""
    readable_df = tensors.filter("part != 'unreadable'")
    features_df = materialize(
        readable_df.select(
            "photo_id",
            "file_name",
            "category",
            _extract_image_features("pixels").alias("inputs"),
        )
    )
    split_df = split_labelled(
        features_df, "photo_id", "category", {"validation": VALIDATION_FRACTION}, seed
    )
    examples = split_df.withColumn("features", array_to_vector("inputs"))
    train_df = examples.filter("split = 'train'")
    train_categories = sorted(
        category
        for (category,) in collect_at_most(
            train_df.select("category").distinct(), MAX_CATEGORIES, "categories"
        )
    )
    categories = F.lit(train_categories).cast("array<int>")
    probabilities = F.lit([1.0] * len(train_categories)).cast("array<double>")
    if len(train_categories) > 1:
        estimator = LogisticRegression(
            family="multinomial", regParam=reg_param, maxIter=25
        )
        model = estimator.fit(
            train_df.withColumn(
                "label", F.array_position(categories, F.col("category")) - 1
            )
        )
        examples = model.transform(examples)
        probabilities = vector_to_array("probability")
    prediction_cols = F.get(categories, most_likely_class(probabilities)).alias(
        "predicted"
    ), F.array_max(probabilities).alias("probability")
    return examples.select(
        "photo_id", "file_name", "category", "split", *prediction_cols
    )


def product_category_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    side: int = IMAGE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Train a classifier on the stored tensors, and write per-split accuracy and predictions for unlabelled photos."""
    out = Outputs(spark, out_dir)
    photos = read_table(spark, data_dir, "product_photos").repartition(
        shuffle_partition_count(spark), "photo_id"
    )
    predictions = out.table(
        "predictions", predict_categories(write_tensors(photos, out, side), seed=seed)
    )
    accuracy = F.avg((F.col("predicted") == F.col("category")).cast("int")).alias(
        "accuracy"
    )
    unlabelled_df = predictions.filter("split = 'predict'").selectExpr(
        "photo_id", "file_name", "predicted AS category"
    )
    run_concurrently(
        spark,
        lambda: out.csv(
            "accuracy",
            predictions.filter("split != 'predict'").groupBy("split").agg(accuracy),
        ),
        lambda: out.csv("predicted_categories", unlabelled_df),
    )
    return predictions.drop("file_name")
