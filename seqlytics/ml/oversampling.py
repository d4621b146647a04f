"""Oversampling of minority classes by row duplication or SMOTE interpolation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlytics.functions.numeric import stable_hash, stable_uniform
from seqlytics.ml.classifiers import class_counts
from seqlytics.ml.neighbours import IndexSettings, nearest_neighbours
from seqlytics.operators import ordered
from seqlytics.sources.workspace import materialize


def oversample_minority_classes(
    df: DataFrame, id_column: str, label: str, num_classes: int, seed: int = 0
) -> DataFrame:
    """Duplicate the rows of each class until it is about as large as the majority class."""
    counts = class_counts(df, label, num_classes)
    factor = F.get(F.lit([max(counts) / (count or 1) for count in counts]), label)
    num_copies = F.floor(factor + stable_uniform(seed, id_column)).cast("int")
    return df.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(True), num_copies))
    ).drop("_copy")


def generate_smote_samples(
    points: DataFrame, num_samples: int, num_neighbours: int = 5, seed: int = 0
) -> DataFrame:
    """Generate ``num_samples`` vectors, each interpolated between a point and one of its nearest neighbours.

    Implements SMOTE (Chawla et al., 2002). ``points`` needs ``id`` and ``vector`` columns. Base points are chosen
    round-robin in a random order. The result is empty if there are fewer than two points.
    """
    shuffled = ordered.split_by_range(
        points.withColumn("draw", stable_hash(seed, "id")), [], ["draw", "id"]
    )
    points = materialize(shuffled.add(turn=ordered.row_number()).rows())
    num_points = points.count()
    samples = points.sparkSession.range(
        1, num_samples + 1 if num_points > 1 else 1
    ).select(
        F.col("id").alias("sample_no"),
        (F.pmod(F.col("id") - 1, max(num_points, 1)) + 1).alias("turn"),
        (
            F.pmod(
                stable_hash(seed + 1, "id"), max(1, min(num_neighbours, num_points - 1))
            )
            + 1
        ).alias("neighbour_rank"),
        stable_uniform(seed + 2, "id").alias("fraction"),
    )
    neighbour_vectors = points.select(
        F.col("id").alias("neighbour_id"), F.col("vector").alias("far_end")
    )
    nearest = nearest_neighbours(
        points, num_neighbours, settings=IndexSettings(seed=seed)
    )
    pairs = nearest.join(points, "id").join(neighbour_vectors, "neighbour_id")
    features = F.zip_with(
        "vector",
        "far_end",
        lambda base, neighbour: base + F.col("fraction") * (neighbour - base),
    )
    return samples.join(pairs, ["turn", "neighbour_rank"]).select(
        "sample_no",
        F.col("id").alias("base_id"),
        "neighbour_id",
        "fraction",
        features.alias("features"),
    )
