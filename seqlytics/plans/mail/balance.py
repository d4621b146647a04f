"""Resampling of mail sends to correct the class imbalance between opened and unopened mails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.ml.classifiers import class_counts
from seqlytics.ml.oversampling import generate_smote_samples
from seqlytics.operators.sampling import undersample
from seqlytics.plans.mail.features import COUNT_COLUMNS, LABEL, read_sends


def synthetic_minority(
    sends: DataFrame, neighbours: int = 5, seed: int = 0
) -> DataFrame:
    """Generate enough SMOTE samples of the minority class to balance the labels.

    Each sample is interpolated between a real example and one of its nearest neighbours.
    """
    counts = class_counts(sends, LABEL, 2)
    minority_label = counts.index(min(counts))
    vector = F.array(*COUNT_COLUMNS).cast("array<double>")
    points = sends.filter(F.col(LABEL) == minority_label).select(
        F.col("row_id").alias("id"), vector.alias("vector")
    )
    samples = generate_smote_samples(
        points, max(counts) - min(counts), neighbours, seed
    )
    return samples.select(
        "sample_no", F.lit(minority_label).alias(LABEL), *samples.columns[1:]
    )


def mail_undersample(
    spark: SparkSession, data_dir: str, ratio: float = 2.5, seed: int = 0
) -> DataFrame:
    """Keep all opened mails and sample ``ratio`` times as many unopened ones."""
    return undersample(
        read_sends(spark, data_dir).select("row_id", "user_id", LABEL),
        "row_id",
        LABEL,
        ratio,
        seed,
    )


def minority_oversample(
    spark: SparkSession, data_dir: str, neighbours: int = 5, seed: int = 0
) -> DataFrame:
    """Return synthetic minority-class samples that balance the labels without dropping any sends."""
    return synthetic_minority(read_sends(spark, data_dir), neighbours, seed)
