"""Models that predict hypotension at the next blood pressure measurement."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.numeric import flag, ratio_or_zero, spread
from seqlytics.ml.classifiers import to_feature_vector, fit_classifier
from seqlytics.ml.discriminant import ClassMoments, confusion_counts
from seqlytics.ml.logistic import fit_per_group, predict_group_probability
from seqlytics.ml.metrics import binary_classification_report
from seqlytics.operators import ordered
from seqlytics.operators.bounded import create_small_dataframe
from seqlytics.operators.sampling import group_split
from seqlytics.plans.dialysis.ingest import SESSION_KEYS, TIME_COLUMN, readings
from seqlytics.plans.dialysis.signals import (
    HISTORY_LENGTH,
    HYPOTENSION_DROP_THRESHOLD,
    SIGNALS,
    WEARABLE_MEASURES,
    dialysis_measurement_windows,
    join_feeds,
)
from seqlytics.session import map_concurrently, run_concurrently
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.tables import MACHINE_CHANNELS, read_table
from seqlytics.sources.workspace import materialize

WINDOW_COLUMNS = ("patient_id", "session_date", "measure_second", "hypotension")

# A false negative costs more than a false positive, so the ensemble's decision threshold is below 0.5.
ALARM_THRESHOLD = 0.4
HOLDOUT_LAST_DIGITS = (2, 5, 8)
LOW_SYSTOLIC_THRESHOLD = 90

# A sentinel below every valid value lets tree splits isolate missing values.
_MISSING_CHANNEL_SENTINEL = -1e6


def split_patients(windows: DataFrame, seed: int = 0) -> DataFrame:
    """Add a ``split`` column that assigns patients to train, validation and test sets in a 3:2:5 ratio."""
    return group_split(windows, "patient_id", {"test": 0.5, "validation": 0.4}, seed)


def predict_with_ensemble(windows: DataFrame, seed: int = 0) -> DataFrame:
    """Split by patient and score all materialized windows by averaging a logistic regression and a random forest."""
    examples = split_patients(windows, seed)
    examples = materialize(
        examples.select(
            *WINDOW_COLUMNS,
            "split",
            array_to_vector(F.flatten("history")).alias("features"),
        )
    )
    linear, forest = map_concurrently(
        windows.sparkSession,
        lambda estimator: fit_classifier(
            estimator,
            examples.filter(F.col("split") == "train"),
            "hypotension",
            balanced=True,
        ),
        [
            LogisticRegression(regParam=0.01, maxIter=30),
            RandomForestClassifier(
                numTrees=60, maxDepth=5, minInstancesPerNode=10, seed=seed
            ),
        ],
    )
    scored = forest.score_positive(
        linear.score_positive(examples, "probability_a"), "probability_b"
    ).drop("features")
    probability = (F.col("probability_a") + F.col("probability_b")) / 2
    return scored.withColumns(
        {"probability": probability, "predicted": flag(probability >= ALARM_THRESHOLD)}
    )


def predict_per_reading(
    records: DataFrame, outcome: str = "fall", seed: int = 0
) -> DataFrame:
    """Score every machine reading between two measurements with gradient-boosted trees over all channels.

    ``outcome`` selects the label: 'fall' for a drop in systolic pressure at the next measurement, or 'low' for
    a low absolute value at that measurement. 20% of the patients are held out for testing.
    """
    label_conditions = {
        "fall": F.col("previous_systole") - F.col("systole")
        >= HYPOTENSION_DROP_THRESHOLD,
        "low": F.col("systole") < LOW_SYSTOLIC_THRESHOLD,
    }
    features = to_feature_vector(
        ["previous_systole", *MACHINE_CHANNELS, *WEARABLE_MEASURES],
        missing=_MISSING_CHANNEL_SENTINEL,
    )
    joined = join_feeds(
        materialize(readings(records, MACHINE_CHANNELS)), MACHINE_CHANNELS
    )
    valid_readings = materialize(joined.dropna(subset=["systole", "previous_systole"]))
    examples = group_split(valid_readings, "patient_id", {"test": 0.2}, seed).select(
        *SESSION_KEYS,
        TIME_COLUMN,
        flag(label_conditions[outcome]).alias("hypotension"),
        "split",
        features.alias("features"),
    )
    estimator = GBTClassifier(
        maxIter=10, maxDepth=3, stepSize=0.3, minInstancesPerNode=20, seed=seed
    )
    classifier = fit_classifier(
        estimator,
        examples.filter(F.col("split") == "train"),
        "hypotension",
        balanced=True,
    )
    return (
        classifier.score_positive(examples)
        .withColumn("predicted", flag(F.col("probability") >= 0.5))
        .drop("features")
    )


def predict_per_patient(windows: DataFrame) -> DataFrame:
    """Hold out about 30% of each patient's windows and score them with a model fitted on that patient's other ones."""
    latest_signals = windows.select(
        *WINDOW_COLUMNS, F.element_at("history", -1).alias("signals")
    )
    by_label = ordered.split_by_range(
        latest_signals,
        ["patient_id", "hypotension"],
        ["session_date", "measure_second"],
    )
    numbered = by_label.add(number=ordered.row_number()).rows()
    with_holdout = numbered.withColumn(
        "held_out", (F.col("number") % 10).isin(*HOLDOUT_LAST_DIGITS)
    )

    train_signals = [
        F.when(~F.col("held_out"), F.get("signals", index))
        for index in range(len(SIGNALS))
    ]
    patient_stats = with_holdout.groupBy("patient_id").agg(
        F.array(
            *(
                F.struct(F.avg(value).alias("mean"), spread(value).alias("spread"))
                for value in train_signals
            )
        ).alias("scales"),
        F.least(*(F.count_if(F.col("hypotension") == label) for label in (0, 1))).alias(
            "rarer_label"
        ),
    )
    z_scores = F.zip_with(
        "signals",
        "scales",
        lambda value, scale: ratio_or_zero(value - scale["mean"], scale["spread"]),
    )
    examples = materialize(
        with_holdout.join(
            materialize(patient_stats.filter(F.col("rarer_label") >= 2)), "patient_id"
        ).select(
            *WINDOW_COLUMNS,
            "held_out",
            z_scores.alias("inputs"),
            F.col("hypotension").alias("label"),
        )
    )
    models = materialize(
        fit_per_group(examples.filter(~F.col("held_out")), "patient_id", len(SIGNALS))
    )
    scored = (
        examples.filter("held_out")
        .join(models, "patient_id")
        .select(*WINDOW_COLUMNS, predict_group_probability().alias("probability"))
    )
    return scored.withColumn("predicted", flag(F.col("probability") >= 0.5))


def run_forward_selection(
    windows: DataFrame, signal_count: int = 4, seed: int = 0
) -> DataFrame:
    """Greedily add the signal whose linear discriminant has the best F1 on a held-out half of the patients."""
    with_split = group_split(windows, "patient_id", {"validation": 0.5}, seed)
    examples = with_split.select(
        "split",
        F.flatten("history").alias("inputs"),
        F.col("hypotension").alias("label"),
    )
    moments = ClassMoments.of(
        examples.filter(F.col("split") == "train"), HISTORY_LENGTH * len(SIGNALS)
    )

    def fit_discriminant(signals: list[str]) -> np.ndarray:
        return moments.discriminant(
            [
                index
                for index, signal in enumerate(SIGNALS * HISTORY_LENGTH)
                if signal in signals
            ]
        )

    selected, report = [], []
    for round_no in range(1, signal_count + 1):
        candidates = sorted(set(SIGNALS) - set(selected))
        candidate_counts = confusion_counts(
            examples.filter(F.col("split") == "validation"),
            [fit_discriminant([*selected, signal]) for signal in candidates],
        )
        f1_scores = [
            2 * tp / (2 * tp + fp + fn or 1) for tp, fp, fn, _ in candidate_counts
        ]
        selected.append(candidates[f1_scores.index(max(f1_scores))])
        report += [
            (round_no, signal, *counts, f1, signal == selected[-1])
            for signal, counts, f1 in zip(candidates, candidate_counts, f1_scores)
        ]
    schema = "round_no int, signal_name string, tp bigint, fp bigint, fn bigint, tn bigint, f1 double, chosen boolean"
    return create_small_dataframe(windows.sparkSession, report, schema)


def hypotension_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Predict hypotension for unseen patients, and write the test set metrics and misclassified test windows."""
    windows = materialize(dialysis_measurement_windows(spark, data_dir))
    store = Outputs(spark, out_dir)
    predictions = store.table("predictions", predict_with_ensemble(windows, seed))
    test = predictions.filter(F.col("split") == "test")
    misclassified = test.filter(F.col("predicted") != F.col("hypotension")).join(
        windows, list(WINDOW_COLUMNS)
    )
    run_concurrently(
        spark,
        lambda: store.csv(
            "test_report",
            binary_classification_report(test, "hypotension", "predicted"),
        ),
        lambda: store.json("misclassified", misclassified),
    )
    return predictions


def hypotension_machine_model(
    spark: SparkSession, data_dir: str, outcome: str = "fall", seed: int = 0
) -> DataFrame:
    """Predict hypotension at every machine reading, without waiting for a full window."""
    return predict_per_reading(
        read_table(spark, data_dir, "dialysis_records"), outcome, seed
    )


def hypotension_patient_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per patient, since the early signs of hypotension vary between patients."""
    return predict_per_patient(dialysis_measurement_windows(spark, data_dir))


def hypotension_forward_selection(
    spark: SparkSession, data_dir: str, signal_count: int = 4, seed: int = 0
) -> DataFrame:
    """Select the ``signal_count`` signals that best predict hypotension, using forward selection."""
    return run_forward_selection(
        materialize(dialysis_measurement_windows(spark, data_dir)), signal_count, seed
    )
