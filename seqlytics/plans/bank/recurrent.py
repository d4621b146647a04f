"""Classify customer risk from transaction sequences with a recurrent neural network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.arrays import collect_ordered
from seqlytics.functions.numeric import flag, or_zero, integer_divide
from seqlytics.functions.rules import one_hot
from seqlytics.functions.times import SECONDS_PER_DAY
from seqlytics.ml.classifiers import most_likely_class, signed_log
from seqlytics.ml.local_sgd import Schedule, read_weights, write_losses, write_weights
from seqlytics.ml.metrics import class_report, confusion_matrix
from seqlytics.ml.sequence_models import (
    classify_segments,
    init_network_weights,
    fit_segment_classifier,
)
from seqlytics.operators.timeseries import sessionize
from seqlytics.plans.bank import features as bank_features
from seqlytics.plans.bank.model import RISK_LABELS
from seqlytics.plans.bank.sequences import split_actors
from seqlytics.session import run_concurrently
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.workspace import materialize, materialize_all

SEGMENT_STEPS = 32


def build_step_features() -> list[Column]:
    """Return the feature columns for one transaction, scaled to roughly [-1, 1].

    The scaling factors are constants, so a saved network needs no fitted scaler.
    """
    amount, gap = F.col("amount"), F.col("gap")
    feature_columns = [
        signed_log(amount / bank_features.BANKNOTE_DENOMINATION) / 2,
        signed_log(gap / 3600) / 3,
        flag(F.col("step_no") == 1),
        flag(amount % bank_features.BANKNOTE_DENOMINATION != 0),
        *map(
            F.col,
            (
                "cash_flow",
                "is_cross_bank",
                "is_self_transfer",
                "is_exchange",
                "is_weekend",
            ),
        ),
        *one_hot("period_of_day", range(4)),
        *one_hot("location_class", ("online", *bank_features.LOCATION_CLASSES)),
        *one_hot("action_class", bank_features.ACTION_CLASSES),
    ]
    return [or_zero(column).cast("float") for column in feature_columns]


def build_history_segments(
    features: DataFrame, segment_steps: int = SEGMENT_STEPS
) -> DataFrame:
    """Split each customer's transactions into time-ordered segments. Expects materialized features.

    No single task has to hold a customer's full history.
    """
    transactions = features.drop("risk_label")
    transactions = transactions.withColumn("tie", F.xxhash64(*transactions.columns))
    steps = sessionize(
        transactions,
        ["actor_id"],
        "action_time",
        ["amount", "cash_flow", "tie"],
        SECONDS_PER_DAY,
    )
    segments = steps.groupBy(
        "actor_id",
        integer_divide(F.col("step_no") - 1, segment_steps).alias("segment_no"),
    )
    return segments.agg(
        collect_ordered(F.array(*build_step_features()), "step_no").alias("sequence")
    )


def bank_recurrent_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    units: int = 16,
    layers: int = 2,
    segment_steps: int = SEGMENT_STEPS,
    max_epochs: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Classify every customer with stacked LSTMs over their full history, and write the test set metrics.

    Training saves the weights and loss history. To skip training and reuse saved weights, set ``model_dir`` to the
    ``out_dir`` of an earlier training run.
    """
    store = Outputs(spark, out_dir)
    features = materialize(bank_features.read_features(spark, data_dir))
    segments, labels = materialize_all(
        build_history_segments(features, segment_steps),
        bank_features.get_actor_labels(features),
    )
    actors = split_actors(labels, seed)
    if model_dir:
        weights = read_weights(Outputs(spark, model_dir))
    else:
        initial_weights = init_network_weights(
            len(build_step_features()), [units] * layers, len(RISK_LABELS), seed=seed
        )
        schedule = Schedule(max_epochs, sweeps=2, dropout=0.3, minibatch=64, seed=seed)
        labelled = actors.withColumnRenamed("actor_label", "label")
        weights, loss_history = fit_segment_classifier(
            segments, labelled, "actor_id", initial_weights, schedule
        )
        run_concurrently(
            spark,
            lambda: write_weights(store, weights),
            lambda: write_losses(store, loss_history),
        )

    scored = classify_segments(segments, actors, "actor_id", weights)
    predictions = store.table(
        "predictions",
        scored.withColumn("predicted_label", most_likely_class("probabilities")),
    )
    test = predictions.filter(F.col("split") == "test")
    run_concurrently(
        spark,
        lambda: store.csv(
            "confusion_matrix", confusion_matrix(test, "actor_label", "predicted_label")
        ),
        lambda: store.csv(
            "class_report",
            class_report(test, "actor_label", "predicted_label", RISK_LABELS),
        ),
    )
    return predictions
