"""Predict hypotension from sequences of readings with an LSTM, and report gradient-based feature importance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.numeric import flag, spread
from seqlytics.ml.local_sgd import EpochLosses, write_losses
from seqlytics.ml.metrics import binary_classification_report
from seqlytics.ml.recurrent import LSTMNetwork, train_network
from seqlytics.operators.scaling import z_score
from seqlytics.plans.dialysis.hypotension import WINDOW_COLUMNS, split_patients
from seqlytics.plans.dialysis.signals import SIGNALS, dialysis_measurement_windows
from seqlytics.session import run_concurrently
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.workspace import materialize


def standardise_history(train_df: DataFrame) -> Column:
    """Z-score each signal in ``history`` using statistics over all training timesteps. Constant signals become 0."""
    timesteps = train_df.select(F.explode("history").alias("entry"))
    signals = [F.col("entry")[i] for i in range(len(SIGNALS))]
    signal_stats = timesteps.agg(
        *(F.struct(F.avg(signal), spread(signal)) for signal in signals)
    ).first()

    def standardise_timestep(timestep: Column) -> Column:
        return F.array(
            *(z_score(timestep[i], *stats) for i, stats in enumerate(signal_stats))
        )

    return F.transform("history", standardise_timestep)


def predict_with_rnn(
    windows: DataFrame, units: int = 12, max_epochs: int = 30, seed: int = 0
) -> tuple[DataFrame, list[EpochLosses]]:
    """Split materialized windows by patient, train an LSTM, and compute predictions and input gradients for all."""
    split_df = materialize(
        split_patients(windows, seed).select(*WINDOW_COLUMNS, "split", "history")
    )
    train_df = split_df.filter("split = 'train'")
    positive_rate = train_df.agg(F.avg("hypotension")).first()[0] or 0.0
    model_output = F.struct(
        F.lit(positive_rate).alias("probability"),
        F.lit([0.0] * len(SIGNALS)).alias("gradients"),
    )
    epoch_losses = []
    if 0 < positive_rate < 1:
        split_df = split_df.withColumn("sequence", standardise_history(train_df))
        # Shuffle across patients so that every batch is a representative sample, which weight averaging relies on.
        shuffle_key = F.xxhash64(*WINDOW_COLUMNS)
        shuffled_df = (
            split_df.filter("split != 'test'")
            .repartition(shuffle_key)
            .sortWithinPartitions(shuffle_key)
        )
        examples = materialize(
            shuffled_df.selectExpr(
                "sequence", "hypotension AS label", "split = 'train' AS is_train"
            )
        )
        network, epoch_losses = train_network(
            examples,
            LSTMNetwork.drawn(len(SIGNALS), units, seed),
            max_epochs,
            seed=seed,
        )
        model_output = network.explain("sequence")
    scored_df = split_df.withColumn("verdict", model_output)
    predicted = flag(F.col("verdict.probability") >= 0.5).alias("predicted")
    return (
        scored_df.select(
            *WINDOW_COLUMNS,
            "split",
            "verdict.probability",
            predicted,
            "verdict.gradients",
        ),
        epoch_losses,
    )


def compute_signal_importance(predictions: DataFrame) -> DataFrame:
    """Return each signal's mean gradient: the change in probability per standard deviation at a single timestep."""
    signal_gradients = F.arrays_zip(
        F.lit(list(SIGNALS)).alias("signal_name"), "gradients"
    )
    return (
        predictions.select(F.inline(signal_gradients))
        .groupBy("signal_name")
        .agg(F.avg("gradients").alias("importance"))
    )


def hypotension_recurrent_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    units: int = 12,
    max_epochs: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Predict hypotension with an LSTM, and write the epoch losses, signal importances and test metrics."""
    out = Outputs(spark, out_dir)
    windows = materialize(dialysis_measurement_windows(spark, data_dir))
    scored_df, epoch_losses = predict_with_rnn(windows, units, max_epochs, seed)
    predictions = out.table("predictions", scored_df)
    train_df, test_df = (
        predictions.filter(F.col("split") == name) for name in ("train", "test")
    )
    run_concurrently(
        spark,
        lambda: write_losses(out, epoch_losses),
        lambda: out.csv("importance", compute_signal_importance(train_df)),
        lambda: out.csv(
            "test_report",
            binary_classification_report(test_df, "hypotension", "predicted"),
        ),
    )
    return predictions
