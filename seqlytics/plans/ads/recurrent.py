"""LSTM forecasting of an ad's link clicks from its recent daily statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.numeric import finite, or_zero, total
from seqlytics.ml.classifiers import signed_log
from seqlytics.ml.local_sgd import (
    EpochLosses,
    Schedule,
    Weights,
    read_weights,
    train,
    write_losses,
    write_weights,
)
from seqlytics.ml.sequence_models import (
    init_network_weights,
    predict_outputs,
    sequence_loss,
)
from seqlytics.plans.ads.costs import read_statistics
from seqlytics.plans.ads.forecast import (
    MEASURES,
    PAST_DAYS,
    build_daily_windows,
    with_r_squared,
)
from seqlytics.session import run_concurrently
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.workspace import materialize

_KEY_COLS = ["ad_id", "target_date"]
_CLICKS_INDEX = MEASURES.index("link_clicks")


def build_click_sequences(
    statistics: DataFrame, past_days: int = PAST_DAYS
) -> DataFrame:
    """Return each window's mean clicks (``level``), count noise scale (``noise``) and daily features (``sequence``).

    A day's features are its log-transformed measures and its standardised clicks, ``(clicks - level) / noise``. This
    puts small and large ads on the same scale without leaking future data. Missing or infinite measures count as 0.
    """

    def get_measure(day: Column, index: int) -> Column:
        return or_zero(finite(day[index]))

    def build_day_features(day: Column) -> Column:
        log_measures = (
            signed_log(get_measure(day, index)) for index in range(len(MEASURES))
        )
        return F.array(
            *log_measures,
            (get_measure(day, _CLICKS_INDEX) - F.col("level")) / F.col("noise"),
        )

    mean_clicks = (
        total(
            get_measure(F.col("past")[day], _CLICKS_INDEX) for day in range(past_days)
        )
        / past_days
    )
    windows = build_daily_windows(statistics, past_days).withColumn(
        "level", mean_clicks
    )
    return windows.withColumn("noise", F.sqrt(1 + F.abs("level"))).select(
        *_KEY_COLS,
        "split",
        "target",
        "level",
        "noise",
        F.transform("past", build_day_features).alias("sequence"),
    )


def fit_forecaster(
    windows: DataFrame, units: list[int], schedule: Schedule
) -> tuple[Weights, list[EpochLosses]]:
    """Train the network on the next day's scaled residual from ``level``, with early stopping on the validation split."""
    examples = windows.filter("split != 'test' AND target IS NOT NULL").selectExpr(
        *_KEY_COLS,
        "sequence",
        "(target - level) / noise AS label",
        "split = 'train' AS is_train",
        "1D AS weight",
    )
    initial_weights = init_network_weights(
        len(MEASURES) + 1, units, 1, seed=schedule.seed
    )
    return train(examples, _KEY_COLS, sequence_loss, initial_weights, schedule)


def forecast_clicks(windows: DataFrame, weights: Weights) -> DataFrame:
    """Return each window's ``predicted`` clicks, floored at 0. An untrained network predicts ``level``."""
    predicted = (
        F.col("level") + F.col("noise") * predict_outputs(weights, "sequence")[0]
    )
    return windows.select(
        *_KEY_COLS,
        "split",
        "target",
        F.greatest(predicted, F.lit(0.0)).alias("predicted"),
    )


def ad_recurrent_forecast(
    spark: SparkSession,
    statistics_csv: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    past_days: int = PAST_DAYS,
    units: int = 16,
    layers: int = 2,
    max_epochs: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Forecast next-day link clicks per ad with stacked LSTMs, which can model trend and seasonality; add R squared.

    Weights and losses are saved. Pass a previous run's ``out_dir`` as ``model_dir`` to load them and skip training.
    """
    store = Outputs(spark, out_dir)
    windows = materialize(
        build_click_sequences(read_statistics(spark, statistics_csv), past_days)
    )
    if model_dir:
        weights = read_weights(Outputs(spark, model_dir))
    else:
        schedule = Schedule(max_epochs, sweeps=2, rate=0.005, minibatch=64, seed=seed)
        weights, epoch_losses = fit_forecaster(windows, [units] * layers, schedule)
        run_concurrently(
            spark,
            lambda: write_weights(store, weights),
            lambda: write_losses(store, epoch_losses),
        )
    return with_r_squared(store.table("forecast", forecast_clicks(windows, weights)))
