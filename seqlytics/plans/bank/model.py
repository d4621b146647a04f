"""Classify customers as normal, alert accounts or suspected money launderers."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.numeric import flag
from seqlytics.functions.rules import one_hot
from seqlytics.functions.times import SECONDS_PER_DAY
from seqlytics.ml.classifiers import (
    Classifier,
    to_feature_vector,
    fit_classifier,
    most_likely_class,
    signed_log,
)
from seqlytics.ml.metrics import class_report, confusion_matrix
from seqlytics.ml.oversampling import oversample_minority_classes
from seqlytics.operators import ordered
from seqlytics.plans.bank import features as bank_features
from seqlytics.plans.bank.sequences import split_actors
from seqlytics.session import map_concurrently, run_concurrently
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.workspace import materialize

RISK_LABELS = (0, 1, 2)


def pool_history_features(features: DataFrame) -> DataFrame:
    """Return each customer's label and a feature vector pooled over that customer's full history only."""
    transactions = features.withColumn(
        "tie", F.xxhash64(*features.drop("risk_label").columns)
    )
    steps = ordered.split_by_range(transactions, ["actor_id"], ["action_time", "tie"])
    steps = steps.add(before=ordered.lag(F.struct("action_time", "cash_flow"))).rows()

    amount = F.col("amount")
    gap = F.col("action_time") - F.col("before.action_time")
    indicators = [
        *map(F.col, ("is_cross_bank", "is_self_transfer", "is_exchange", "is_weekend")),
        *one_hot("period_of_day", range(3)),
        *one_hot("cash_flow", (-1, 1)),
        *one_hot("location_class", ("online", *bank_features.LOCATION_CLASSES)),
        *one_hot("action_class", bank_features.ACTION_CLASSES),
        flag(amount % bank_features.BANKNOTE_DENOMINATION != 0),
        flag(gap <= SECONDS_PER_DAY),
        flag(
            (gap <= SECONDS_PER_DAY)
            & (F.col("before.cash_flow") == 1)
            & (F.col("cash_flow") == -1)
        ),
    ]
    log_features = [signed_log(F.nullifzero(amount)), signed_log(gap)]
    pooled_features = [
        F.log(F.count("*")),
        *map(F.avg, indicators),
        *(
            agg_func(column)
            for column in log_features
            for agg_func in (F.avg, F.stddev_pop, F.min, F.max)
        ),
    ]
    return steps.groupBy("actor_id").agg(
        F.max("risk_label").alias("actor_label"),
        to_feature_vector(pooled_features).alias("features"),
    )


def _predict(classifier: Classifier, actors: DataFrame) -> DataFrame:
    return (
        classifier.score(actors)
        .withColumn("predicted_label", most_likely_class("probabilities"))
        .drop("features")
    )


def select_best_classifier(actors: DataFrame, seed: int = 0) -> Classifier:
    """Fit the candidates on the oversampled training set and return the one with the highest validation macro F1."""
    train = oversample_minority_classes(
        actors.filter(F.col("split") == "train"),
        "actor_id",
        "actor_label",
        len(RISK_LABELS),
        seed + 1,
    )
    validation = actors.filter(F.col("split") == "validation")

    def fit_and_evaluate(estimator) -> tuple[float, Classifier]:
        classifier = fit_classifier(
            estimator, train, "actor_label", classes=len(RISK_LABELS)
        )
        report = class_report(
            _predict(classifier, validation),
            "actor_label",
            "predicted_label",
            RISK_LABELS,
        )
        return report.first()["macro_f1"], classifier

    candidates = [
        LogisticRegression(family="multinomial", regParam=0.02, maxIter=25),
        RandomForestClassifier(
            numTrees=40, maxDepth=6, minInstancesPerNode=20, seed=seed
        ),
    ]
    return max(
        map_concurrently(actors.sparkSession, fit_and_evaluate, candidates),
        key=lambda result: result[0],
    )[1]


def bank_laundering_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Classify every customer, save the best model and write its test set metrics."""
    actor_features = materialize(
        pool_history_features(materialize(bank_features.read_features(spark, data_dir)))
    )
    actors = split_actors(actor_features, seed)
    classifier = select_best_classifier(actors, seed)

    store = Outputs(spark, out_dir)
    predictions = store.table("predictions", _predict(classifier, actors))
    test = predictions.filter(F.col("split") == "test")
    run_concurrently(
        spark,
        lambda: classifier.save(store.path("model")),
        lambda: store.csv(
            "confusion_matrix", confusion_matrix(test, "actor_label", "predicted_label")
        ),
        lambda: store.csv(
            "class_report",
            class_report(test, "actor_label", "predicted_label", RISK_LABELS),
        ),
    )
    return predictions
