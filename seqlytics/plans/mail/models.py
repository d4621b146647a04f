"""Classifiers that predict mail opens, and a rule-based baseline to compare them against."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.numeric import flag, spread
from seqlytics.ml.classifiers import (
    Classifier,
    to_feature_vector,
    fit_classifier,
    signed_log,
)
from seqlytics.ml.kernel_svm import DEFAULT_NUM_LANDMARKS, fit_kernel_svm
from seqlytics.ml.metrics import binary_classification_report, class_report, roc_auc
from seqlytics.operators.bounded import create_small_dataframe
from seqlytics.operators.sampling import split_labelled, undersample
from seqlytics.operators.scaling import z_score
from seqlytics.plans.mail.features import (
    COUNT_COLUMNS,
    LABEL,
    indicators,
    read_sends,
    build_send_columns,
    build_trend_columns,
)
from seqlytics.session import map_concurrently, run_concurrently
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.tables import MAIL_ACTIVITIES, MAIL_COUNT_COLUMNS
from seqlytics.sources.workspace import materialize

VALIDATION_FRACTION = 0.35
FOREST_LEAF_SIZES = (7, 9, 11, 13, 15, 17)
BOOSTING_LEAF_SIZE = 60
MIN_IMPORTANCE = 0.005


def _build_random_forest(
    min_leaf_size: int, num_trees: int, seed: int
) -> RandomForestClassifier:
    return RandomForestClassifier(
        numTrees=num_trees, maxDepth=7, minInstancesPerNode=min_leaf_size, seed=seed
    )


def split_examples(sends: DataFrame, seed: int = 0) -> DataFrame:
    """Materialize ``features`` and a ``split`` for every send. Missing values are filled with -1, below all real ones.

    Counts are log-scaled, which does not affect tree models but is needed by the others. The transform is
    element-wise, so it does not depend on any other row.
    """
    features = [
        *map(signed_log, [*COUNT_COLUMNS, *build_send_columns(sends).values()]),
        *indicators(),
    ]
    split_df = split_labelled(
        sends, "row_id", LABEL, {"validation": VALIDATION_FRACTION}, seed
    )
    return materialize(
        split_df.select(
            "row_id",
            LABEL,
            "split",
            to_feature_vector(features, missing=-1.0).alias("features"),
        )
    )


def _predict(classifier: Classifier, examples: DataFrame) -> DataFrame:
    return (
        classifier.score_positive(examples)
        .withColumn("predicted", flag(F.col("probability") >= 0.5))
        .drop("features")
    )


def predict_with_forest(sends: DataFrame, seed: int = 0) -> DataFrame:
    """Score every send with a random forest fitted on the training split."""
    examples = split_examples(sends, seed)
    return _predict(
        fit_classifier(
            _build_random_forest(15, 30, seed),
            examples.filter(F.col("split") == "train"),
            LABEL,
        ),
        examples,
    )


def standardise_counts(sends: DataFrame, seed: int = 0) -> DataFrame:
    """Materialize a ``split`` for every send and a ``vector`` of its count z-scores, fitted on the training split."""
    split_df = split_labelled(
        sends, "row_id", LABEL, {"validation": VALIDATION_FRACTION}, seed
    )
    stats_df = split_df.filter("split = 'train'").agg(
        *(F.struct(F.avg(name), spread(name)) for name in COUNT_COLUMNS)
    )
    z_scores = (
        z_score(name, *column_stats)
        for name, column_stats in zip(COUNT_COLUMNS, stats_df.first())
    )
    return materialize(
        split_df.select("row_id", LABEL, "split", F.array(*z_scores).alias("vector"))
    )


def predict_with_network(
    sends: DataFrame,
    hidden_layers: tuple[int, ...] = (16, 8),
    ratio: float = 2.5,
    seed: int = 0,
) -> DataFrame:
    """Score every send with a multilayer perceptron fitted on the undersampled, standardised training split."""
    examples = split_examples(sends, seed)
    train_df = materialize(
        undersample(
            examples.filter(F.col("split") == "train"), "row_id", LABEL, ratio, seed + 1
        )
    )
    if train_df.isEmpty():
        return _predict(Classifier(None, [0, 0]), examples)
    scaler = StandardScaler(withMean=True, inputCol="features", outputCol="scaled").fit(
        train_df
    )

    def scale_features(df: DataFrame) -> DataFrame:
        return (
            scaler.transform(df)
            .drop("features")
            .withColumnRenamed("scaled", "features")
        )

    mlp = MultilayerPerceptronClassifier(
        layers=[len(scaler.mean), *hidden_layers, 2], maxIter=25, seed=seed
    )
    return _predict(
        fit_classifier(mlp, scale_features(train_df), LABEL), scale_features(examples)
    )


def run_model_sweep(sends: DataFrame, seed: int = 0) -> DataFrame:
    """Return the validation confusion matrix and Matthews correlation of each class-weighted candidate model."""
    examples = split_examples(sends.filter(F.isnotnull(LABEL)), seed)
    candidates = {
        **{
            ("random_forest", size): _build_random_forest(size, 20, seed)
            for size in FOREST_LEAF_SIZES
        },
        ("gradient_boosting", BOOSTING_LEAF_SIZE): GBTClassifier(
            maxIter=12,
            maxDepth=3,
            stepSize=0.3,
            minInstancesPerNode=BOOSTING_LEAF_SIZE,
            seed=seed,
        ),
        ("linear_svm", 0): LinearSVC(regParam=0.01, maxIter=20),
    }

    def fit_and_evaluate(estimator: Estimator) -> tuple:
        classifier = fit_classifier(
            estimator, examples.filter(F.col("split") == "train"), LABEL, balanced=True
        )
        report = binary_classification_report(
            _predict(classifier, examples.filter(F.col("split") == "validation")),
            LABEL,
            "predicted",
        )
        return tuple(report.select("tp", "fp", "fn", "tn", "mcc").first())

    scores = dict(
        zip(
            candidates,
            map_concurrently(sends.sparkSession, fit_and_evaluate, candidates.values()),
        )
    )
    best = max(scores, key=lambda candidate: scores[candidate][-1])
    schema = "model_kind string, min_leaf int, tp bigint, fp bigint, fn bigint, tn bigint, mcc double, best boolean"
    return create_small_dataframe(
        sends.sparkSession,
        [
            (*candidate, *score, candidate == best)
            for candidate, score in scores.items()
        ],
        schema,
    )


def compute_feature_importances(sends: DataFrame, seed: int = 0) -> DataFrame:
    """Rank the count and trend features by their impurity-based importance in a random forest."""
    features = {name: F.col(name) for name in COUNT_COLUMNS}
    for activity in MAIL_ACTIVITIES:
        features |= build_trend_columns(activity)
    examples = sends.withColumn("features", to_feature_vector(list(features.values())))
    model = fit_classifier(_build_random_forest(15, 30, seed), examples, LABEL).model
    importances = (
        model.featureImportances.toArray().tolist() if model else [0.0] * len(features)
    )
    ranked = sorted(zip(features, importances), key=lambda entry: (-entry[1], entry[0]))
    rows = [
        (name, importance, rank, importance >= MIN_IMPORTANCE)
        for rank, (name, importance) in enumerate(ranked, 1)
    ]
    return create_small_dataframe(
        sends.sparkSession,
        rows,
        "feature string, importance double, importance_rank int, kept boolean",
    )


def evaluate_rule_baseline(sends: DataFrame) -> DataFrame:
    """Return the classification report of a baseline that predicts an open if the recipient's opens are trending up."""
    last_10, last_30, last_60 = (
        F.col(name).cast("bigint") for name in MAIL_COUNT_COLUMNS["open"]
    )
    is_trending_up = flag((3 * last_10 > last_30) | (2 * last_30 > last_60))
    predictions = sends.filter(F.col(LABEL).isin(0, 1)).select(
        LABEL, is_trending_up.alias("predicted"), last_10.alias("score")
    )
    mcc, score_auc = run_concurrently(
        sends.sparkSession,
        lambda: binary_classification_report(predictions, LABEL, "predicted")
        .first()
        .mcc,
        lambda: roc_auc(predictions, LABEL, "score"),
    )
    report = class_report(predictions, LABEL, "predicted", (0, 1))
    overall_metrics = {
        "mcc": F.lit(mcc),
        "rule_auc": F.col("macro_recall"),
        "score_auc": F.lit(score_auc),
    }
    return report.withColumns(overall_metrics).drop("macro_precision", "macro_recall")


def _report_and_export(
    predictions: DataFrame, store: Outputs, score_column: str = "probability"
) -> DataFrame:
    saved_df = store.table("predictions", predictions)
    validation_df = saved_df.filter(F.col("split") == "validation")

    def write_validation_report() -> None:
        auc = roc_auc(validation_df, LABEL, score_column)
        store.csv(
            "validation_report",
            binary_classification_report(validation_df, LABEL, "predicted").withColumn(
                "roc_auc", F.lit(auc)
            ),
        )

    unlabelled_df = saved_df.filter(F.col("split") == "predict").select(
        "row_id", F.col("predicted").alias(LABEL)
    )
    run_concurrently(
        store.spark,
        write_validation_report,
        lambda: store.csv("predicted_opens", unlabelled_df),
    )
    return saved_df


def mail_open_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write a random forest's predictions for the unlabelled sends and its validation metrics."""
    return _report_and_export(
        predict_with_forest(read_sends(spark, data_dir), seed), Outputs(spark, out_dir)
    )


def mail_open_network(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write a multilayer perceptron's predictions for the unlabelled sends and its validation metrics."""
    return _report_and_export(
        predict_with_network(read_sends(spark, data_dir), seed=seed),
        Outputs(spark, out_dir),
    )


def mail_model_sweep(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Compare random forests, gradient boosting and a linear SVM, and flag the best model."""
    return run_model_sweep(read_sends(spark, data_dir), seed)


def mail_feature_importance(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Rank features by importance and flag which to keep."""
    return compute_feature_importances(read_sends(spark, data_dir), seed)


def mail_rule_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rule-based baseline, which requires no training."""
    return evaluate_rule_baseline(read_sends(spark, data_dir))


def mail_kernel_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cost: float = 1.0,
    gamma: float = 0.1,
    landmarks: int = DEFAULT_NUM_LANDMARKS,
    seed: int = 0,
) -> DataFrame:
    """Predict opens with a support vector machine using the RBF kernel ``exp(-gamma * squared distance)``.

    ``cost`` trades off hinge loss against margin width. Writes the validation report, the predictions and the
    kernel approximation error, which can be reduced by increasing ``landmarks``.
    """
    store = Outputs(spark, out_dir)
    examples = standardise_counts(read_sends(spark, data_dir), seed)
    svm = fit_kernel_svm(
        examples.filter("split = 'train'"), LABEL, cost, gamma, landmarks, seed
    )
    fit_stats = [(len(svm.weights), svm.kernel_error)]
    store.csv(
        "kernel_fit",
        create_small_dataframe(spark, fit_stats, "landmarks int, kernel_error double"),
    )
    scored = examples.withColumn("score", svm.score("vector")).drop("vector")
    return _report_and_export(
        scored.withColumn("predicted", flag(F.col("score") > 0)), store, "score"
    )
