"""One logistic regression per spending label, and a resumable pipeline from raw logs to predictions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.numeric import exact_sum, flag, or_zero
from seqlytics.ml.logistic import fit_ridge_logistic, sigmoid
from seqlytics.ml.metrics import binary_classification_report
from seqlytics.operators import ordered
from seqlytics.operators.bounded import collect_at_most, create_small_dataframe
from seqlytics.plans.purchase_power import features, purchases
from seqlytics.session import map_concurrently, run_concurrently
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.workspace import materialize

HOLDOUT_INTERVAL = 5
REPORT_PROBABILITY_THRESHOLD = 0.8
SCORE_THRESHOLD = 3.5
INTERCEPT = "intercept"

COEFFICIENTS_SCHEMA = (
    "power_label string, feature string, positive_weight bigint, coefficient double"
)
PREDICTIONS_SCHEMA = "power_label string, user_id string, active_shifts int, score double, predicted boolean"


def build_training_examples(labels: DataFrame, activity: DataFrame) -> DataFrame:
    """Add the target-month outcome to train-stage candidates as ``label``, and flag every fifth as ``held_out``."""
    candidates = features.build_candidate_features(labels, activity).filter(
        F.col("stage") == "train"
    )
    outcomes = features.unpivot_labels(
        labels.filter(F.col("stage") == "target")
    ).select("power_label", "user_id", F.lit(1).alias("label"))
    examples = candidates.join(outcomes, ["power_label", "user_id"], "left").select(
        "power_label", "user_id", "features", or_zero("label").alias("label")
    )
    numbered = (
        ordered.split_by_range(examples, ["power_label"], ["user_id"])
        .add(number=ordered.row_number())
        .rows()
    )
    return numbered.withColumn("held_out", F.col("number") % HOLDOUT_INTERVAL == 0)


def _fit_label_model(
    examples: DataFrame, power_label: str, positive_weight: int
) -> list[tuple]:
    """Fit the model for one spending label and return its coefficient rows."""
    label_examples = examples.filter(F.col("power_label") == power_label)
    distinct_features = label_examples.select(
        F.explode(F.map_keys("features"))
    ).distinct()
    vocabulary = sorted(
        name
        for (name,) in collect_at_most(
            distinct_features, features.MAX_FEATURES, "features"
        )
    )
    # Feature values are small counts, so repeating each name lets CountVectorizerModel build the sparse vector.
    terms = F.flatten(
        F.transform(
            F.map_entries("features"),
            lambda entry: F.array_repeat(entry["key"], entry["value"]),
        )
    )
    weight = F.when(F.col("label") == 1, positive_weight).otherwise(1.0)
    train_df = label_examples.filter(~F.col("held_out")).select(
        "label", terms.alias("terms"), weight.alias("weight")
    )
    vectors = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="terms", outputCol="features"
    ).transform(train_df)
    coefficients = fit_ridge_logistic(vectors, len(vocabulary)).tolist()
    return [
        (power_label, name, positive_weight, value)
        for name, value in zip([INTERCEPT, *vocabulary], coefficients)
    ]


def fit_models(examples: DataFrame) -> DataFrame:
    """Fit a model for each label whose training split contains both classes, and return the coefficients.

    ``examples`` should already be materialized.
    """
    is_positive = F.col("label") == 1
    train_label = F.when(~F.col("held_out"), F.col("label"))
    label_stats = examples.groupBy("power_label").agg(
        F.count_if(is_positive),
        F.count_if(~is_positive),
        F.min(train_label) < F.max(train_label),
    )
    positive_weights = [
        (label, max(1, negatives // positives))
        for label, positives, negatives, has_both_classes in label_stats.collect()
        if has_both_classes
    ]
    results = map_concurrently(
        examples.sparkSession,
        lambda args: _fit_label_model(examples, *args),
        positive_weights,
    )
    return create_small_dataframe(
        examples.sparkSession,
        [row for rows in results for row in rows],
        COEFFICIENTS_SCHEMA,
    ).coalesce(1)


def _scores(
    candidates: DataFrame, coefficients: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Compute the dot product of features and coefficients for each candidate whose label has a trained model."""
    scorable = candidates.join(coefficients, "power_label", "left_semi")
    terms = scorable.select("*", F.explode("features").alias("feature", "value")).join(
        coefficients, ["power_label", "feature"], "left"
    )
    return terms.groupBy("power_label", "user_id", *passthrough_cols).agg(
        or_zero(exact_sum(F.col("value") * F.col("coefficient"))).alias("score")
    )


def held_out_report(examples: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Compute confusion matrix counts, precision and recall per label on the holdout set."""
    holdout_df = examples.filter("held_out").withColumn(
        "features", F.map_concat("features", F.create_map(F.lit(INTERCEPT), F.lit(1)))
    )
    prediction = flag(sigmoid(F.col("score")) >= REPORT_PROBABILITY_THRESHOLD)
    return binary_classification_report(
        _scores(holdout_df, coefficients, "label"), "label", prediction, ["power_label"]
    )


def score_candidates(
    labels: DataFrame,
    activity: DataFrame,
    coefficients: DataFrame,
    threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Score the predict-stage candidates of each trained label, excluding the intercept."""
    candidates = features.build_candidate_features(labels, activity).filter(
        F.col("stage") == "predict"
    )
    return _scores(candidates, coefficients, "active_shifts").withColumn(
        "predicted", F.col("score") >= threshold
    )


@dataclass(frozen=True)
class PurchasePowerPipeline:
    """Resumable pipeline. Each stage reads the previous stage's stored output and is skipped if already complete."""

    out: Outputs
    data_dir: str
    first_shard: str
    last_shard: str
    month: str

    def __post_init__(self):
        if not (self.first_shard and self.last_shard and self.month):
            raise ValueError(
                "a run needs a first shard, a last shard and a month to predict"
            )

    def _name(self, output_name: str) -> str:
        return f"{self.first_shard}_{self.last_shard}/{self.month}/{output_name}"

    def extract(self) -> DataFrame:
        return self.out.resume(
            self._name("purchases"),
            purchases.EXTRACT_SCHEMA,
            lambda: purchases.read_extract(
                self.out.spark, self.data_dir, self.first_shard, self.last_shard
            ),
        )

    def transform(self) -> list[DataFrame]:
        cleaned = self.out.resume(
            self._name("cleaned"),
            purchases.CLEANED_SCHEMA,
            lambda: purchases.clean_purchases(self.extract()),
        )
        return run_concurrently(
            self.out.spark,
            lambda: self.out.resume(
                self._name("labels"),
                features.LABELS_SCHEMA,
                lambda: features.build_shift_labels(cleaned, self.month),
            ),
            lambda: self.out.resume(
                self._name("buyers"),
                features.ACTIVITY_SCHEMA,
                lambda: features.aggregate_buyer_activity(cleaned, self.month),
            ),
        )

    def train(self) -> DataFrame:
        def fit_and_evaluate() -> DataFrame:
            examples = materialize(build_training_examples(*self.transform()))
            coefficients = fit_models(examples)
            self.out.csv(
                self._name("held_out_report"),
                held_out_report(examples, coefficients),
                replace=True,
            )
            return coefficients

        return self.out.resume(
            self._name("coefficients"), COEFFICIENTS_SCHEMA, fit_and_evaluate
        )

    def predict(self) -> DataFrame:
        predictions = self.out.resume(
            self._name("predictions"),
            PREDICTIONS_SCHEMA,
            lambda: score_candidates(*self.transform(), self.train()),
        )

        def export(label: str) -> tuple[str, str]:
            label_predictions = predictions.filter(F.col("power_label") == label)
            return label, self.out.csv(
                self._name(f"{label}_{self.month}"), label_predictions, replace=True
            )

        schema = "power_label string, path string"
        self.out.resume(
            self._name("exports"),
            schema,
            lambda: create_small_dataframe(
                self.out.spark,
                map_concurrently(self.out.spark, export, features.POWER_LABELS),
                schema,
            ),
        )
        return predictions


def purchase_power_train(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_shard: str = purchases.FIRST_SHARD,
    last_shard: str = purchases.LAST_SHARD,
    month: str = features.DEFAULT_PREDICTION_MONTH,
) -> DataFrame:
    """Run the pipeline through training, and write the model coefficients and holdout metrics."""
    return PurchasePowerPipeline(
        Outputs(spark, out_dir), data_dir, first_shard, last_shard, month
    ).train()


def purchase_power_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    first_shard: str,
    last_shard: str,
    month: str,
) -> DataFrame:
    """Run extract, transform, train and predict for a shard range and a month, both of which are required.

    The run resumes from any completed stages in ``out_dir``.
    """
    return PurchasePowerPipeline(
        Outputs(spark, out_dir), data_dir, first_shard, last_shard, month
    ).predict()


def purchase_power_predict(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: str = features.DEFAULT_PREDICTION_MONTH,
) -> DataFrame:
    """Predict every recent buyer's spending labels for a month, using all log shards."""
    return purchase_power_run(
        spark, data_dir, out_dir, purchases.FIRST_SHARD, purchases.LAST_SHARD, month
    )
