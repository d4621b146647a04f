"""Fit Spark ML classifiers on imbalanced data, including training sets with missing classes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqlytics.functions.numeric import ColumnLike, as_column


def to_feature_vector(values: Sequence[ColumnLike], missing: float = 0.0) -> Column:
    """Assemble finite numeric columns into a Spark ML vector, replacing nulls with ``missing``."""
    return array_to_vector(
        F.array(
            *(
                F.coalesce(as_column(value).cast("double"), F.lit(missing))
                for value in values
            )
        )
    )


def signed_log(value: ColumnLike) -> Column:
    """Return ``sign(x) * log1p(abs(x))``, which compresses heavy tails while preserving zero and sign."""
    return F.signum(value) * F.log1p(F.abs(as_column(value).cast("double")))


def most_likely_class(probabilities: ColumnLike) -> Column:
    """Return the class with the highest probability. Ties go to the lowest class index."""
    return (F.array_position(probabilities, F.array_max(probabilities)) - 1).cast("int")


def class_counts(df: DataFrame, label: str, classes: int) -> list[int]:
    """Count the rows of each class from 0 to ``classes - 1``."""
    return list(
        df.agg(
            *(F.count_if(F.col(label) == class_id) for class_id in range(classes))
        ).first()
    )


@dataclass(frozen=True)
class Classifier:
    """A fitted classifier that falls back to the class priors if the training set had fewer than two classes."""

    model: Model | None
    counts: list[int]

    def score(self, df: DataFrame, output: str = "probabilities") -> DataFrame:
        """Add the class probabilities predicted from ``features``. Margin-only classifiers give hard 0/1 values."""
        if self.model is None:
            return df.withColumn(output, F.lit(self._shares()))
        if self.model.hasParam("probabilityCol"):
            probabilities = vector_to_array("_probability")
        else:
            probabilities = F.array(1 - F.col("_prediction"), "_prediction")
        return self.model.transform(df).select(*df.columns, probabilities.alias(output))

    def score_positive(self, df: DataFrame, output: str = "probability") -> DataFrame:
        """Add the probability of class 1."""
        return self.score(df, output).withColumn(output, F.get(output, 1))

    def save(self, path: str) -> None:
        if self.model is not None:
            self.model.save(path)

    def _shares(self) -> list[float]:
        total = sum(self.counts)
        return [
            count / total if total else float(class_id == 0)
            for class_id, count in enumerate(self.counts)
        ]


def fit_classifier(
    estimator: Estimator,
    train_df: DataFrame,
    label: str,
    *,
    classes: int = 2,
    balanced: bool = False,
) -> Classifier:
    """Fit on ``features``. With ``balanced``, weight each row by the count of class 0 divided by its class's count."""
    counts = class_counts(train_df, label, classes)
    if sum(count > 0 for count in counts) < 2:
        return Classifier(None, counts)
    weights = [(counts[0] or 1) / (count or 1) for count in counts]
    # Declaring the class count in the metadata saves Spark a pass and reserves an index for classes with no rows.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": classes}}
    examples = train_df.filter(F.col(label).between(0, classes - 1)).select(
        "features",
        F.col(label).cast("double").alias("label", metadata=label_metadata),
        F.get(F.lit(weights), F.col(label).cast("int")).alias("weight"),
    )
    params = {
        "predictionCol": "_prediction",
        "rawPredictionCol": "_margin",
        "probabilityCol": "_probability",
    }
    if balanced:
        params["weightCol"] = "weight"
    param_map = {
        estimator.getParam(name): value
        for name, value in params.items()
        if estimator.hasParam(name)
    }
    return Classifier(estimator.fit(examples, param_map), counts)
