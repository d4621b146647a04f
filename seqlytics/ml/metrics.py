"""Classification and regression metrics as DataFrames, for any number of models at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqlytics.functions.arrays import array_sum
from seqlytics.functions.numeric import ColumnLike, as_column, ratio_or_zero, spread
from seqlytics.operators import ordered
from seqlytics.operators.distributions import share_of_group


def confusion_matrix(
    df: DataFrame, actual: str, predicted: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Count rows per actual and predicted class, with each count's share of its predicted class."""
    grouped = df.groupBy(
        *keys, F.col(actual).alias("actual"), F.col(predicted).alias("predicted")
    )
    counts = grouped.agg(F.count("*").alias("rows"))
    return counts.withColumn(
        "share_of_predicted", share_of_group("rows", *keys, "predicted")
    )


def binary_confusion_counts(actual: ColumnLike, predicted: ColumnLike) -> list[Column]:
    """Return aggregate expressions for ``tp``, ``fp``, ``fn`` and ``tn``, with 1 as the positive class."""
    cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return [
        F.count_if((as_column(actual) == a) & (as_column(predicted) == p)).alias(name)
        for name, (a, p) in cells.items()
    ]


def f1_score() -> Column:
    """Compute F1 from the ``binary_confusion_counts`` columns, or 0 if undefined."""
    return ratio_or_zero(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))


def matthews_correlation() -> Column:
    """Compute the Matthews correlation from the ``binary_confusion_counts`` columns, or 0 if undefined."""
    tp, fp, fn, tn = (F.col(name).cast("double") for name in ("tp", "fp", "fn", "tn"))
    return ratio_or_zero(
        tp * tn - fp * fn, F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    )


def binary_classification_report(
    df: DataFrame, actual: ColumnLike, predicted: ColumnLike, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each group's confusion counts, precision, recall, F1 and Matthews correlation for class 1."""
    return (
        df.groupBy(*keys)
        .agg(*binary_confusion_counts(actual, predicted))
        .withColumns(
            {
                "precision": ratio_or_zero("tp", F.col("tp") + F.col("fp")),
                "recall": ratio_or_zero("tp", F.col("tp") + F.col("fn")),
                "f1": f1_score(),
                "mcc": matthews_correlation(),
            }
        )
    )


def class_report(
    df: DataFrame,
    actual: str,
    predicted: str,
    classes: Sequence[int],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return counts, precision, recall and F1 per group and class, with the group's accuracy and macro averages."""

    def class_metrics(label: int) -> Column:
        is_actual = F.col(actual) == label
        is_predicted = F.col(predicted) == label
        support = F.count_if(is_actual)
        predicted_rows = F.count_if(is_predicted)
        correct = F.count_if(is_actual & is_predicted)
        return F.struct(
            F.lit(label).alias("class_label"),
            support.alias("support"),
            predicted_rows.alias("predicted_rows"),
            correct.alias("correct"),
            ratio_or_zero(correct, predicted_rows).alias("class_precision"),
            ratio_or_zero(correct, support).alias("class_recall"),
            ratio_or_zero(2 * correct, support + predicted_rows).alias("class_f1"),
        )

    group_metrics = df.groupBy(*keys).agg(
        F.array(*map(class_metrics, classes)).alias("classes"),
        ratio_or_zero(
            F.count_if(F.col(actual) == F.col(predicted)), F.count("*")
        ).alias("accuracy"),
    )
    macro_averages = [
        (array_sum(f"classes.class_{name}") / len(classes)).alias(f"macro_{name}")
        for name in ("precision", "recall", "f1")
    ]
    return group_metrics.select(*keys, F.inline("classes"), "accuracy", *macro_averages)


def roc_auc(df: DataFrame, actual: str, score: str) -> float:
    """Compute the exact area under the ROC curve for class 1, counting ties as half. Return 0 if undefined."""
    score_counts = df.groupBy(score).agg(
        F.count_if(F.col(actual) == 1).alias("positives"),
        F.count_if(F.col(actual) == 0).alias("negatives"),
    )
    ranked = (
        ordered.split_by_range(score_counts, [], [score])
        .add(up_to=ordered.running_sum("negatives"))
        .rows()
    )
    u_statistic = F.sum(F.col("positives") * (F.col("up_to") - F.col("negatives") / 2))
    return ranked.agg(
        ratio_or_zero(
            u_statistic, F.sum("positives").cast("double") * F.sum("negatives")
        )
    ).first()[0]


def r_squared(actual: ColumnLike, predicted: ColumnLike) -> Column:
    """Return an aggregate expression for the fraction of variance explained, null if ``actual`` is constant."""
    return 1 - F.avg(F.pow(as_column(actual) - as_column(predicted), 2)) / F.pow(
        spread(actual), 2
    )
