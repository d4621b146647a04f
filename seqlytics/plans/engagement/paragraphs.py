"""Unsupervised paragraph vectors: jointly trained embeddings for post texts and their tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.ml.negative_sampling import (
    DescentSettings,
    descend,
    infer_texts,
    text_key,
    token_key,
)
from seqlytics.operators.bounded import create_small_dataframe
from seqlytics.plans.engagement.features import LIST_SEPARATOR, parse_posts
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.tables import read_table
from seqlytics.sources.workspace import materialize


def _tokens() -> Column:
    return F.array_remove(F.split("item", LIST_SEPARATOR), "")


def _vector_or_zeros(size: int) -> Column:
    return F.coalesce("vector", F.array_repeat(F.lit(0.0), size)).alias("vector")


def get_distinct_texts(lines: DataFrame) -> DataFrame:
    """Return each distinct text as ``item``, with a training-set flag and its ``text`` and ``tokens`` keys."""
    grouped = parse_posts(lines).groupBy(F.col("tokens").alias("item"))
    flagged_df = grouped.agg(
        F.bool_or(F.col("source_file") == "training").alias("trained")
    )
    return flagged_df.withColumns(
        {"text": text_key("item"), "tokens": F.transform(_tokens(), token_key)}
    )


def train_model(
    texts: DataFrame, settings: DescentSettings
) -> tuple[DataFrame, DataFrame]:
    """Train on materialized ``get_distinct_texts`` output, returning text and token vectors and per-epoch losses."""
    train_df = texts.filter("trained")
    unseen_df = texts.filter("NOT trained")
    tokens = train_df.select(F.explode(_tokens()).alias("item")).distinct()
    vocabulary = materialize(tokens.withColumn("key", token_key("item")))
    losses = []
    for epoch, vectors, train_loss in descend(train_df, settings):
        eval_df = infer_texts(
            unseen_df, vectors.join(vocabulary, "key", "left_semi"), settings
        )
        losses.append(
            (
                epoch,
                train_loss,
                eval_df.agg(F.try_divide(F.sum("loss"), F.sum("held_out"))).first()[0],
            )
        )
    items = vocabulary.selectExpr("'token' AS kind", "item", "key").union(
        train_df.selectExpr("'text'", "item", "text")
    )
    model = items.join(vectors, "key", "left").select(
        "kind", "item", "key", "uses", _vector_or_zeros(settings.size)
    )
    return model, create_small_dataframe(
        texts.sparkSession, losses, "pass_no int, train_loss double, unseen_loss double"
    )


def unseen_vectors(
    texts: DataFrame, model: DataFrame, settings: DescentSettings
) -> DataFrame:
    """Infer a ``vector`` for each row of materialized ``get_distinct_texts`` output using a saved model.

    Texts with no in-vocabulary tokens get a zero vector.
    """
    inferred_df = infer_texts(texts, model.filter("kind = 'token'"), settings)
    return texts.join(inferred_df, "text", "left").select(
        "item", _vector_or_zeros(settings.size)
    )


def post_paragraph_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = 10,
    passes: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Train and save token and text embeddings, use them to infer vectors for unseen posts, and write the losses."""
    out = Outputs(spark, out_dir)
    settings = DescentSettings(size, passes=passes, sweeps=4, seed=seed)
    texts = materialize(get_distinct_texts(read_table(spark, data_dir, "post_lines")))
    model, losses = train_model(texts, settings)
    saved_model = out.table("model", model, partition_by=["kind"])
    out.csv("losses", losses.coalesce(1))
    inferred_df = out.table(
        "unseen_vectors",
        unseen_vectors(texts.filter("NOT trained"), saved_model, settings),
    )
    trained_df = saved_model.selectExpr("kind", "item", "true AS trained", "vector")
    return trained_df.union(inferred_df.selectExpr("'text'", "item", "false", "vector"))
