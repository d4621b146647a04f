"""Lemmatisation of reviews, so that a model treats 'box' and 'boxes' as the same token."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.text import LETTER_OR_DIGIT, words
from seqlytics.operators.bounded import collect_at_most
from seqlytics.operators.lemmas import (
    PLURAL_RULES,
    learn_suffix_rules,
    build_lemma_table,
    lemmatise,
)
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.tables import read_table
from seqlytics.sources.workspace import materialize

# Capped because each rule adds a branch to a single expression.
MAX_RULES = 5000


def read_review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents and split each into lowercase alphanumeric tokens."""
    documents = read_table(spark, data_dir, "documents")
    return documents.select(
        "doc_id", words("text", f"{LETTER_OR_DIGIT}+").alias("words")
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each distinct word and materialize the result."""
    tokens = texts.select(F.explode("words").alias("word"))
    return materialize(tokens.groupBy("word").agg(F.count("*").alias("occurrences")))


def build_lemma_report(lemmas: DataFrame, lemmatised: DataFrame) -> DataFrame:
    """Return each word with its lemma's total occurrences and document frequency across all forms."""
    totals = lemmas.groupBy("lemma").agg(
        F.sum("occurrences").alias("lemma_occurrences")
    )
    document_lemmas = lemmatised.select(
        F.explode(F.array_distinct("lemmas")).alias("lemma")
    )
    report = lemmas.join(totals, "lemma").join(
        document_lemmas.groupBy("lemma").count(), "lemma"
    )
    return report.selectExpr(
        "word", "occurrences", "lemma", "lemma_occurrences", "count AS lemma_documents"
    )


def review_suffix_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: int = 5,
    min_confidence: float = 0.3,
) -> DataFrame:
    """Learn suffix replacement rules that map words in the review vocabulary to shorter forms."""
    vocabulary = count_words(read_review_words(spark, data_dir))
    return learn_suffix_rules(
        vocabulary, min_support=min_support, min_confidence=min_confidence
    )


def review_lemmas(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learned: bool = False,
) -> DataFrame:
    """Lemmatise and write the reviews, using English plural rules or suffix rules ``learned`` from the reviews."""
    store = Outputs(spark, out_dir)
    texts = read_review_words(spark, data_dir)
    vocabulary = count_words(texts)
    rules = PLURAL_RULES
    if learned:
        rules = collect_at_most(
            learn_suffix_rules(vocabulary).select("ending", "replacement"),
            MAX_RULES,
            "suffix rules",
        )
    lemmas = store.table("lemmas", build_lemma_table(vocabulary, rules))
    return build_lemma_report(
        lemmas, store.table("lemmatised_texts", lemmatise(texts, "doc_id", lemmas))
    )
