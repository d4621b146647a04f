"""Keyword suggestion and extractive summarization of articles using word vectors."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.arrays import collect_ordered
from seqlytics.ml.matrices import sparse_product
from seqlytics.ml.neighbours import Index, IndexSettings
from seqlytics.operators.bounded import to_numpy_matrix
from seqlytics.operators.vocabulary import only_words, stop_word_list
from seqlytics.plans.text.articles import (
    read_article_texts,
    split_sentences,
    term_counts,
    weighted_vectors,
)
from seqlytics.plans.text.terms import unit_vectors
from seqlytics.sources.files import read_word_vectors
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.workspace import materialize

DAMPING_FACTOR = 0.85
SUMMARY_SENTENCES = 3

_MIN_COSINE_SIMILARITY = 1e-9
_MAX_EDGES_PER_BLOCK = 2**22


def find_nearest_words(
    articles: DataFrame,
    stop_words: DataFrame,
    vectors: DataFrame,
    vector_size: int,
    k: int = 20,
) -> DataFrame:
    """Return the top ``k`` corpus words by cosine similarity for each materialized article that has a vector."""
    counts = materialize(term_counts(articles, stop_words))
    index = Index.of(
        unit_vectors(only_words(vectors, counts), vector_size, "word", "vector"),
        k,
        IndexSettings(),
    )
    queries = materialize(
        unit_vectors(
            weighted_vectors(articles, stop_words, vectors, vector_size),
            vector_size,
            "url",
            "vector",
        )
    )
    neighbours = index.search(queries).withColumnsRenamed(
        {"id": "url", "neighbour_id": "word"}
    )
    return neighbours.join(counts, ["url", "word"], "left").select(
        "url",
        F.col("neighbour_rank").alias("term_rank"),
        "word",
        (1 - F.col("squared_distance") / 2).alias("cosine"),
        F.isnotnull("tf").alias("in_article"),
    )


def compute_textrank(vectors: np.ndarray) -> np.ndarray:
    """Compute each row's PageRank on the graph of positive cosine similarities (TextRank; Mihalcea and Tarau, 2004).

    Identical rows are deduplicated, and only one block of edge weights is held in memory at a time. A typical
    article fits in a single block.
    """
    unique_vectors, inverse_indices, counts = np.unique(
        vectors, axis=0, return_inverse=True, return_counts=True
    )
    normalized = unique_vectors / np.maximum(
        np.linalg.norm(unique_vectors, axis=1, keepdims=True), 1e-300
    )
    blocks = np.array_split(
        np.arange(len(normalized)), 1 + len(normalized) ** 2 // _MAX_EDGES_PER_BLOCK
    )

    @lru_cache(maxsize=1)
    def compute_edge_weights(block_index: int) -> np.ndarray:
        similarities = normalized[blocks[block_index]] @ normalized.T
        similarities[np.arange(len(similarities)), blocks[block_index]] = 0
        return similarities * (similarities > _MIN_COSINE_SIMILARITY)

    def sum_incoming(values: np.ndarray) -> np.ndarray:
        """For each unique row, sum the edge-weighted ``values`` of all other rows, including its own duplicates."""
        totals = normalized.any(axis=1) * (counts - 1) * values
        for block_index, block in enumerate(blocks):
            totals[block] += compute_edge_weights(block_index) @ (counts * values)
        return totals

    scores = np.full(len(normalized), 1 / len(vectors))
    degrees = sum_incoming(np.ones(len(normalized)))
    while True:
        propagated = DAMPING_FACTOR * sum_incoming(
            scores / np.where(degrees > 0, degrees, np.inf)
        )
        previous_scores = scores
        scores = propagated + (1 - counts @ propagated) / len(vectors)
        if np.abs(scores / previous_scores - 1).max() < 1e-8:
            return scores[inverse_indices]


def rank_sentences(
    articles: DataFrame,
    vectors: DataFrame,
    vector_size: int,
    top_n: int = SUMMARY_SENTENCES,
) -> DataFrame:
    """Return every sentence with its TextRank ``score``, flagging each article's ``top_n`` as ``in_summary``."""
    sentences = materialize(
        split_sentences(articles).withColumn("key", F.struct("url", "sentence_no"))
    )
    word_occurrences = sentences.select(
        "key",
        F.explode(F.split("cleaned", " ")).alias("word"),
        F.lit(1.0).alias("value"),
    )
    with_vectors = sentences.join(
        sparse_product(word_occurrences, vectors, "word", "key", vector_size),
        "key",
        "left",
    )
    sentence_vectors = with_vectors.select(
        "url",
        "sentence_no",
        "sentence",
        F.coalesce("vector", F.lit([0.0] * vector_size)).alias("vector"),
    )

    def rank_article_sentences(article: pa.Table) -> pa.Table:
        scores = compute_textrank(to_numpy_matrix(article["vector"]))
        ranks = np.lexsort((article["sentence_no"].to_numpy(), -scores)).argsort()
        scored = article.drop_columns("vector").append_column("score", [scores])
        return scored.append_column("in_summary", [ranks < top_n])

    schema = (
        "url string, sentence_no int, sentence string, score double, in_summary boolean"
    )
    return sentence_vectors.groupBy("url").applyInArrow(rank_article_sentences, schema)


def write_summaries(ranked_sentences: DataFrame, out: Outputs) -> DataFrame:
    """Write the ranked sentences and each article's summary, and return the ranked sentences."""
    saved_sentences = out.table("ranked_sentences", ranked_sentences)
    top_sentences_by_url = saved_sentences.filter("in_summary").groupBy("url")
    out.table(
        "summaries",
        top_sentences_by_url.agg(
            collect_ordered("sentence", "sentence_no").alias("sentences")
        ),
    )
    return saved_sentences


def article_nearest_terms(
    spark: SparkSession,
    data_dir: str,
    vectors_file: str,
    vector_size: int,
    k: int = 20,
    stop_words_file: str | None = None,
) -> DataFrame:
    """Suggest keywords for each article by nearest-neighbour search over pre-trained word vectors."""
    articles = read_article_texts(spark, data_dir)
    vectors = read_word_vectors(spark, vectors_file, vector_size)
    return find_nearest_words(
        articles, stop_word_list(spark, stop_words_file), vectors, vector_size, k
    )


def article_summaries(
    spark: SparkSession,
    data_dir: str,
    vectors_file: str,
    vector_size: int,
    out_dir: str | None = None,
) -> DataFrame:
    """Summarize each article with its top three sentences by TextRank score, in their original order."""
    articles = read_article_texts(spark, data_dir)
    vectors = read_word_vectors(spark, vectors_file, vector_size)
    return write_summaries(
        rank_sentences(articles, vectors, vector_size), Outputs(spark, out_dir)
    )
