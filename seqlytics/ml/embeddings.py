"""Word embeddings from co-occurrence counts, and text embeddings from averaged word vectors.

Skip-gram training implicitly factorises the pointwise mutual information (PMI) matrix (Levy and Goldberg, 2014).
Factorising it directly needs only an aggregation and a few joins. Unlike Spark's Word2Vec, no single process
holds the full vocabulary, and embedding quality does not degrade with more partitions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlytics.ml import matrices
from seqlytics.sources.workspace import materialize, release_materialized

# Scale of the random fallback vector for words with no informative context.
_RANK_TOLERANCE = 1e-6


def _build_ppmi_matrix(texts: DataFrame, window: int) -> DataFrame:
    """Build the symmetric positive pointwise mutual information (PPMI) matrix, keyed by word hash."""
    hashed_df = texts.select(
        F.transform("words", lambda word: F.xxhash64(word)).alias("codes")
    )
    context_windows = F.transform(
        "codes",
        lambda code, index: F.struct(
            code.alias("first"), F.slice("codes", index + 2, window).alias("next")
        ),
    )
    pairs_df = hashed_df.select(F.inline(context_windows)).select(
        "first", F.explode("next").alias("second")
    )
    counts_df = materialize(
        pairs_df.groupBy(
            F.least("first", "second").alias("code"),
            F.greatest("first", "second").alias("context"),
        ).count()
    )
    counts_df = counts_df.filter(F.col("code") != F.col("context"))
    symmetric_df = counts_df.union(counts_df.select("context", "code", "count"))

    totals_df = materialize(
        symmetric_df.groupBy("code").agg(F.sum("count").cast("double").alias("total"))
    )
    grand_total = totals_df.agg(F.sum("total")).first()[0] or 1.0
    pmi = F.log(
        F.col("count") * grand_total / (F.col("total") * F.col("context_total"))
    )
    joined_df = symmetric_df.join(totals_df, "code").join(
        totals_df.toDF("context", "context_total"), "context"
    )
    return joined_df.select("code", "context", pmi.alias("value")).filter(
        F.col("value") > 0
    )


def train_word_vectors(
    texts: DataFrame,
    size: int,
    window: int = 5,
    spare: int = 0,
    passes: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Train embeddings and return ``word``, ``occurrences`` and ``vector`` for each word in the array column ``words``.

    The PPMI matrix is factorised by randomised SVD. More oversampling dimensions (``spare``) and power
    iterations (``passes``, at least two) improve accuracy, which matters when ``size`` is small.
    """
    ppmi_df = _build_ppmi_matrix(texts, window)
    vocabulary_df = (
        texts.select(F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
    )
    vocabulary_df = materialize(vocabulary_df.withColumn("context", F.xxhash64("word")))

    width = size + spare
    random_df = (
        vocabulary_df.select("context")
        .distinct()
        .withColumn("vector", matrices.random_vector("context", width, seed))
    )
    products = [materialize(random_df)]
    for _ in range(passes):
        product = matrices.sparse_product(
            ppmi_df, products[-1], "context", "code", width
        )
        products.append(materialize(product.withColumnRenamed("code", "context")))

    # The second-to-last product spans the dominant subspace; the last is the PPMI matrix applied to that basis.
    orthonormalizer = matrices.orthonormalizer(
        matrices.gram_matrix(products[-2], "vector", width)
    )
    eigenvalues, eigenvectors = matrices.leading_eigenpairs(
        orthonormalizer.T
        @ matrices.gram_matrix(products[-1], "vector", width)
        @ orthonormalizer
    )
    release_materialized(*products[:-1])
    projection = matrices.pad_columns(
        orthonormalizer @ eigenvectors / np.sqrt(np.sqrt(eigenvalues)), size
    )
    embeddings_df = products[-1].select(
        "context", matrices.times_matrix("vector", projection).alias("vector")
    )

    fallback_vector = F.transform(
        matrices.random_vector("context", size, seed),
        lambda value: value * _RANK_TOLERANCE,
    )
    vector = F.when(
        F.exists("vector", lambda value: value != 0), F.col("vector")
    ).otherwise(fallback_vector)
    return vocabulary_df.join(embeddings_df, "context", "left").select(
        "word", "occurrences", vector.alias("vector")
    )


def with_text_vector(
    df: DataFrame, words_col: str, word_vectors: DataFrame, size: int, output_col: str
) -> DataFrame:
    """Add the mean vector of each row's in-vocabulary words, or zeros if there are none.

    Word lists are deduplicated so that each is averaged only once.
    """
    word_lists_df = (
        df.select(F.col(words_col).alias("words"))
        .distinct()
        .select(F.sha2(F.to_json("words"), 256).alias("_list"), "words")
    )
    known_words_df = word_lists_df.select(
        "_list", F.explode("words").alias("word")
    ).join(word_vectors, "word")
    means_df = materialize(
        known_words_df.groupBy("_list").agg(
            F.array(*(F.avg(F.get("vector", i)) for i in range(size))).alias(output_col)
        )
    )
    joined_df = df.withColumn("_list", F.sha2(F.to_json(words_col), 256)).join(
        means_df, "_list", "left"
    )
    return joined_df.select(
        *df.columns,
        F.coalesce(output_col, F.array_repeat(F.lit(0.0), size)).alias(output_col),
    )
