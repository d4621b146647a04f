"""Prepare Chinese and English product titles as training pairs for a translation model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.arrays import take_last, one_hot_rows
from seqlytics.functions.text import keep_han_chars, plain_english
from seqlytics.operators.vocabulary import build_vocabulary, encode_tokens
from seqlytics.plans.web.products import parse_products
from seqlytics.session import run_concurrently
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.tables import read_table
from seqlytics.sources.workspace import materialize

START_TOKEN, END_TOKEN = "\t", "\n"


def build_title_pairs(products: DataFrame, *, to_chinese: bool = False) -> DataFrame:
    """Clean and tokenize titles (Chinese by character, English by word), adding start and end tokens to the target."""
    chinese_text = keep_han_chars("title")
    english_text = plain_english("english_title")
    chinese_cols = chinese_text, F.regexp_extract_all(chinese_text, F.lit("."), 0)
    english_cols = english_text, F.array_remove(F.split(english_text, " "), "")
    (source_text, source_tokens), (target_text, target_tokens) = (
        (english_cols, chinese_cols) if to_chinese else (chinese_cols, english_cols)
    )
    return products.filter(
        (F.col("title") != "") & (F.col("english_title") != "")
    ).select(
        "url",
        source_text.alias("source_text"),
        target_text.alias("target_text"),
        source_tokens.alias("source_tokens"),
        F.concat(F.lit([START_TOKEN]), target_tokens, F.lit([END_TOKEN])).alias(
            "target_tokens"
        ),
    )


def one_hot_tensors(encoded: DataFrame) -> DataFrame:
    """Build one-hot ``encoder_input``, ``decoder_input`` and ``decoder_target`` tensors for each materialized pair.

    The tensors are for models without an embedding layer. Each has the shape (max sequence length, vocabulary size)
    of its language and is zero-padded after the end of the sequence.
    """

    def compute_shape(id_col: str) -> Column:
        return F.array(F.max(F.size(id_col)), F.max(F.array_max(id_col)) + 1)

    def build_tensor(
        id_col: str, max_length: int | None, vocab_size: int | None
    ) -> Column:
        return one_hot_rows(
            F.concat(
                id_col, F.array_repeat(F.lit(-1), (max_length or 0) - F.size(id_col))
            ),
            vocab_size or 1,
        )

    source_shape, target_shape = encoded.agg(
        compute_shape("source_ids"), compute_shape("target_ids")
    ).first()
    return encoded.select(
        "url",
        build_tensor("source_ids", *source_shape).alias("encoder_input"),
        build_tensor("target_ids", *target_shape).alias("decoder_input"),
        build_tensor("next_ids", *target_shape).alias("decoder_target"),
    )


def encode_pairs(pairs: DataFrame, out: Outputs, one_hot: bool = False) -> DataFrame:
    """Encode materialized ``pairs`` as source and target token ids, with ``next_ids`` as the decoder's labels.

    The vocabularies are written to ``out``. If ``one_hot`` is set, ``one_hot_tensors`` is also written; it is larger
    than the ids by a factor of the vocabulary size.
    """

    def encode_side(side: str) -> DataFrame:
        indexed_tokens = build_vocabulary(
            pairs, f"{side}_tokens", by_frequency=False, first_id=0
        )
        vocabulary = out.table(f"{side}_vocabulary", indexed_tokens)
        return encode_tokens(
            pairs, ["url"], f"{side}_tokens", vocabulary
        ).withColumnRenamed("token_ids", f"{side}_ids")

    max_lengths = pairs.agg(
        *(
            F.max(F.size(f"{side}_tokens")).alias(f"longest_{side}")
            for side in ("source", "target")
        )
    )
    source, target, _ = run_concurrently(
        out.spark,
        lambda: encode_side("source"),
        lambda: encode_side("target"),
        lambda: out.csv("lengths", max_lengths),
    )
    encoded = (
        pairs.select("url", "source_text", "target_text")
        .join(source, "url")
        .join(target, "url")
    )
    encoded = encoded.withColumn(
        "next_ids", take_last("target_ids", F.size("target_ids") - 1)
    )
    if one_hot:
        encoded = materialize(encoded)
        out.table("one_hot_tensors", one_hot_tensors(encoded))
    return encoded


def title_pair_encoding(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    one_hot: bool = False,
) -> DataFrame:
    """Encode the title pairs of all crawled products, and write both vocabularies and the maximum sequence lengths.

    If ``one_hot`` is set, also write each pair as padded one-hot matrices.
    """
    pairs = materialize(
        build_title_pairs(parse_products(read_table(spark, data_dir, "crawled_pages")))
    )
    return encode_pairs(pairs, Outputs(spark, out_dir), one_hot)


def title_pair_encoding_to_chinese(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    one_hot: bool = False,
) -> DataFrame:
    """Encode the title pairs for an English-to-Chinese translation model."""
    pairs = materialize(
        build_title_pairs(
            parse_products(read_table(spark, data_dir, "crawled_pages")),
            to_chinese=True,
        )
    )
    return encode_pairs(pairs, Outputs(spark, out_dir), one_hot)
