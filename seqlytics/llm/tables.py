"""Declared schemas of the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqlytics.sources.files import read_parquet

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) using its declared schema."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])
