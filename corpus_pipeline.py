"""Pipeline from raw documents to training token sequences: filter, deduplicate, redact, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output and the data directory. Stages fit any models they need
on their own input. They process texts of any length without truncation, pass extra columns through, and return an
empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.llm.mixing import apply_mix, plan_mix, round_robin_weights
from seqlytics.llm.queries import SOURCE_WEIGHTS, TOKENIZER_FILE, read_training_labels
from seqlytics.llm.secret_examples import bootstrap_training_findings
from seqlytics.llm.secret_scan import fit_secret_model, redact_secrets
from seqlytics.llm.tables import read_corpus_table
from seqlytics.llm.text_dedup import drop_duplicates
from seqlytics.llm.tokenization import Tokenizer, encode_texts
from seqlytics.llm.toxicity import drop_toxic, fit_toxicity
from seqlytics.sources.outputs import Outputs


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null texts, empty texts and duplicate rows are kept."""
    return drop_toxic(docs, fit_toxicity(docs, read_training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each duplicate cluster. Null text counts as empty; rows with a null id are kept."""
    return drop_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` if present. Preserves all rows and null texts."""
    redacted_df = redact_secrets(
        docs, fit_secret_model(bootstrap_training_findings(docs))
    )
    n_chars = F.coalesce(F.length("text").cast("bigint"), "n_chars")
    return (
        redacted_df.withColumn("n_chars", n_chars)
        if "n_chars" in docs.columns
        else redacted_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows, up to three times each, so each source's word share matches its weight. Null is also a source."""
    return apply_mix(docs, plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``lossless``, which flags an exact decode round trip.

    Null text yields no tokens. Existing columns with these names are overwritten, and ``decoded`` is dropped.
    """
    encoded_df = encode_texts(
        docs, Tokenizer.from_file(TOKENIZER_FILE), decode_again=True
    )
    return encoded_df.withColumn(
        "lossless", F.col("decoded") == F.coalesce("text", F.lit(""))
    ).drop("text", "decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output under its name in ``out_dir``."""
    store = Outputs(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.table(name, stage(spark, docs, sf_dir))
    return docs
