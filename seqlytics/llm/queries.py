"""Queries that run each corpus operator with its production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.llm import (
    line_dedup,
    mixing,
    quality,
    toxicity,
    url_filter,
    warc,
    whitening,
)
from seqlytics.llm.embedding_dedup import link_embeddings
from seqlytics.llm.main_text import (
    extract_main_text,
    fit_extractor,
    bootstrap_training_pages,
)
from seqlytics.llm.secret_examples import bootstrap_training_findings
from seqlytics.llm.secret_patterns import RULE_PATTERNS
from seqlytics.llm.secret_scan import MODEL_KIND, find_secrets, fit_secret_model
from seqlytics.llm.tables import read_corpus_table
from seqlytics.llm.text_dedup import find_duplicate_classes
from seqlytics.llm.tokenization import Tokenizer, encode_texts

TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label embeddings with cosine similarity >= 0.93 and keep one per connected component."""
    return link_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), 0.93, label="label"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text and report its length."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(
        pages, fit_extractor(bootstrap_training_pages(pages))
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report its token count and digests of the token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    encoded_df = encode_texts(
        documents, Tokenizer.from_file(TOKENIZER_FILE, tokenizer_dir), decode_again=True
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents using five-word shingles and a similarity threshold of 0.8."""
    return find_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    documents = read_corpus_table(spark, data_dir, "documents")
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = quality.apply_rules(
        documents, quality.order_rules(documents), report=metric_cols
    )
    failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return evaluated_df.select(
        "doc_id",
        *metric_cols,
        failed.alias("base_failed"),
        (F.col("kept") & ~failed).alias("kept"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each row for a data mix as large as the corpus, with at most three copies."""
    plan_df = mixing.plan_mix(
        read_corpus_table(spark, data_dir, "documents"),
        mixing.round_robin_weights(SOURCE_WEIGHTS),
    )
    exploded_df = plan_df.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "n_rows"))
    )
    return exploded_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on the labels outside the holdout set."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored_df = toxicity.score_toxicity(
        documents,
        toxicity.fit_toxicity(documents, read_training_labels(spark, data_dir)),
    )
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        F.size("toxic_passages").alias("n_passages"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to the labels of documents from the same host."""
    pages, documents, labels = (
        read_corpus_table(spark, data_dir, name)
        for name in ("pages", "documents", "labels")
    )
    doc_verdicts = labels.withColumn("bad", F.expr("quality = 0 OR toxic = 1"))
    page_verdicts = url_filter.propagate_verdicts_to_pages(
        pages, documents, doc_verdicts
    )
    classified_df = url_filter.classify_urls(
        pages, url_filter.create_rule_table(spark, URL_RULES), page_verdicts
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    manifest = warc.write_warc(read_corpus_table(spark, data_dir, "pages"), out_dir)
    records = warc.resolve_revisits(warc.read_warc(manifest, with_payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document: counts and a digest of the rule-based matches, and a list of all spans.

    A rule-based span covers the full match, so an assignment's span runs from the name to the end of the value.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    scanned_df = find_secrets(
        documents, fit_secret_model(bootstrap_training_findings(documents))
    )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda secret: secret["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def to_sort_key(secret: Column) -> Column:
        rank = F.array_position(
            F.lit([*(rule.kind for rule in RULE_PATTERNS), MODEL_KIND]), secret["kind"]
        )
        span = F.concat_ws(":", secret["kind"], secret["match_start"], secret["end"])
        return F.struct(
            secret["match_start"].alias("start"), rank.alias("rank"), span.alias("span")
        )

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sort_key))["span"], ","
        )

    rule_matches = F.filter("secrets", lambda secret: secret["kind"] != MODEL_KIND)
    return scanned_df.select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in RULE_PATTERNS),
        F.sha2(format_spans(rule_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def repeated_lines(
    spark: SparkSession, data_dir: str, min_documents: int = 10
) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents; report line counts and a digest of the kept text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    cleaned_df = line_dedup.drop_repeated_lines(
        documents, line_dedup.build_line_index(documents), min_documents
    )
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def _scaled_deviation(point_col: str, model: whitening.WhiteningModel) -> Column:
    """Return the exact squared distance between ``model.count * point`` and ``model.sums``, or null on overflow."""
    sums = F.lit(model.sums.tolist()).try_cast("array<bigint>")
    diffs = F.zip_with(
        point_col,
        sums,
        lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(model.count)), total),
    )
    return F.aggregate(
        diffs,
        F.lit(0).cast("bigint"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 4, resolution: int = 256
) -> DataFrame:
    """Quantize each valid embedding to ``resolution`` steps per unit and return its leading whitened components."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    quantized_df = embeddings.select(
        "vec_id", whitening.quantize_vector("embedding", resolution).alias("point")
    )
    model = whitening.fit_whitening(quantized_df, components, "point")
    whitened_df = whitening.whiten(quantized_df, model, "point").withColumn(
        "deviation", _scaled_deviation("point", model)
    )
    return whitened_df.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.count).cast("bigint").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        F.lit(model.identity_error).alias("identity_error"),
    )
