"""Translate product titles between Chinese and English with a recurrent encoder-decoder model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.arrays import collect_ordered
from seqlytics.functions.numeric import integer_divide
from seqlytics.ml.encoder_decoder import (
    BOUNDARY_TOKEN_ID,
    init_translator_weights,
    translate_ids,
    translation_loss,
)
from seqlytics.ml.local_sgd import (
    Schedule,
    Weights,
    read_weights,
    train,
    write_losses,
    write_weights,
)
from seqlytics.operators.sampling import stratified_split
from seqlytics.operators.vocabulary import build_vocabulary, encode_tokens
from seqlytics.plans.text.titles import build_title_pairs
from seqlytics.plans.text.translation import compute_overlap_scores, add_ngram_matches
from seqlytics.plans.web.products import parse_products
from seqlytics.session import map_concurrently, run_concurrently
from seqlytics.sources.files import read_parquet
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.tables import read_table
from seqlytics.sources.workspace import materialize

MAX_CHUNK_TOKENS = 64
MAX_VOCAB_SIZE = 8000

# Shared id for tokens beyond the vocabulary size limit. The model reads and predicts it, but it decodes to no text.
OOV_TOKEN_ID = BOUNDARY_TOKEN_ID + 1

_SIDES = ("source", "target")


def split_into_chunks(
    titles: DataFrame, id_cols: list[str], piece_tokens: int
) -> DataFrame:
    """Split each ``url``'s token id arrays into the fewest evenly sized chunks of at most ``piece_tokens`` tokens.

    All ``id_cols`` in a row are split into the same number of chunks.
    """
    max_length = F.greatest(*map(F.size, id_cols), F.lit(1))
    num_chunks = integer_divide(max_length + (piece_tokens - 1), piece_tokens)

    def slice_ids(id_col: str, chunk_index: Column) -> Column:
        start, end = (
            integer_divide(boundary * F.size(id_col), num_chunks).cast("int")
            for boundary in (chunk_index, chunk_index + 1)
        )
        return F.slice(id_col, start + 1, end - start).alias(id_col)

    def build_chunk(chunk_index: Column) -> Column:
        return F.struct(
            chunk_index.alias("piece_no"),
            *(slice_ids(id_col, chunk_index) for id_col in id_cols),
        )

    chunks = F.transform(F.sequence(F.lit(0), num_chunks - 1), build_chunk)
    return titles.select(*titles.drop(*id_cols).columns, F.inline_outer(chunks))


def _ids(
    titles: DataFrame, key_cols: list[str], side: str, vocabulary: DataFrame
) -> DataFrame:
    return encode_tokens(
        titles, key_cols, f"{side}_tokens", vocabulary
    ).withColumnRenamed("token_ids", side)


@dataclass(frozen=True)
class NeuralTranslator:
    """Model weights and the saved source and target vocabularies, which map ``token`` to ``token_id``."""

    weights: Weights
    source_vocabulary: DataFrame
    target_vocabulary: DataFrame

    @classmethod
    def load(cls, model_store: Outputs) -> NeuralTranslator:
        """Load a translator saved by ``fit_translator``."""
        paths = (model_store.path(f"{side}_vocabulary") for side in _SIDES)
        schema = "token string, token_id int"
        return cls(
            read_weights(model_store),
            *(read_parquet(model_store.spark, path, schema) for path in paths),
        )

    def translate(
        self, titles: DataFrame, piece_tokens: int = MAX_CHUNK_TOKENS
    ) -> DataFrame:
        """Add the space-separated ``translation`` of each ``url``'s ``source_tokens``. Unseen tokens are skipped."""
        chunks = split_into_chunks(
            _ids(titles, ["url"], "source", self.source_vocabulary),
            ["source"],
            piece_tokens,
        )
        translated_chunks = chunks.select(
            "url", "piece_no", translate_ids(self.weights, "source").alias("ids")
        )
        exploded_ids = translated_chunks.select(
            "url", "piece_no", F.posexplode_outer("ids").alias("place", "token_id")
        )
        tokens_by_url = exploded_ids.join(
            self.target_vocabulary.filter(F.col("token_id") != OOV_TOKEN_ID), "token_id"
        ).groupBy("url")
        translations = tokens_by_url.agg(
            F.array_join(collect_ordered("token", "piece_no", "place"), " ").alias(
                "translation"
            )
        )
        return titles.join(translations, "url", "left").fillna("", "translation")


def fit_translator(
    pairs: DataFrame,
    out: Outputs,
    schedule: Schedule,
    units: int,
    own_ids: int = MAX_VOCAB_SIZE,
    piece_tokens: int = MAX_CHUNK_TOKENS,
) -> NeuralTranslator:
    """Train a translator on the 'train' ``split`` of the materialized ``pairs`` and save it to ``out``.

    The remaining pairs are used for early stopping. Only the ``own_ids`` most frequent tokens in each language get
    their own embeddings, which bounds the model size.
    """

    def fit_vocabulary(side: str) -> tuple[DataFrame, int, int]:
        train_pairs = pairs.filter("split = 'train'")
        full_vocabulary = build_vocabulary(
            train_pairs, f"{side}_tokens", by_frequency=True, first_id=OOV_TOKEN_ID + 1
        )
        token_id = F.when(
            F.col("token_id") <= OOV_TOKEN_ID + own_ids, F.col("token_id")
        ).otherwise(OOV_TOKEN_ID)
        vocabulary = out.table(
            f"{side}_vocabulary", full_vocabulary.withColumn("token_id", token_id)
        )
        max_id, token_count = vocabulary.agg(
            F.max("token_id"), F.sum("occurrences")
        ).first()
        return vocabulary, (max_id or OOV_TOKEN_ID) + 1, token_count or 1

    vocabularies, vocab_sizes, (source_token_count, target_token_count) = zip(
        *map_concurrently(out.spark, fit_vocabulary, _SIDES)
    )
    source, target = (
        _ids(pairs, ["url", "split"], *side_and_vocab)
        for side_and_vocab in zip(_SIDES, vocabularies)
    )
    examples = split_into_chunks(
        source.join(target, ["url", "split"]), list(_SIDES), piece_tokens
    ).selectExpr(
        "url",
        "piece_no",
        *_SIDES,
        "split = 'train' AS is_train",
        "size(target) + 1D AS weight",
    )
    initial_weights = init_translator_weights(
        *vocab_sizes, source_token_count / target_token_count, units, schedule.seed
    )
    weights, loss_history = train(
        examples, ["url", "piece_no"], translation_loss, initial_weights, schedule
    )
    run_concurrently(
        out.spark,
        lambda: write_weights(out, weights),
        lambda: write_losses(out, loss_history),
    )
    return NeuralTranslator(weights, *vocabularies)


def title_neural_translation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    to_chinese: bool = False,
    units: int = 48,
    own_ids: int = MAX_VOCAB_SIZE,
    piece_tokens: int = MAX_CHUNK_TOKENS,
    max_epochs: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Train an encoder-decoder on 80% of the product titles, translate all titles, and evaluate on the other 20%.

    ``translation`` and ``target_text`` are space-separated words or Chinese characters. Titles longer than
    ``piece_tokens`` tokens are translated in evenly sized chunks. The validation set is also used for early stopping.
    To skip training, set ``model_dir`` to the ``out_dir`` of a previous run with the same translation direction.
    """
    out = Outputs(spark, out_dir)
    products = parse_products(read_table(spark, data_dir, "crawled_pages"))
    tokens_without_markers = F.slice("target_tokens", 2, F.size("target_tokens") - 2)
    target_cols = {
        "target_tokens": tokens_without_markers,
        "target_text": F.array_join(tokens_without_markers, " "),
    }
    pairs = materialize(
        build_title_pairs(products, to_chinese=to_chinese).withColumns(target_cols)
    )
    pairs = stratified_split(pairs, "url", [], {"validation": 0.2}, seed)
    if model_dir:
        translator = NeuralTranslator.load(Outputs(spark, model_dir))
    else:
        schedule = Schedule(max_epochs, sweeps=4, decay=0.1, dropout=0.3, seed=seed)
        translator = fit_translator(pairs, out, schedule, units, own_ids, piece_tokens)
    texts = translator.translate(pairs, piece_tokens).drop(
        "source_tokens", "target_tokens"
    )
    translations = out.table("translations", add_ngram_matches(materialize(texts)))
    out.csv(
        "validation_scores",
        compute_overlap_scores(translations.filter("split = 'validation'")),
    )
    return translations.drop("matched_pairs")
