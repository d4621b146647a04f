"""Toxic passage and document detection using maximal-scoring segments of token log-odds."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqlytics.llm.calibration import PlattScaler, fit_platt
from seqlytics.llm.frames import (
    bounded_sample,
    temp_column_name,
    stored,
    with_struct_fields,
)
from seqlytics.llm.segments import (
    ExtremeValueDistribution,
    fit_extreme_value_distribution,
    maximal_segments,
)
from seqlytics.llm.texts import (
    DIGIT,
    Spans,
    TextBatch,
    list_sums,
    to_list_array,
    mix64,
    counts_to_offsets,
    parent_indices,
    map_text_batches,
    to_struct_array,
    slice_text_batches,
    sanitize_text,
)
from seqlytics.operators.bounded import create_small_dataframe
from seqlytics.sources.workspace import release_materialized

NUM_FOLDS = 5

# Prefix lengths used as word stems, so that rare inflections of a toxic word share their counts.
STEM_BYTES = (4, 6)

# Dirichlet prior pseudocount per token, split between the classes in proportion to their total token counts.
PRIOR_COUNT = 1.0

# Minimum log-odds and G statistic (p < 0.001) for a token to be included in the lexicon.
MIN_LOG_ODDS = 2.0
MIN_G_STATISTIC = 10.83

_ALL_WORDS_KEY = 0
_COUNT_COLUMNS = ("bad", "good", "bad_texts")
_COUNT_SLICE_BYTES = 2 << 20
_PASSAGES_SCHEMA = (
    "array<struct<start: bigint, end: bigint, log_odds: double, p_value: double>>"
)


class Tokens(NamedTuple):
    """Alphanumeric tokens of lowercased texts. ``keys`` has one row of word hashes and one row per stem length."""

    texts: TextBatch
    spans: Spans
    keys: np.ndarray


def tokenize(texts: TextBatch) -> Tokens:
    lowercased = texts.lower()
    starts, ends, _ = spans = lowercased.runs(lowercased.classes() <= DIGIT)
    stem_hashes = (
        lowercased.hashes(starts, np.minimum(ends, starts + length)) + length
        for length in STEM_BYTES
    )
    return Tokens(
        lowercased, spans, np.stack([lowercased.hashes(starts, ends), *stem_hashes])
    )


class Segments(NamedTuple):
    """Scored segments from token ``first`` to token ``last`` inclusive, grouped by text using ``offsets``."""

    first: np.ndarray
    last: np.ndarray
    scores: np.ndarray
    offsets: np.ndarray


class Lexicon(NamedTuple):
    """Log-odds of the tokens that indicate toxicity, and a pooled negative background score for all other tokens."""

    keys: np.ndarray
    log_odds: np.ndarray
    background: float

    def segments(self, tokens: Tokens) -> Segments:
        """Find all maximal-scoring segments. Each word takes the highest score among itself and its stems."""
        lexicon_indices = (
            pc.index_in(tokens.keys.ravel(), pa.array(self.keys))
            .fill_null(len(self.keys))
            .to_numpy()
        )
        scores = (
            np.append(self.log_odds, 0.0)[lexicon_indices]
            .reshape(tokens.keys.shape)
            .max(axis=0)
        )
        hits = np.flatnonzero(scores)
        # Collapse the run of background tokens before each hit into a single scan step.
        step_scores = np.column_stack(
            ((np.diff(hits, prepend=-1) - 1) * self.background, scores[hits])
        )
        hit_offsets = np.searchsorted(hits, tokens.spans.offsets)
        segments = [
            (hits[hit_start + start // 2], hits[hit_start + end // 2], score)
            for hit_start, hit_end in pairwise(np.unique(hit_offsets).tolist())
            for start, end, score in maximal_segments(
                step_scores[hit_start:hit_end].ravel()[1:].tolist()
            )
        ]
        first, last, segment_scores = np.array(segments).reshape(-1, 3).T
        first = first.astype(np.int64)
        last = last.astype(np.int64)
        return Segments(
            first, last, segment_scores, np.searchsorted(first, tokens.spans.offsets)
        )


class ToxicityModel(NamedTuple):
    """A lexicon, the null distribution of its segment scores in clean texts, and a surprisal-to-probability scaler."""

    lexicon: Lexicon
    chance: ExtremeValueDistribution
    curve: PlattScaler


def _combine_surprisals(surprisals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each text's segment surprisals as in Fisher's method, log-scaled so that long texts do not dominate."""
    return np.log1p(list_sums(surprisals, offsets, float))


def _compute_family_hashes(texts: TextBatch) -> pa.Array:
    """Return each text's minimum shingle hash, which it shares with its exact and most of its near duplicates."""
    shingles, offsets = texts.shingles(5)
    min_hashes = np.zeros(len(texts), np.uint64)
    non_empty = np.diff(offsets) > 0
    min_hashes[non_empty] = np.minimum.reduceat(shingles, offsets[:-1][non_empty])
    return pa.array(min_hashes.view(np.int64))


def _sample_labelled(
    documents: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    valid_labels = (
        labels.filter("id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled = documents.join(
        F.broadcast(bounded_sample(valid_labels, "id", max_labelled)), "id"
    )
    labelled = sampled.groupBy("id", "toxic").agg(F.max("text").alias("text"))
    return labelled.select(
        "text",
        "toxic",
        F.xxhash64(
            map_text_batches("text", _compute_family_hashes, "bigint"), "toxic"
        ).alias("family"),
    )


def _with_fold_and_weight(sample: DataFrame) -> DataFrame:
    """Add ``fold`` and ``weight`` so that each family of duplicates falls in one fold and has a total weight of 1.

    The sample is bounded, so the per-family weights are small enough to broadcast.
    """
    weights = sample.groupBy("family").agg((1 / F.count("*")).alias("weight"))
    return sample.join(F.broadcast(weights), "family").withColumn(
        "fold", F.pmod("family", NUM_FOLDS)
    )


def _distinct_words(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the token keys of each text's distinct words, and the index of the text containing each word."""
    tokens = tokenize(texts)
    text_indices = parent_indices(tokens.spans.offsets)
    _, first_indices = np.unique(
        tokens.keys[0] + mix64(text_indices.view(np.uint64)), return_index=True
    )
    return tokens.keys[:, first_indices], text_indices[first_indices]


def _token_count_contributions(batch: pa.RecordBatch) -> pa.Table:
    """Return each text's weighted contribution to the counts of each of its tokens."""
    keys, text_indices = _distinct_words(TextBatch(batch["text"]))
    _, first_indices, form_counts = np.unique(
        keys + mix64(text_indices.view(np.uint64)),
        return_index=True,
        return_counts=True,
    )

    row_indices = np.concatenate(
        (np.tile(text_indices, len(keys))[first_indices], np.arange(len(batch)))
    )
    keys = np.concatenate(
        (
            keys.ravel()[first_indices].view(np.int64),
            np.full(len(batch), _ALL_WORDS_KEY),
        )
    )
    counts = np.concatenate(
        (form_counts, np.bincount(text_indices, minlength=len(batch)))
    )
    weights = batch["weight"].to_numpy()[row_indices]
    toxic_weights = weights * batch["toxic"].to_numpy(zero_copy_only=False)[row_indices]
    contributions = {
        "bad": toxic_weights * counts,
        "good": (weights - toxic_weights) * counts,
        "bad_texts": toxic_weights,
    }
    return pa.table(
        {"key": keys, "fold": batch["fold"].take(row_indices), **contributions}
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute weighted token counts by fold and class over each text's distinct words.

    The total count of those words is stored under ``_ALL_WORDS_KEY``. A repeated word counts once per text, but each
    distinct word form adds to its stem's count. ``bad_texts`` counts each toxic text once.
    """
    aggregations = [(name, "sum") for name in _COUNT_COLUMNS]
    for batch in slice_text_batches(batches, "text", limit=_COUNT_SLICE_BYTES):
        aggregated = (
            _token_count_contributions(batch)
            .group_by(["key", "fold"], use_threads=False)
            .aggregate(aggregations)
        )
        yield from aggregated.select(
            ["key", "fold", *(f"{name}_sum" for name in _COUNT_COLUMNS)]
        ).to_batches()


def _log_odds_and_g() -> tuple[Column, Column]:
    """Compute the smoothed log-odds ratio (Monroe et al., 2008) and G statistic from ``bad``, ``good`` and their totals."""
    toxic_count, clean_count, toxic_total, clean_total = map(
        F.col, ("bad", "good", "all_bad", "all_good")
    )

    def log_odds(count: Column, total: Column) -> Column:
        prior = PRIOR_COUNT * total / (toxic_total + clean_total)
        return F.log((count + prior) / (total - count + prior))

    def g_term(count: Column, total: Column) -> Column:
        return F.when(
            count > 0,
            2
            * count
            * F.log(
                count
                * (toxic_total + clean_total)
                / total
                / (toxic_count + clean_count)
            ),
        ).otherwise(0.0)

    return log_odds(toxic_count, toxic_total) - log_odds(
        clean_count, clean_total
    ), g_term(toxic_count, toxic_total) + g_term(clean_count, clean_total)


def _fit_lexicons(sample: DataFrame) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by a final lexicon trained on all folds."""
    schema = ", ".join(
        [
            "key bigint",
            "fold bigint",
            *(f"{name}_sum double" for name in _COUNT_COLUMNS),
        ]
    )
    partial_counts = sample.mapInArrow(_count_tokens, schema)

    def sum_excluding_fold(fold: int) -> Column:
        is_training = (F.col("fold") != fold).cast("int")
        sums = (
            F.sum(is_training * F.col(f"{name}_sum")).alias(name)
            for name in _COUNT_COLUMNS
        )
        return F.struct(F.lit(fold).alias("left_out"), *sums)

    counts_by_key = partial_counts.groupBy("key").agg(
        F.array(*map(sum_excluding_fold, range(NUM_FOLDS + 1))).alias("counts")
    )
    counts = stored(
        counts_by_key.select("key", F.inline("counts")).filter("bad_texts > 1.5")
    )
    totals = (
        counts.filter(F.col("key") == _ALL_WORDS_KEY)
        .drop("key")
        .filter("good > 0")
        .collect()
    )

    log_odds, g_statistic = _log_odds_and_g()
    frequencies = {name: F.col(name) / F.col(f"all_{name}") for name in ("bad", "good")}
    totals = F.broadcast(
        create_small_dataframe(
            sample.sparkSession, totals, "left_out int, all_bad double, all_good double"
        )
    )
    is_significant = (log_odds >= MIN_LOG_ODDS) & (g_statistic >= MIN_G_STATISTIC)
    entries = (
        counts.filter(F.col("key") != _ALL_WORDS_KEY)
        .join(totals, "left_out")
        .filter(is_significant)
    )
    table = entries.select(
        "left_out",
        "key",
        F.round(log_odds, 6),
        frequencies["bad"] - frequencies["good"],
    ).toArrow()
    release_materialized(counts)

    held_out_folds, keys, scores, excess_frequencies = (
        column.to_numpy() for column in table.sort_by("key").columns
    )
    lexicons = []
    for fold in range(NUM_FOLDS + 1):
        fold_mask = held_out_folds == fold
        # Toxic texts put more probability mass on lexicon tokens than clean texts, leaving that much less for other words.
        excess_mass = np.clip(
            excess_frequencies[fold_mask].sum() / (1 + len(STEM_BYTES)), 1e-3, 0.5
        )
        lexicons.append(
            Lexicon(
                keys[fold_mask].view(np.uint64),
                scores[fold_mask],
                round(math.log1p(-excess_mass), 6),
            )
        )
    return lexicons


def _calibrate(
    sample: DataFrame, lexicons: list[Lexicon]
) -> tuple[ExtremeValueDistribution, PlattScaler]:
    """Fit the null distribution and Platt scaler on out-of-fold scores, so no lexicon scores a family it was fit on."""

    def score_out_of_fold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, "text"):
            for fold in pc.unique(batch["fold"]).to_pylist():
                fold_rows = batch.filter(pc.equal(batch["fold"], fold))
                tokens = tokenize(TextBatch(fold_rows["text"]))
                segments = lexicons[fold].segments(tokens)
                results = {
                    "length": np.diff(tokens.spans.offsets),
                    "scores": to_list_array(segments.scores, segments.offsets),
                }
                yield pa.record_batch(
                    {
                        "toxic": fold_rows["toxic"],
                        "weight": fold_rows["weight"],
                        **results,
                    }
                )

    scored = sample.mapInArrow(
        score_out_of_fold,
        "toxic boolean, weight double, length bigint, scores array<double>",
    ).toArrow()
    is_toxic, weights, lengths = (
        scored[name].to_numpy() for name in ("toxic", "weight", "length")
    )
    scores = pc.list_flatten(scored["scores"]).to_numpy()
    offsets = counts_to_offsets(pc.list_value_length(scored["scores"]).to_numpy())

    clean_weights = weights * ~is_toxic
    text_indices = parent_indices(offsets)
    sums = (
        math.fsum(terms)
        for terms in (
            clean_weights[text_indices],
            clean_weights[text_indices] * scores,
            clean_weights * lengths,
        )
    )
    null_distribution = fit_extreme_value_distribution(*sums, MIN_LOG_ODDS)
    return null_distribution, fit_platt(
        _combine_surprisals(
            null_distribution.surprise(scores, lengths[text_indices]), offsets
        ),
        is_toxic,
        weights,
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_labelled: int = 100_000,
) -> ToxicityModel:
    """Fit a toxicity model on the full texts of up to ``max_labelled`` documents labelled 0 or 1 in ``labels``.

    Labels with a null id or value are ignored, and a document with conflicting labels is treated as toxic. Rows are
    deduplicated by id, and exact and most near duplicates of a text are weighted to count as a single example.
    Unless both classes are present, the model flags nothing as toxic.
    """
    texts = documents.select(
        F.col(id_col).alias("id"), sanitize_text(text).alias("text")
    )
    boolean_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label).cast("boolean").alias("toxic")
    )
    sample = stored(_sample_labelled(texts, boolean_labels, max_labelled))
    lexicons = _fit_lexicons(_with_fold_and_weight(sample))
    model = ToxicityModel(
        lexicons[NUM_FOLDS], *_calibrate(_with_fold_and_weight(sample), lexicons)
    )
    release_materialized(sample)
    return model


def _extract_toxic_passages(
    tokens: Tokens, segments: Segments, p_values: np.ndarray, significance: float
) -> pa.ListArray:
    is_significant = p_values <= significance
    continuation_positions = np.flatnonzero((tokens.texts.data & 0xC0) == 0x80)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_positions, byte_offsets)

    text_starts = to_code_point_offsets(tokens.texts.offsets)[
        parent_indices(segments.offsets)[is_significant]
    ]
    passages = to_struct_array(
        start=to_code_point_offsets(tokens.spans.starts[segments.first[is_significant]])
        - text_starts,
        end=to_code_point_offsets(tokens.spans.ends[segments.last[is_significant]])
        - text_starts,
        log_odds=segments.scores[is_significant],
        p_value=p_values[is_significant],
    )
    return to_list_array(
        passages, counts_to_offsets(list_sums(is_significant, segments.offsets))
    )


def _scores(text: str, model: ToxicityModel, significance: float) -> Column:
    def score_batch(texts: TextBatch) -> pa.Array:
        tokens = tokenize(texts)
        segments = model.lexicon.segments(tokens)
        surprisals = model.chance.surprise(
            segments.scores,
            np.diff(tokens.spans.offsets)[parent_indices(segments.offsets)],
        )
        probabilities = model.curve.probability(
            _combine_surprisals(surprisals, segments.offsets)
        )
        return to_struct_array(
            toxicity=np.where(
                np.diff(segments.offsets) > 0,
                probabilities,
                np.minimum(probabilities, 0.49),
            ),
            toxic_passages=_extract_toxic_passages(
                tokens, segments, np.exp(-surprisals), significance
            ),
        )

    return map_text_batches(
        text, score_batch, f"toxicity double, toxic_passages {_PASSAGES_SCHEMA}"
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    text: str = "text",
    significance: float = 0.05,
) -> DataFrame:
    """Add ``toxicity``, the probability that the text as a whole is toxic, and ``toxic_passages``.

    The passages are all maximal segments with a ``p_value`` of at most ``significance``. The p-value is the
    probability of a segment scoring at least as high in a clean text of the same length. ``start`` and ``end`` are
    code point offsets.

    Only the text column is read. A text with no lexicon tokens, such as a null or empty one, has no passages and a
    toxicity below 0.5. Rows are scored independently, so duplicate rows and null ids are preserved, and empty input
    returns no rows. Other columns pass through, but existing columns with the same names as the new ones are
    overwritten.
    """
    return with_struct_fields(documents, _scores(text, model, significance))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    text: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows, unchanged, whose toxicity as computed by ``score_toxicity`` is below ``threshold``."""
    score_col = temp_column_name()
    return (
        documents.withColumn(score_col, _scores(text, model, 0.0))
        .filter(F.col(score_col)["toxicity"] < threshold)
        .drop(score_col)
    )
