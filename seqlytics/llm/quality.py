"""Document quality rules, applied as a cascade that short-circuits on the first rejection."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlytics.llm.frames import bounded_sample, with_struct_fields
from seqlytics.llm.texts import (
    LETTER,
    Spans,
    TextBatch,
    list_sums,
    mix64,
    parent_indices,
    map_text_batches,
    to_struct_array,
    slice_text_batches,
    sanitize_text,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8


def _find_repeats(
    hashes: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and grouping keys of hashes that occur more than once within the same text."""
    keys = hashes + mix64(row_indices.view(np.uint64))
    sorted_keys = np.sort(keys)
    duplicate_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    positions = np.flatnonzero(
        pc.is_in(keys, duplicate_keys).to_numpy(zero_copy_only=False)
    )
    return positions, keys[positions]


def _count_marked_chars(texts: TextBatch, byte_mask: np.ndarray) -> np.ndarray:
    """Count the UTF-8 characters in each text that are selected by ``byte_mask``."""
    return texts.count(byte_mask & ((texts.data & 0xC0) != 0x80))


def count_words(texts: TextBatch) -> np.ndarray:
    return np.diff(texts.words().offsets)


def count_word_characters(texts: TextBatch) -> np.ndarray:
    return _count_marked_chars(texts, ~texts.blanks())


def count_symbols(texts: TextBatch) -> np.ndarray:
    return texts.count(
        np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
    )


def count_letters(texts: TextBatch) -> np.ndarray:
    return _count_marked_chars(texts, texts.classes() == LETTER)


def count_capitals(texts: TextBatch) -> np.ndarray:
    return texts.count((texts.data >= ord("A")) & (texts.data <= ord("Z")))


def _non_blank_lines(texts: TextBatch) -> Spans:
    lines = texts.runs(texts.data != ord("\n"))
    word_starts = texts.words().starts
    has_word = np.searchsorted(word_starts, lines.ends) > np.searchsorted(
        word_starts, lines.starts
    )
    return Spans(
        lines.starts[has_word],
        lines.ends[has_word],
        np.searchsorted(lines.starts[has_word], texts.offsets),
    )


def count_lines(texts: TextBatch) -> np.ndarray:
    """Count the non-blank lines in each text."""
    return np.diff(_non_blank_lines(texts).offsets)


def count_duplicate_lines(texts: TextBatch) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line of the same text."""
    lines = _non_blank_lines(texts)
    row_indices = parent_indices(lines.offsets)
    positions, keys = _find_repeats(texts.hashes(lines.starts, lines.ends), row_indices)
    duplicate_positions = np.delete(positions, np.unique(keys, return_index=True)[1])
    return np.bincount(row_indices[duplicate_positions], minlength=len(texts))


def count_repeated_words(texts: TextBatch) -> np.ndarray:
    """Count the words covered by repeated shingles of ``REPEAT_WINDOW`` words, including the first occurrence."""
    words = texts.words()
    shingles, offsets = texts.shingles(REPEAT_WINDOW)
    row_indices = parent_indices(offsets)
    positions, _ = _find_repeats(shingles, row_indices)
    first_word_indices = positions + (words.offsets - offsets)[row_indices[positions]]
    is_repeated = np.zeros(len(words.starts), bool)
    for shift in range(REPEAT_WINDOW):
        is_repeated[first_word_indices + shift] = True
    return list_sums(is_repeated, words.offsets)


def count_echoes(texts: TextBatch) -> np.ndarray:
    """Count the words that are identical to the preceding word."""
    hashes = texts.word_hashes()
    offsets = texts.words().offsets
    repeat_positions = np.setdiff1d(
        np.flatnonzero(hashes[1:] == hashes[:-1]) + 1, offsets
    )
    return np.diff(np.searchsorted(repeat_positions, offsets))


METRICS = {
    "n_words": count_words,
    "word_chars": count_word_characters,
    "n_symbols": count_symbols,
    "n_letters": count_letters,
    "n_capitals": count_capitals,
    "n_lines": count_lines,
    "n_dup_lines": count_duplicate_lines,
    "n_repeat_words": count_repeated_words,
    "n_echoes": count_echoes,
}


class TextMetrics(dict):
    """The ``METRICS`` of a text batch, keyed by name. Each is computed on first access and cached."""

    def __init__(self, texts: TextBatch, **precomputed: np.ndarray):
        super().__init__(precomputed)
        self.texts = texts

    def __missing__(self, name: str) -> np.ndarray:
        return self.setdefault(name, METRICS[name](self.texts))

    def only(self, mask: np.ndarray) -> TextMetrics:
        """Return the metrics for the texts selected by ``mask``, preserving cached values."""
        return TextMetrics(
            TextBatch(self.texts.strings.filter(mask)),
            **{name: self[name][mask] for name in self},
        )


class QualityRule(NamedTuple):
    """A named predicate that returns a boolean mask of the texts to reject."""

    name: str
    rejects: Callable[[TextMetrics], np.ndarray]


DEFAULT_RULES = (
    QualityRule("too_short", lambda metrics: metrics["n_words"] < 20),
    QualityRule(
        "repeated_passages",
        lambda metrics: 100 * metrics["n_repeat_words"] > 30 * metrics["n_words"],
    ),
    QualityRule(
        "repeated_lines",
        lambda metrics: 2 * metrics["n_dup_lines"] > metrics["n_lines"],
    ),
    QualityRule(
        "stuttering", lambda metrics: 3 * metrics["n_echoes"] > metrics["n_words"]
    ),
    QualityRule(
        "many_symbols", lambda metrics: 4 * metrics["n_symbols"] > metrics["n_words"]
    ),
    QualityRule(
        "few_letters", lambda metrics: 3 * metrics["n_letters"] < metrics["word_chars"]
    ),
    QualityRule(
        "shouting", lambda metrics: 5 * metrics["n_capitals"] > 2 * metrics["n_letters"]
    ),
    QualityRule(
        "split_words", lambda metrics: metrics["word_chars"] < 2 * metrics["n_words"]
    ),
)


def _profile_rules(
    sample_df: DataFrame, rules: Sequence[QualityRule]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run each rule independently and return the distinct rejection patterns, their counts and CPU time per rule."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, "text"):
            texts, results = TextBatch(batch["text"]), {}
            for index, rule in enumerate(rules):
                start_time = time.thread_time()
                results[f"rejects_{index}"] = rule.rejects(TextMetrics(texts))
                results[f"seconds_{index}"] = np.full(
                    len(texts), (time.thread_time() - start_time) / len(texts)
                )
            yield pa.record_batch(results)

    reject_cols, time_cols = (
        [f"{prefix}_{index}" for index in range(len(rules))]
        for prefix in ("rejects", "seconds")
    )
    profile_df = sample_df.mapInArrow(
        profile_batches,
        ", ".join(map("{} boolean, {} double".format, reject_cols, time_cols)),
    )
    pattern_rows = (
        profile_df.groupBy(*reject_cols)
        .agg(F.count("*"), *map(F.sum, time_cols))
        .collect()
    )
    stats = np.array(pattern_rows, float).reshape(-1, 2 * len(rules) + 1)
    return (
        stats[:, : len(rules)] > 0,
        stats[:, len(rules)],
        stats[:, len(rules) + 1 :].sum(axis=0),
    )


def order_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    *,
    id_col: str = "doc_id",
    text: str = "text",
    sample_size: int = 1000,
) -> list[QualityRule]:
    """Order the rules by cost and selectivity, profiled on at most ``sample_size`` documents, to reduce CPU time.

    Each step greedily picks the rule with the most rejections per CPU second among the documents that passed the
    earlier rules, so two rules that reject the same documents are not both placed early. Ties go to the cheaper
    rule. The order never changes which documents are kept.
    """
    keyed_df = documents.select(
        F.col(id_col).alias("key"), sanitize_text(text).alias("text")
    )
    patterns, counts, costs = _profile_rules(
        bounded_sample(keyed_df, "key", sample_size).select("text"), rules
    )
    remaining = list(range(len(rules)))
    ordered_rules = []
    while remaining:
        rejections_per_second = counts @ patterns / np.maximum(costs, 1e-9)
        best_index = max(
            remaining, key=lambda index: (rejections_per_second[index], -costs[index])
        )
        counts = counts * ~patterns[:, best_index]
        remaining.remove(best_index)
        ordered_rules.append(rules[best_index])
    return ordered_rules


def find_first_rejections(
    metrics: TextMetrics, rules: Sequence[QualityRule]
) -> pa.StringArray:
    """Return the name of the first rule that rejects each text, or null. Later rules skip already rejected texts."""
    rule_indices = np.full(len(metrics.texts), len(rules))
    remaining_rows = np.arange(len(rule_indices))
    for index, rule in enumerate(rules):
        rejected = rule.rejects(metrics)
        rule_indices[remaining_rows[rejected]] = index
        if rejected.all():
            break
        if rejected.any():
            remaining_rows = remaining_rows[~rejected]
            metrics = metrics.only(~rejected)
    return pa.array([rule.name for rule in rules] + [None], pa.string()).take(
        rule_indices
    )


def apply_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule],
    *,
    text: str = "text",
    report: Sequence[str] = (),
) -> DataFrame:
    """Apply the rules in order to each full text and add ``rejected_by`` (the first rejecting rule) and ``kept``.

    The ``METRICS`` named in ``report`` are added as columns, so they are computed for every text. Other metrics are
    computed only for texts that reach a rule that needs them. All metrics are 0 for a null or empty text.
    Rows are evaluated independently, so duplicate rows and null ids are preserved, and empty input gives empty output.
    Other columns pass through, but the new columns overwrite existing ones with the same name.
    """

    def evaluate_batch(texts: TextBatch) -> pa.Array:
        metrics = TextMetrics(texts)
        reported_metrics = {name: metrics[name] for name in report}
        rejected_by = find_first_rejections(metrics, rules)
        return to_struct_array(
            **reported_metrics, rejected_by=rejected_by, kept=rejected_by.is_null()
        )

    return_type = ", ".join(
        [f"{name} bigint" for name in report] + ["rejected_by string", "kept boolean"]
    )
    return with_struct_fields(
        documents, map_text_batches(text, evaluate_batch, return_type)
    )
