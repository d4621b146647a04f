"""Detect and redact credentials using fixed rules, plus a character-level CNN that classifies other candidates."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlytics.llm import char_cnn
from seqlytics.llm.calibration import PlattScaler, fit_platt, threshold_for_recall
from seqlytics.llm.frames import bounded_sample
from seqlytics.llm.secret_patterns import (
    CANDIDATE_PATTERNS,
    CONTEXT_AFTER,
    CONTEXT_BEFORE,
    RULE_PATTERNS,
    Finding,
    search_matches,
)
from seqlytics.llm.texts import TextBatch, map_text_batches, sanitize_text

MODEL_KIND = "model"

_HOLDOUT_INTERVAL = 5
_SECRET_TYPE = pa.struct(
    dict(
        kind=pa.string(),
        start=pa.int64(),
        end=pa.int64(),
        probability=pa.float64(),
        match_start=pa.int64(),
    )
)


class SecretModel(NamedTuple):
    """A character-level CNN with its probability calibration curve and decision threshold."""

    network: char_cnn.CharCNN
    curve: PlattScaler
    threshold: float

    def probabilities(self, examples: list[char_cnn.Example]) -> np.ndarray:
        return self.curve.probability(char_cnn.log_odds(self.network, examples))


def fit_secret_model(
    findings: DataFrame,
    *,
    recall: float = 0.98,
    max_findings: int = 20_000,
    steps: int = 1200,
    seed: int = 0,
) -> SecretModel:
    """Fit a model on at most ``max_findings`` distinct rows of ``before``, ``value``, ``after`` and ``is_secret``.

    A 20% holdout set is used to calibrate the probabilities and choose the threshold: 0.5, or lower if needed to
    achieve ``recall`` with 95% confidence. If the holdout set has too few secrets for that guarantee, every
    candidate is classified as a secret. Null texts are treated as empty and unlabelled rows are ignored. Both
    classes must be present.
    """
    leading_cols = F.right(
        sanitize_text("before"), F.lit(CONTEXT_BEFORE)
    ), sanitize_text("value")
    example = F.struct(
        *leading_cols, F.left(sanitize_text("after"), F.lit(CONTEXT_AFTER))
    )
    labelled_df = findings.filter("is_secret IS NOT NULL").select(
        F.struct(example, "is_secret").alias("finding")
    )
    rows = [
        row.finding
        for row in bounded_sample(labelled_df, "finding", max_findings).collect()
    ]
    if len({is_secret for _, is_secret in rows}) < 2:
        raise ValueError("the findings must hold both secrets and harmless strings")

    def split_examples_and_labels(
        pairs: list,
    ) -> tuple[list[char_cnn.Example], np.ndarray]:
        return [tuple(example) for example, _ in pairs], np.array(
            [is_secret for _, is_secret in pairs], bool
        )

    holdout_examples, labels = split_examples_and_labels(rows[::_HOLDOUT_INTERVAL])
    del rows[::_HOLDOUT_INTERVAL]
    network = char_cnn.train(*split_examples_and_labels(rows), steps, seed=seed)
    logits = char_cnn.log_odds(network, holdout_examples)
    scaler = fit_platt(logits, labels)
    return SecretModel(
        network,
        scaler,
        min(0.5, threshold_for_recall(scaler.probability(logits[labels]), recall)),
    )


def _scan(
    texts: TextBatch, model: SecretModel
) -> dict[int, list[tuple[Finding, float, int]]]:
    """Map each row that has secrets to its (finding, probability, match start) tuples, sorted by start, then kind."""
    row_matches = search_matches(texts.strings, RULE_PATTERNS + CANDIDATE_PATTERNS)
    row_texts = {row: texts.strings[row].as_py() for row in row_matches}
    probabilities = iter(
        model.probabilities(
            [
                finding.in_context(row_texts[row])
                for row in row_matches
                for finding, _ in row_matches[row]
            ]
        )
    )
    secrets = {}
    for row, matches in row_matches.items():
        covered_end = 0
        for (finding, match_start), probability in zip(matches, probabilities):
            is_rule_match = finding.rank < len(RULE_PATTERNS)
            if is_rule_match or (
                probability >= model.threshold and finding.end > covered_end
            ):
                if not is_rule_match:
                    finding, match_start = (
                        finding._replace(kind=MODEL_KIND),
                        finding.start,
                    )
                secrets.setdefault(row, []).append((finding, probability, match_start))
                covered_end = max(covered_end, finding.end)
    return secrets


def find_secrets(
    documents: DataFrame, model: SecretModel, *, text: str = "text"
) -> DataFrame:
    """Add a ``secrets`` array with each secret's ``kind``, ``start``, ``end``, ``probability`` and ``match_start``.

    The full text is scanned. ``start`` is the offset of the secret itself and ``match_start`` is the offset of the
    full rule match. They differ only for ``assign``, whose match begins with the name.

    Spans are measured in code points, end-exclusive and sorted by start, then by kind. The kinds ``assign``
    (a value assigned to a name such as password), ``access`` and ``hex`` are rule-based and always reported. The
    network scores every other candidate with its context, and the candidate is reported with kind ``model`` if it
    meets the threshold and is not contained in an earlier span. A null or empty text has no secrets. Rows are
    scanned independently, so duplicate rows and null ids are preserved, and empty input gives empty output. Other
    columns pass through, but an existing ``secrets`` column is overwritten.
    """

    def scan_batch(texts: TextBatch) -> pa.Array:
        secrets = _scan(texts, model)
        rows = (
            [
                (finding.kind, finding.start, finding.end, *details)
                for finding, *details in secrets.get(row, ())
            ]
            for row in range(len(texts))
        )
        return pa.array(rows, pa.list_(_SECRET_TYPE))

    return_type = "array<struct<kind: string, start: bigint, end: bigint, probability: double, match_start: bigint>>"
    return documents.withColumn(
        "secrets", map_text_batches(text, scan_batch, return_type)
    )


def redact_secrets(
    documents: DataFrame,
    model: SecretModel,
    *,
    text: str = "text",
    mark: str = "<SECRET>",
) -> DataFrame:
    """Replace the spans detected by ``find_secrets`` with ``mark``.

    Overlapping spans are merged into a single replacement. All other text, including nulls, is unchanged.
    """

    def redact_batch(texts: TextBatch) -> pa.Array:
        redacted = [None] * len(texts)
        for row, secrets in _scan(texts, model).items():
            original = texts.strings[row].as_py()
            parts = []
            cursor = 0
            for finding, *_ in secrets:
                if finding.start >= cursor:
                    parts += original[cursor : finding.start], mark
                cursor = max(cursor, finding.end)
            redacted[row] = "".join(parts) + original[cursor:]
        return pa.array(redacted, pa.string())

    return documents.withColumn(
        text, F.coalesce(map_text_batches(text, redact_batch, "string"), text)
    )
