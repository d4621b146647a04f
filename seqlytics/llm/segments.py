"""Find the maximal-scoring segments of a score sequence and estimate their statistical significance."""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    lower: int


def maximal_segments(scores: Iterable[float]) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments as (start, end, score) in linear time (Ruzzo and Tompa, 1999).

    These are the highest-scoring segment and, recursively, the highest-scoring segments to its left and right,
    until no segment with a positive score remains.
    """
    candidates: list[_Candidate] = []
    total = 0.0
    for position, score in enumerate(scores):
        start = position
        total_before = total
        total = total + score
        if score <= 0:
            continue
        lower = len(candidates) - 1
        while True:
            # ``lower`` links each candidate to the nearest earlier one that starts at a lower cumulative score.
            while lower >= 0 and candidates[lower].total_before >= total_before:
                lower = candidates[lower].lower
            if lower < 0 or candidates[lower].total_after >= total:
                break
            merged = candidates[lower]
            del candidates[lower:]
            start = merged.start
            total_before = merged.total_before
            lower = merged.lower
        candidates.append(_Candidate(start, position + 1, total_before, total, lower))
    return [
        (segment.start, segment.end, segment.total_after - segment.total_before)
        for segment in candidates
    ]


class ExtremeValueDistribution(NamedTuple):
    """The null distribution of high-scoring segments (Karlin and Altschul, 1990).

    In a sequence of length ``n``, the expected number of segments scoring at least ``s`` is
    ``rate * n * exp(-decay * s)``, so the maximum score follows a Gumbel distribution.
    """

    decay: float
    rate: float

    def surprise(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the negative log p-value of each segment score, given the length of its sequence."""
        log_expected = np.log(self.rate * lengths) - self.decay * scores
        # Clip to avoid underflow in exp. A very small expected count is effectively equal to the p-value.
        clipped = np.maximum(log_expected, -30)
        return clipped - log_expected - np.log(-np.expm1(-np.exp(clipped)))


def fit_extreme_value_distribution(
    n_segments: float, score_sum: float, length_sum: float, min_score: float
) -> ExtremeValueDistribution:
    """Fit the distribution to all segments scoring at least ``min_score`` in background sequences.

    Log-odds scores have a theoretical decay of 1, so the estimate is capped at 1 to rule out lighter tails. A
    pseudocount of one segment with that decay keeps the fit defined when there is no data.
    """
    decay = min(1.0, (n_segments + 1) / (score_sum - n_segments * min_score + 1))
    return ExtremeValueDistribution(
        decay, (n_segments + 1) / (length_sum + 1) * math.exp(decay * min_score)
    )
