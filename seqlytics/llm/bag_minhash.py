"""BagMinHash (Ertl, 2018): signatures of shingle multisets whose collision rate is the weighted Jaccard similarity.

Each shingle has one rate-1 Poisson process per integer weight level (1, 2, 3, ...), and a text containing the
shingle ``n`` times uses the first ``n`` of them. Each point is assigned to a random signature component, which keeps
the earliest point. Two texts therefore match in a component if and only if the earliest point in the union of their
multisets is also in the intersection.

Levels are not simulated individually, but grouped into a hierarchy of blocks: 1, 2, 3-4, 5-8 and so on. One process
covers a whole block, and each of its points is assigned to a level by random bisection. A process terminates once
its time exceeds the maximum across its text's components. With ``m`` components, the cost per text is therefore
roughly the number of distinct shingles plus ``m log m`` points, rather than their product.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from seqlytics.llm.texts import (
    GOLDEN_GAMMA,
    TextBatch,
    mix64,
    counts_to_offsets,
    parent_indices,
    positions_in_list,
)

# A point's id is packed into the low bits of its arrival time, so a single minimum yields both.
_POINT_ID_MASK = np.uint64((1 << 24) - 1)
_POINTS_PER_STEP = 1 << 14


class ShingleBags(NamedTuple):
    """Shingle multisets for a batch of texts, stored as a flat array of hashes (sorted per text) with offsets."""

    shingles: np.ndarray
    offsets: np.ndarray

    def run_offsets(self) -> np.ndarray:
        """Return the offsets of the runs of identical shingles within each text."""
        is_boundary = np.ones(len(self.shingles) + 1, bool)
        is_boundary[1:-1] = self.shingles[1:] != self.shingles[:-1]
        is_boundary[self.offsets] = True
        return np.flatnonzero(is_boundary)

    def elements(self) -> np.ndarray:
        """Salt each shingle with its occurrence index, which reduces multiset overlap to set intersection."""
        return (
            self.shingles
            + positions_in_list(self.run_offsets()).view(np.uint64) * GOLDEN_GAMMA
        ).view(np.int64)


def build_shingle_bags(texts: TextBatch, width: int) -> ShingleBags:
    """Build shingles of ``width`` lower-cased words. A shorter text yields one shingle, or none if it has no words."""
    shingles, offsets = texts.lower().shingles(width)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    return ShingleBags(shingles, offsets)


class _PoissonProcesses(NamedTuple):
    """Poisson processes, each covering a block of ``levels`` weight levels of which its text uses the first ``seen``."""

    text: np.ndarray
    state: np.ndarray
    levels: np.ndarray
    seen: np.ndarray
    time: np.ndarray


def _init_processes(bags: ShingleBags) -> _PoissonProcesses:
    run_offsets = bags.run_offsets()
    weights = np.diff(run_offsets)
    block_offsets = counts_to_offsets(np.frexp(weights - 1)[1] + 1)
    run_idx = parent_indices(block_offsets)
    block_idx = positions_in_list(block_offsets)
    levels_below = (1 << block_idx) >> 1
    return _PoissonProcesses(
        text=parent_indices(bags.offsets)[run_offsets[run_idx]],
        state=mix64(bags.shingles[run_offsets[run_idx]] + block_idx.view(np.uint64)),
        levels=np.maximum(levels_below, 1).astype(np.uint32),
        seen=(weights[run_idx] - levels_below).astype(np.uint32),
        time=np.zeros(len(run_idx)),
    )


def compute_signatures(bags: ShingleBags, num_components: int) -> np.ndarray:
    """Return one signature per text, holding the id of each component's earliest point. Empty bags yield zeros."""
    min_points = np.full((len(bags.offsets) - 1, num_components), np.inf).view(
        np.uint64
    )
    active = _init_processes(bags)
    while len(active.text):
        num_steps = min(
            max(1, _POINTS_PER_STEP // len(active.text)), 4 * num_components
        )
        states = (
            active.state
            + np.arange(1, num_steps + 1, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        )
        draws = mix64(states)
        times = np.log(((draws >> 11).view(np.int64) + 1) * 2.0**-53) / active.levels
        times[0] -= active.time
        times = np.abs(np.cumsum(times, axis=0) if num_steps > 1 else times)

        random_bits = mix64(draws)
        # Select a level within the block, using one random bit per bisection.
        within_weight = (
            random_bits.astype(np.uint32) & (active.levels - 1)
        ) < active.seen
        slots = active.text * num_components + (
            (random_bits >> 32) * num_components >> 32
        ).view(np.int64)
        points = (times.view(np.uint64) & ~_POINT_ID_MASK) | (draws & _POINT_ID_MASK)
        np.minimum.at(min_points.ravel(), slots[within_weight], points[within_weight])

        active_idx = np.flatnonzero(
            (points[-1] & ~_POINT_ID_MASK) <= min_points.max(axis=1)[active.text]
        )
        active = _PoissonProcesses(
            *(
                field[active_idx]
                for field in active._replace(state=states[-1], time=times[-1])
            )
        )
    return min_points & _POINT_ID_MASK


def compute_band_keys(
    bags: ShingleBags, bands: int, rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened LSH keys, one per band of ``rows`` components, and per-text offsets. Empty bags have no keys."""
    non_empty = np.diff(bags.offsets) > 0
    signatures = compute_signatures(bags, bands * rows)[non_empty]
    salted_hashes = mix64(
        signatures + np.arange(1, bands * rows + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    return salted_hashes.reshape(-1, rows).sum(axis=1).view(
        np.int64
    ), counts_to_offsets(non_empty * bands)
