"""Binary codes for unit vectors by iterative quantisation (Gong and Lazebnik, 2011), split into hash table keys."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

_ROTATION_STEPS = 20
_NUM_PROBES = 2000
_SKETCH_BITS = 128


class CodeSizeLimits(NamedTuple):
    """Upper limits on the number of principal ``axes`` used to learn codes and on ``key_bits`` per key (at most 63).

    Recall is calibrated with these limits applied, so they affect only the number of false-positive candidate pairs.
    """

    axes: int = 128
    key_bits: int = 48


class HammingIndex(NamedTuple):
    """A multi-index hashing scheme that splits each code into ``tables`` substring keys (Norouzi et al., 2012).

    ``planes`` has one row per dimension and one column per bit. Two vectors form a candidate pair if they share a
    substring key and the Hamming distance between their full codes is at most ``radius``. A code's leading bits are
    its sketch; a sketch distance above ``sketch_radius`` identifies a false-positive collision.
    """

    centre: np.ndarray
    planes: np.ndarray
    tables: int
    radius: int
    sketch_radius: int

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row of substring keys per vector."""
        return self.keys_and_sketches(vectors, range(self.tables))[0]

    def keys_and_sketches(
        self, vectors: np.ndarray, tables: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's keys for a contiguous range of ``tables``, and its sketch as two 64-bit words."""
        centred = to_unit_vectors(vectors, len(self.centre)) - self.centre
        key_bits = self.planes.shape[1] // self.tables
        bits = (
            centred @ self.planes[:, tables.start * key_bits : tables.stop * key_bits]
            > 0
        )
        prefix = centred @ self.planes[:, :_SKETCH_BITS] > 0
        sketches = np.packbits(
            np.pad(prefix, ((0, 0), (0, _SKETCH_BITS - prefix.shape[1])))
        ).view(np.uint64)
        return _pack_substring_keys(bits, len(tables), key_bits), sketches.reshape(
            len(vectors), -1
        )


def to_unit_vectors(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """Resize rows to ``dimensions`` and L2-normalise them. Short rows are zero-padded; long rows wrap and are summed."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % dimensions)))
    folded = padded.reshape(len(vectors), -1, dimensions).sum(axis=1)
    scaled = folded / np.maximum(
        np.abs(folded).max(axis=1, keepdims=True), np.finfo(float).smallest_subnormal
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _pack_substring_keys(bits: np.ndarray, tables: int, key_bits: int) -> np.ndarray:
    return bits[:, : tables * key_bits].reshape(len(bits), tables, key_bits) @ (
        1 << np.arange(key_bits)
    )


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation that minimises the quantisation error between centred points and hypercube vertices.

    Starting from a random rotation, alternate between assigning points to their nearest vertices and solving the
    orthogonal Procrustes problem for that assignment.
    """
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2)).Q
    for _ in range(_ROTATION_STEPS):
        # The small regularisation term keeps the rotation unchanged along zero-variance directions.
        u, _, vt = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-6 * rotation
        )
        rotation = u @ vt
    return rotation


def _sample_pairs_at_angle(
    points: np.ndarray, angle: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample unit vectors and pair each with a copy rotated by ``angle`` along a direction in which the data varies."""
    anchors, sample_a, sample_b = points[
        rng.integers(len(points), size=(3, _NUM_PROBES))
    ]
    tangents = sample_b - sample_a + 1e-6 * rng.standard_normal(anchors.shape)
    tangents -= np.vecdot(tangents, anchors)[:, None] * anchors
    return anchors, math.cos(angle) * anchors + math.sin(angle) * to_unit_vectors(
        tangents, points.shape[1]
    )


def fit_index(
    points: np.ndarray,
    threshold: float,
    tables: int,
    recall: float,
    seed: int = 0,
    size: CodeSizeLimits = CodeSizeLimits(),
) -> HammingIndex:
    """Fit an index on unit vectors, using the longest keys that still achieve ``recall`` for pairs at the threshold.

    Half of the points are used to fit the centre, principal axes and rotations. Each rotation yields one bit per
    axis, so longer codes concatenate rotations from several random initialisations. The held-out half is paired
    with vectors at a cosine similarity of exactly ``threshold`` to calibrate the key length and both radii.
    """
    rng = np.random.default_rng(seed)
    angle = math.acos(threshold)
    train = points[: (len(points) + 1) // 2]
    holdout = points[len(points) // 2 :]
    centre = train.mean(axis=0)
    centred = train - centre
    axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -size.axes :]

    # A random hyperplane separates such a pair with probability angle / pi. Learned ones may allow slightly longer keys.
    table_recall = 1 - (1 - recall) ** (1 / tables)
    max_bits = min(
        size.key_bits,
        int(math.log(table_recall) / math.log1p(-max(angle, 1e-9) / math.pi)) + 3,
    )
    num_rotations = math.ceil(tables * max_bits / axes.shape[1])
    planes = np.hstack(
        [axes @ learn_rotation(centred @ axes, rng) for _ in range(num_rotations)]
    )

    anchors, neighbours = _sample_pairs_at_angle(holdout, angle, rng)
    bit_diffs = ((anchors - centre) @ planes > 0) != (
        (neighbours - centre) @ planes > 0
    )
    key_bits = next(
        bits
        for bits in range(max_bits, -1, -1)
        if (_pack_substring_keys(bit_diffs, tables, bits) == 0).any(axis=1).mean()
        >= recall
    )
    used_bits = slice(tables * key_bits)
    # Allow a margin of six standard deviations so that the sketch filter has no measurable effect on recall.
    distances = bit_diffs[:, used_bits][:, :_SKETCH_BITS].sum(axis=1)
    sketch_radius = math.ceil(
        max(distances.max(), distances.mean() + 6 * max(distances.std(), 1))
    )
    return HammingIndex(
        centre,
        planes[:, used_bits],
        tables,
        int(bit_diffs[:, used_bits].sum(axis=1).max()),
        sketch_radius,
    )
