"""Tests for learned binary codes and embedding similarity links, checked against brute force."""

import math

import numpy as np

from seqlytics.llm.binary_codes import to_unit_vectors, fit_index, learn_rotation
from seqlytics.llm.buckets import shared_buckets
from seqlytics.llm.embedding_dedup import link_embeddings
from seqlytics.llm.queries import embedding_duplicates
from seqlytics.llm.tables import SCHEMAS
from seqlytics.operators.bounded import create_small_dataframe
from tests.llm.support import find_connected_components, add_conflicting_columns
from tests.support import rows


def rotate_vectors(
    vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    directions = rng.normal(size=vectors.shape)
    directions = to_unit_vectors(
        directions - np.vecdot(directions, vectors)[:, None] * vectors, vectors.shape[1]
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * directions


def link(
    spark, vectors: np.ndarray, labels: np.ndarray
) -> tuple[list[tuple], np.ndarray]:
    """Return the rows from `link_embeddings` and the brute-force adjacency matrix."""
    vectors = vectors.astype(np.float32)
    df = create_small_dataframe(
        spark,
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())),
        SCHEMAS["embeddings"],
    )
    normalized = to_unit_vectors(vectors.astype(float), vectors.shape[1])
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    return rows(link_embeddings(df, label="label")), adjacency


def test_learned_rotation_reduces_quantization_error_and_balances_bits():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2000, 16)) * np.geomspace(3, 0.3, 16)
    learned_rotation = learn_rotation(vectors, rng)
    random_rotation = np.linalg.qr(rng.normal(size=(16, 16))).Q
    np.testing.assert_allclose(
        learned_rotation.T @ learned_rotation, np.eye(16), atol=1e-9
    )
    assert (
        np.abs(vectors @ learned_rotation).sum()
        > np.abs(vectors @ random_rotation).sum()
    )

    uncentered = to_unit_vectors(vectors + 4, 16)
    keys = fit_index(uncentered, 0.99, tables=8, recall=0.9).keys(uncentered)
    assert np.abs((keys & 1).mean(axis=0) - 0.5).max() < 0.1


def test_high_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    vectors = to_unit_vectors(rng.normal(size=(1200, 64)), 64)
    neighbors = rotate_vectors(
        vectors, rng.uniform(0.925, 0.935, 1200), rng
    ) * rng.uniform(0.1, 9, (1200, 1))
    actual, adjacency = link(
        spark, np.vstack([vectors, neighbors]), np.tile(np.arange(1200) % 3, 2)
    )
    n_links = np.array([row[1] for row in actual])
    assert (
        n_links <= adjacency.sum(axis=1)
    ).all() and n_links.sum() >= 0.97 * adjacency.sum()


def test_unmatched_vectors_are_not_joined_once_per_hash_table(spark, monkeypatch):
    join_input_counts = []

    def shared_buckets_spy(entries):
        join_input_counts.append(entries.count())
        return shared_buckets(entries)

    monkeypatch.setattr(
        "seqlytics.llm.embedding_dedup.shared_buckets", shared_buckets_spy
    )
    rng = np.random.default_rng(3)
    vectors = to_unit_vectors(rng.normal(size=(2000, 64)), 64)
    actual, adjacency = link(
        spark,
        np.vstack([vectors, rotate_vectors(vectors[:20], np.full(20, 0.97), rng)]),
        np.arange(2020) % 10,
    )
    assert [row[1] for row in actual] == adjacency.sum(axis=1).tolist() and 0 < sum(
        join_input_counts
    ) < len(vectors)


def test_sketches_accept_pairs_at_threshold_and_reject_unrelated_pairs():
    rng = np.random.default_rng(4)
    vectors = to_unit_vectors(rng.normal(size=(20_000, 64)), 64)
    index = fit_index(vectors[:2000], 0.93, tables=30, recall=0.99)
    neighbors = rotate_vectors(vectors, np.full(len(vectors), 0.93), rng)
    sketches, *other_sketches = (
        index.keys_and_sketches(batch, range(1))[1]
        for batch in (vectors, neighbors, vectors[::-1])
    )
    near_passes, far_passes = (
        np.bitwise_count(sketches ^ other).sum(axis=1) <= index.sketch_radius
        for other in other_sketches
    )
    assert near_passes.all() and far_passes.mean() < 0.01


def test_counts_links_in_large_duplicate_clusters_without_enumerating_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr("seqlytics.llm.embedding_dedup._BLOCK_VECTORS", 40)
    rng = np.random.default_rng(2)
    base_vectors = to_unit_vectors(rng.normal(size=(600, 32)), 32)
    tight_cluster = rotate_vectors(
        base_vectors[[0] * 250], rng.uniform(0.997, 1, 250), rng
    )
    loose_cluster = rotate_vectors(
        base_vectors[[0] * 90], rng.uniform(0.985, 0.99, 90), rng
    )
    vectors = np.vstack(
        [base_vectors, base_vectors[[0] * 400], tight_cluster, loose_cluster]
    )
    actual, adjacency = link(spark, vectors, rng.choice([0, 0, 0, 1], len(vectors)))
    roots = find_connected_components(range(len(vectors)), zip(*np.nonzero(adjacency)))
    assert actual == [
        (vec_id, count, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, count in enumerate(adjacency.sum(axis=1))
    ]


def test_handles_edge_case_rows(spark):
    valid_vector = [1.0, 2.0, 3.0]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 3.0],
        [1.0, math.nan, 3.0],
        [math.inf, 2.0, 3.0],
    ]
    data = [
        (1, valid_vector, 0),
        (1, valid_vector, 0),
        (2, valid_vector, 0),
        (3, [1e-30, 2e-30, 3e-30], 0),
        (4, valid_vector, 1),
    ]
    data += [
        (5, valid_vector, None),
        (6, valid_vector, None),
        (7, valid_vector + [0.0], 0),
        (8, valid_vector + [0.1], 0),
        (None, valid_vector, 0),
    ]
    data += [(10 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    df = add_conflicting_columns(
        create_small_dataframe(spark, data, SCHEMAS["embeddings"]), "vector", "n_links"
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (4, 5, 6, *range(10, 22))]
    expected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (7, 1, 7, True),
        (8, 1, 7, False),
        *singletons,
    ]
    assert rows(link_embeddings(df, label="label")) == sorted(expected)
    assert rows(link_embeddings(df.limit(0))) == []


def test_query_links_only_within_same_label(spark, tmp_path):
    data = [
        (1, [1.0, 0.0], 5),
        (2, [1.0, 0.1], 5),
        (3, [1.0, 0.0], 6),
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.6], 5),
    ]
    create_small_dataframe(spark, data, SCHEMAS["embeddings"]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = rows(
        embedding_duplicates(spark, str(tmp_path)),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    )
    assert actual == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
        (5, 0, 5, True),
    ]
