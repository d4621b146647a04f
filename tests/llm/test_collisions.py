"""Tests for candidate filtering of Hamming hash table entries, checked against an all-pairs comparison."""

import numpy as np
import pyarrow as pa

from seqlytics.llm.collisions import PACKED_SCHEMA, find_candidate_entries, pack_entries
from tests.support import rows


def count_screening_passes(
    spark, scopes: np.ndarray, keys: np.ndarray, sketches: np.ndarray, num_batches: int
) -> np.ndarray:
    """Count how often each (item, table) entry is returned as a candidate at a Hamming radius of 30."""
    tables = range(5, 5 + keys.shape[1])
    pass_counts = np.zeros(keys.shape, int)
    batches = np.array_split(np.arange(len(keys)), num_batches)
    packed = pa.Table.from_batches(
        pack_entries(ids, scopes[ids], tables, keys[ids], sketches[ids], 7)
        for ids in batches
    )
    for item, table in rows(
        find_candidate_entries(spark.createDataFrame(packed, PACKED_SCHEMA), 30),
        "item",
        "table",
    ):
        pass_counts[item, table - tables.start] += 1
    return pass_counts


def test_keeps_close_pairs_once_and_filters_most_random_collisions(spark):
    rng = np.random.default_rng(0)
    scopes = rng.integers(-1, 1, 2000) << 40
    keys = rng.integers(1000, size=(2000, 3))
    sketches = rng.integers(2**64, size=(2000, 2), dtype=np.uint64)
    for copies, originals in (range(1900, 2000), range(100)), ([1], [0]):
        scopes[copies], keys[copies, 1:], sketches[copies] = (
            scopes[originals],
            keys[originals, 1:],
            sketches[originals],
        )
    # Two dissimilar items in the same batch share a bucket, and each has its match in another batch.
    scopes[[10, 11, 1910, 1911]], keys[[10, 11, 1910, 1911], 0] = 0, 1000

    within_radius = np.bitwise_count(sketches[:, None] ^ sketches).sum(axis=2) <= 30
    same_bucket = (keys[:, None] == keys) & (
        (scopes[:, None] == scopes) & ~np.eye(2000, dtype=bool)
    )[:, :, None]
    has_match = (same_bucket & within_radius[:, :, None]).any(axis=1)
    has_collision = same_bucket.any(axis=1)
    counts = count_screening_passes(spark, scopes, keys, sketches, 40)
    assert (
        (counts[has_match] == 1).all()
        and not counts[~has_collision].any()
        and counts[has_collision & ~has_match].mean() < 0.15
    )


def test_full_bucket_keeps_all_entries(spark):
    sketches = np.random.default_rng(1).integers(2**64, size=(100, 2), dtype=np.uint64)
    assert (
        count_screening_passes(
            spark,
            np.zeros(200, int),
            np.zeros((200, 1), int),
            np.tile(sketches, (2, 1)),
            200,
        )
        == 1
    ).all()


def test_skewed_bucket_is_distributed_across_shards():
    zeros = np.zeros((4000, 2), int)
    packed = pack_entries(
        np.arange(4000), zeros[:, 0], range(1), zeros[:, :1], zeros.view(np.uint64), 10
    )
    sizes = [len(entries) for entries in packed["entries"].to_pylist()]
    assert max(sizes) < 0.15 * sum(sizes)
