"""Tests for text batches, tiling, connected components, sampling and calibration."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seqlytics.llm.buckets import assign_tiles
from seqlytics.llm.calibration import fit_platt, sigmoid, threshold_for_recall
from seqlytics.llm.components import (
    LINKS_SCHEMA,
    connected_components,
    local_connected_components,
)
from seqlytics.llm.frames import bounded_sample
from seqlytics.llm.texts import WORD_PATTERN, slice_bounds
from seqlytics.operators.bounded import create_small_dataframe
from tests.llm.support import find_connected_components, make_texts
from tests.support import rows


@settings(deadline=None)
@given(st.lists(st.text("aab é\t\n\0\xa0", max_size=40), min_size=1))
def test_word_counts_match_regex_and_hashes_match_only_for_equal_words(strings):
    texts = make_texts(*strings)
    expected = [re.findall(WORD_PATTERN, text) for text in strings]
    assert np.diff(texts.words().offsets).tolist() == list(map(len, expected))
    words = sum(expected, [])
    hashes = texts.word_hashes().tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_slice_bounds_cover_all_rows_without_splitting_any():
    assert list(slice_bounds(np.array([0, 4, 4, 4, 90, 0, 1]), 10)) == [
        (0, 4),
        (4, 5),
        (5, 7),
    ]
    assert list(slice_bounds(np.array([], int), 10)) == []


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30))))
def test_local_connected_components_maps_nodes_to_smallest_reachable_node(edges):
    nodes, roots = local_connected_components(
        *np.array(edges, np.int64).reshape(-1, 2).T
    )
    assert dict(zip(nodes.tolist(), roots.tolist())) == find_connected_components(
        nodes.tolist(), edges
    )


def test_connected_components_handles_long_chain_and_star_graph(spark, configure):
    # One edge per Arrow batch prevents local contraction, so the distributed iterations do all the work.
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    chain = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(900, 1000)),
        (-5, -7),
        (-7, -5),
        (77, 77),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(create_small_dataframe(spark, edges, LINKS_SCHEMA))
    assert rows(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_assign_tiles_covers_each_cross_class_pair_once_with_bounded_tiles(spark):
    members = [(1, item, 0 if item < 150 else item % 25, 1) for item in range(190)] + [
        (2, 1, 7, 1),
        (2, 2, 7, 1),
    ]
    tiled_df = assign_tiles(
        create_small_dataframe(
            spark, members, "bucket bigint, item bigint, class_id bigint, weight int"
        ),
        10,
    )
    tiles = [
        tile
        for (tile,) in tiled_df.groupBy("tile")
        .agg(F.collect_list(F.struct("*")))
        .drop("tile")
        .collect()
    ]
    pair_counts = Counter(
        (first.item, second.item)
        for tile in tiles
        for first, second in combinations(sorted(tile), 2)
        if first.class_id != second.class_id and first.side + second.side == 0
    )
    assert pair_counts == Counter(
        (a[1], b[1]) for a, b in combinations(members[:190], 2) if a[2] != b[2]
    )
    assert max(map(len, tiles)) < 40 and len(tiles) < 80


def test_sample_is_bounded_distinct_and_independent_of_partitioning(spark):
    skewed_df = spark.range(9000).select(F.least("id", F.lit(3000)).alias("key"))
    sample = rows(bounded_sample(skewed_df, "key", 200))
    assert len(set(sample)) == 200 and sample == rows(
        bounded_sample(skewed_df.repartition(3), "key", 200)
    )


def test_platt_scaling_recovers_known_parameters():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=20_000)
    np.testing.assert_allclose(
        fit_platt(scores, rng.random(20_000) < sigmoid(2 * scores - 1)),
        (2, -1),
        atol=0.08,
    )


def test_threshold_for_recall_meets_target_recall():
    rng = np.random.default_rng(2)
    recalls = np.array(
        [1 - threshold_for_recall(rng.random(500), 0.95) for _ in range(400)]
    )
    assert (recalls >= 0.95).mean() >= 0.93 and recalls.mean() < 0.975
    assert threshold_for_recall(rng.random(10), 0.95) == -math.inf
