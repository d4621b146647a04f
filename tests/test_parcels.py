"""Tests for parcel analyses against hand-computed cases and brute-force references."""

import math
from collections import Counter
from functools import cache
from itertools import combinations, groupby, product

import numpy as np
import pytest

from seqlytics.operators.bounded import create_small_dataframe
from seqlytics.plans.parcels import brushing, cartons, clusters, orders, sequences
from tests.support import (
    assert_rows,
    data_dir,
    write_tables,
    read_csv_output,
    rows,
    query_to_pandas,
    table,
)


def test_order_bursts_are_detected_per_clock_hour(spark):
    payments = [
        (1, 20, "10:05"),
        (1, 20, "10:40"),
        (1, 20, "10:59"),
        (1, 7, "10:50"),
        (1, 7, "11:05"),
        (1, 7, "11:10"),
    ]
    payments += [(1, 3, "09:00")] * 3 + [(1, 3, "12:00")] * 3 + [(2, 5, "25:00")] * 3
    records = [
        {
            "order_id": order_id,
            "merchant_id": merchant,
            "buyer_id": buyer,
            "pay_timestamp": f"2019-10-01 {time}:00",
        }
        for order_id, (merchant, buyer, time) in enumerate(payments)
    ]
    assert rows(
        brushing.find_suspects_by_merchant(table(spark, "parcel_orders", records * 3))
    ) == [(1, "3&20"), (2, "0")]


def test_carton_must_be_strictly_larger_in_every_dimension(spark):
    cartons_df = create_small_dataframe(
        spark,
        [
            (3, "B3", 5, 5, 5),
            (1, "B1", 3, 3, 3),
            (4, "B4", 4, 2, 4),
            (2, "B2", 4, 4, 2),
        ],
        cartons.CARTONS_SCHEMA,
    )
    items_df = create_small_dataframe(
        spark, [(1, 4, 3, 2), (2, 1, 2, 1), (3, 5, 5, 5)], cartons.ITEMS_SCHEMA
    )
    lines_df = create_small_dataframe(
        spark,
        [
            (1, 0, 1, 1),
            (1, 1, 2, 1),
            (2, 0, 3, 1),
            (3, 0, 2, 2),
            (4, 0, 1, 0),
            (4, 1, None, None),
        ],
        cartons.LINES_SCHEMA,
    )
    expected = [
        (1, [1, 2, 3], "B2"),
        (2, [5, 5, 5], "UNFITTED"),
        (3, [1, 2, 2], "B1"),
        (4, None, "UNFITTED"),
    ]
    assert_rows(cartons.assign_cartons(cartons_df, items_df, lines_df), expected)


def test_summary_and_sequence_encodings_for_single_delivery(spark):
    order = {
        "order_id": 1,
        "review_score": 5,
        "pay_timestamp": "2019-10-01 00:00:00",
        "item_det_info": "7:2:10.0;x;9:1:5.5",
    }
    scans = [
        ("CONSIGN", "00:10"),
        ("FAILURE", "00:50"),
        ("SIGNED", "01:40"),
        ("TRADE_SUCCESS", "01:41"),
    ]
    records = [
        {"order_id": 1, "step_action": action, "step_time": f"2019-10-01 00:{time}"}
        for action, time in scans
    ]
    inputs = table(spark, "parcel_orders", [order] * 2), table(
        spark, "parcel_steps", records * 2
    )
    assert rows(
        orders.order_summary(*inputs), "lead_bucket", "item_lines", "quantity", "amount"
    ) == [("0", 2, 3, 15.5)]
    assert rows(sequences.build_bin_count_sequences(*inputs, bins=4), "states") == [
        (["1", "0", "1", "1"],)
    ]
    runs_df = sequences.build_forward_filled_runs(*inputs, bins=10)
    assert rows(runs_df, "first_bin", "last_bin", "state") == [
        (0, 1, "ORDERED"),
        (2, 9, "CONSIGN"),
        (10, 10, "SIGNED"),
    ]
    assert rows(sequences.gap_sequences(*inputs), "states") == [
        (["ORDERED"] * 11 + ["CONSIGN"] * 41 + ["FAILURE"] * 51 + ["SIGNED"],)
    ]


def test_sample_is_balanced_within_each_lead_time_bucket(spark, awkward):
    delivered = query_to_pandas(
        "SELECT order_id, lead_bucket, review_score FROM delivered_orders WHERE review_score IN (1, 5)",
        awkward,
        "delivered_orders",
    )
    sampled = orders.parcel_balanced_sample(spark, awkward, most=8).toPandas()
    sizes = (
        delivered.groupby(["lead_bucket", "review_score"])
        .size()
        .unstack(fill_value=0)
        .min(axis=1)
        .clip(upper=8)
    )
    expected = {
        (bucket, score): size
        for bucket, size in sizes.items()
        for score in (1, 5)
        if size
    }
    assert sampled.groupby(["lead_bucket", "review_score"]).size().to_dict() == expected
    assert len(sampled.drop_duplicates().merge(delivered)) == len(sampled)


def reference_edit_distance(
    first, second, indel_cost, substitution_cost, anchored=False
) -> float:
    @cache
    def cost(i: int, j: int) -> float:
        if anchored and (i == 0) != (j == 0):
            return math.inf
        candidates = [cost(i - 1, j) + indel_cost(first[i - 1])] if i else []
        candidates += [cost(i, j - 1) + indel_cost(second[j - 1])] if j else []
        candidates += (
            [cost(i - 1, j - 1) + substitution_cost(first[i - 1], second[j - 1])]
            if i and j
            else []
        )
        return min(candidates, default=0.0)

    return cost(len(first), len(second))


def swap_costs(routes):
    transitions = Counter(
        transition for route in routes for transition in zip(route, route[1:])
    )
    outgoing = Counter(state for route in routes for state in route[:-1])
    return lambda x, y: (
        0
        if x == y
        else 2
        - transitions[x, y] / (outgoing[x] or 1)
        - transitions[y, x] / (outgoing[y] or 1)
    )


def run_length_encode(route):
    return [(state, len(list(run))) for state, run in groupby(route)]


def reference_subsequence_distance(*weighted_routes) -> float:
    difference = Counter()
    for sign, route in zip((1, -1), weighted_routes):
        for subseq in (
            subseq
            for size in range(len(route))
            for subseq in combinations(route, size + 1)
        ):
            difference[tuple(state for state, _ in subseq)] += sign * math.prod(
                length**0.5 for _, length in subseq
            )
    return math.hypot(*difference.values())


def reference_shared_duration(a, b) -> int:
    return sum(
        min(first_length, second_length)
        for size in range(1, len(a) + 1)
        for first, second in product(
            combinations(run_length_encode(a), size),
            combinations(run_length_encode(b), size),
        )
        if [state for state, _ in first] == [state for state, _ in second]
        for (_, first_length), (_, second_length) in zip(first, second)
    )


def test_long_step_sequence_is_exported_as_single_csv_row(spark, tmp_path):
    actions = ["CONSIGN", *(f"HUB{i}" for i in range(198)), "SIGNED"]
    scans = [
        {
            "order_id": 1,
            "step_action": action,
            "step_time": f"2019-10-01 00:{i // 60:02}:{i % 60:02}",
        }
        for i, action in enumerate(actions)
    ]
    order_records = [{"order_id": order_id, "review_score": 5} for order_id in (1, 2)]
    sequences.parcel_step_sequences(
        spark,
        write_tables(spark, tmp_path, parcel_orders=order_records, parcel_steps=scans),
        tmp_path,
    )
    assert read_csv_output(tmp_path / "step_sequences.csv").to_numpy().tolist() == [
        [1, 5, 200, *actions]
    ]
    assert read_csv_output(tmp_path / "incomplete_orders.csv")["order_id"].tolist() == [
        2
    ]


def test_sequence_clusters_assign_every_delivery_to_nearest_medoid(
    spark, awkward, tmp_path
):
    routes = [
        tuple(states)
        for states in query_to_pandas(
            "SELECT states FROM parcel_step_sequences", awkward, "parcel_step_sequences"
        )["states"]
    ]
    result = clusters.sequence_clusters(spark, awkward, str(tmp_path)).toPandas()
    assert dict(zip(result["sequence_text"], result["order_count"])) == Counter(
        map(">".join, routes)
    )
    substitution_cost = swap_costs(routes)
    centres = set(result["medoid"])
    for route in result.itertuples():
        distances = {
            centre: reference_edit_distance(
                route.sequence_text.split(">"),
                centre.split(">"),
                lambda state: 1,
                substitution_cost,
            )
            for centre in centres
        }
        assert (
            route.distance
            == pytest.approx(distances[route.medoid])
            == pytest.approx(min(distances.values()))
        )
    silhouettes = read_csv_output(tmp_path / "silhouettes.csv").set_index("k")[
        "silhouette"
    ]
    assert sorted(silhouettes.index) == list(range(2, 13)) and set(result["k"]) == {
        silhouettes.idxmax()
    } == {len(centres)}
    assert spark.read.parquet(f"{tmp_path}/order_clusters").count() == len(routes)
    assert read_csv_output(tmp_path / "cluster_ratings.csv")[
        "recall"
    ].sum() == pytest.approx(1)


def test_sequence_ward_tree_is_complete_and_monotonic(spark, awkward):
    tree = (
        clusters.sequence_ward_tree(spark, awkward, clusters=5)
        .toPandas()
        .sort_values("own_cluster_from")
    )
    assert tree["own_cluster_from"].tolist() == list(range(1, len(tree) + 1))
    assert tree["height"].iloc[1:].is_monotonic_decreasing and set(
        tree["cluster"]
    ) == set(tree["sequence_text"].iloc[:5])


def test_cluster_target_sweep_matches_brute_force_for_every_k(spark, awkward, tmp_path):
    rated = query_to_pandas(
        "FROM parcel_bin_count_sequences WHERE review_score IN (1, 5)",
        awkward,
        "parcel_bin_count_sequences",
    )
    points = np.array(
        [[int(state[0]) for state in states] for states in rated["states"]]
    )
    is_five_star = rated["review_score"] == 5
    sweep = (
        clusters.cluster_target_sweep(spark, awkward, str(tmp_path))
        .toPandas()
        .sort_values(["k", "cluster_no"])
    )
    assert sweep.groupby("k").size().to_dict() == {k: k for k in range(2, 51)}
    for _, clustering in sweep.groupby("k"):
        nearest = np.linalg.norm(
            points[:, None] - np.stack(clustering["centre"]), axis=-1
        ).argmin(axis=1)
        for cluster in clustering.itertuples():
            is_member = nearest == cluster.cluster_no
            assert (cluster.one_star, cluster.five_star) == (
                (is_member & ~is_five_star).sum(),
                (is_member & is_five_star).sum(),
            )
            assert np.linalg.norm(
                points[is_member].mean(axis=0) - cluster.centre
            ) <= 0.05 and cluster.is_target == (is_five_star[is_member].mean() > 0.6)
    assert (
        read_csv_output(tmp_path / "targets_by_k.csv")["five_star"].sum()
        == sweep.loc[sweep["is_target"], "five_star"].sum()
    )
