"""Tests that pivotal rounding preserves expected values and totals, and that the source mix meets its targets."""

from itertools import cycle, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqlytics.llm.mixing import (
    apply_mix,
    weights_by_name,
    pivot,
    pivot_against_rest,
    plan_mix,
    round_robin_weights,
)
from seqlytics.llm.queries import source_mix
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows, rows


def test_pivot_preserves_expected_values_and_total_mass():
    rng = np.random.default_rng(0)
    fractions = [0.2, 0.9, 0.5, 0.35, 0.7, 0.05]
    masses = [40, 7, 7, 5, 2, 1]
    rounded = np.array([pivot(fractions, masses, rng.random(6)) for _ in range(20_000)])
    np.testing.assert_allclose(rounded.mean(axis=0), fractions, atol=0.012)
    np.testing.assert_allclose(rounded @ masses, np.dot(fractions, masses))
    assert ((rounded > 0) & (rounded < 1)).sum(axis=1).max() == 1


@pytest.mark.parametrize("masses", [[300, *[20] * 60, 3, 1], [500, 9, 4, 1]])
def test_pivot_against_rest_preserves_expected_values_and_total_mass(masses):
    rng = np.random.default_rng(1)
    rounded = np.array(
        [
            pivot_against_rest(0.3, masses, rng.random(len(masses)), False)
            for _ in range(10_000)
        ]
    )
    np.testing.assert_allclose(rounded.mean(axis=0), 0.3, atol=0.018)
    np.testing.assert_allclose(rounded @ masses, 0.3 * sum(masses))
    assert ((rounded > 0) & (rounded < 1)).sum(axis=1).max() == 1


@pytest.mark.parametrize("fraction", [0.05, 0.3, 0.45, 0.55, 0.7, 0.95])
def test_root_rounding_error_matches_optimal_subset(fraction):
    masses = [100, 16, 8, 8, 4, 2, 1, 1]
    rng = np.random.default_rng(2)
    target = fraction * sum(masses)
    min_error = min(
        abs(np.dot(mask, masses) - target)
        for mask in product((0, 1), repeat=len(masses))
    )
    for _ in range(200):
        sampled_mass = (
            np.round(
                pivot_against_rest(fraction, masses, rng.random(len(masses)), True)
            )
            @ masses
        )
        assert abs(sampled_mass - target) == pytest.approx(min_error, abs=1e-9)


@pytest.mark.parametrize("fan_in", [200, 4096])
def test_short_documents_offset_rounding_error_of_long_document(spark, fan_in):
    sizes = [1500, *[20] * 599]
    data = [
        (doc_id, generate_text(doc_id, sizes[doc_id // 2]), "ab"[doc_id % 2])
        for doc_id in range(1200)
    ]
    plan_df = plan_mix(
        documents(spark, data), weights_by_name({"a": 1, "b": 3}), fan_in=fan_in
    )
    errors = rows(
        plan_df.groupBy("source").agg(F.abs(F.sum("taken") - F.max("target")))
    )
    assert [error <= 10 for _, error in errors] == [True, True]


def test_deep_tree_meets_targets_within_half_a_document_regardless_of_partitioning(
    spark,
):
    doc_counts = {"B": 300, "a": 12, "hot": 500, "é": 90, None: 98}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    df = documents(
        spark,
        (
            (n, generate_text(n, 8 + 4 * (n % 2)), source)
            for n, source in enumerate(sources)
        ),
    )
    plan_df = plan_mix(df, round_robin_weights([1, 2, 3]), fan_in=8)
    # Source "a" is capped at three times its 120 words; the others split the remaining budget with weights 1, 3, 1 and 2.
    words_per_weight = (10_000 - 360) / 7
    targets = [
        ("B", 3000, words_per_weight),
        ("a", 120, 360.0),
        ("hot", 5000, 3 * words_per_weight),
    ]
    targets += [("é", 900, words_per_weight), (None, 980, 2 * words_per_weight)]
    assert_rows(plan_df.select("source", "source_size", "target").distinct(), targets)

    plan_pdf = plan_df.toPandas()
    assert (
        np.abs(plan_pdf["copies"] - plan_pdf["target"] / plan_pdf["source_size"]) < 1
    ).all() and len(plan_pdf) == 1000
    for _, group in plan_pdf.groupby("source", dropna=False):
        assert abs(group["taken"].sum() - group["target"].iloc[0]) <= 6
    assert rows(plan_df) == rows(
        plan_mix(df.repartition(5, F.rand(1)), round_robin_weights([1, 2, 3]), fan_in=8)
    )


def test_single_document_source_rounds_to_nearest_copy_count(spark):
    weights = {f"source {i:02}": 0.6 if i % 2 else 1.4 for i in range(20)}
    df = documents(
        spark,
        (
            (doc_id, generate_text(doc_id, 10), source)
            for doc_id, source in enumerate(weights)
        ),
    )
    assert rows(plan_mix(df, weights_by_name(weights)), "copies") == [(1,)] * 20


def test_handles_edge_case_rows(spark):
    data = [
        (1, None, "rare"),
        (2, "", "rare"),
        (3, "x y", "rare"),
        (3, "x y", "rare"),
        (None, "z", "rare"),
    ]
    data += [
        (4, generate_text(1, 300_000), "unwanted"),
        (5, " ", "wordless"),
        (6, "no source", None),
    ]
    df = add_conflicting_columns(documents(spark, data), "unit_key")
    plan_df = plan_mix(df, weights_by_name({"rare": 1, "wordless": 1, None: 1}))
    expected = [(None, 1, 5, 3, 1), (1, 0, 5, 3, 1), (2, 0, 5, 3, 1), (3, 2, 5, 3, 2)]
    expected += [(4, 300_000, 300_000, 0, 1), (5, 0, 0, 0, 1), (6, 2, 2, 3, 1)]
    assert (
        rows(plan_df, "doc_id", "size", "source_size", "copies", "n_rows") == expected
    )

    mixed_df = apply_mix(df, plan_df)
    assert mixed_df.columns == df.columns
    assert rows(mixed_df.groupBy("doc_id").count()) == [
        (None, 3),
        (1, 3),
        (2, 3),
        (3, 6),
        (6, 3),
    ]
    assert_conflicting_columns_preserved(mixed_df)


@pytest.mark.parametrize("count", [0, 100])
def test_query_preserves_duplicate_rows_and_matches_reference_budget_allocation(
    spark, tmp_path, count
):
    sources = "c" * 51 + "b" * 2 + "a" * 38 + "d" * 8 + "e"
    data = [
        (max(i, 50), generate_text(max(i, 50), 5), sources[i]) for i in range(count)
    ]
    documents(spark, data).write.parquet(f"{tmp_path}/documents.parquet")
    result_pdf = source_mix(spark, str(tmp_path)).toPandas()
    assert sorted(result_pdf["doc_id"]) == [row[0] for row in data]

    sizes = result_pdf.groupby("source")["size"].sum().to_dict()
    weights, capped = dict(zip(sizes, cycle([1, 2, 3]))), {}
    for _ in sizes:
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in sizes if name not in capped
        )
        capped |= {
            name: 3 * size
            for name, size in sizes.items()
            if weights[name] * words_per_weight > 3 * size
        }
    for source, group in result_pdf.groupby("source"):
        assert group["target"].tolist() == pytest.approx(
            [capped.get(source, weights[source] * words_per_weight)] * len(group)
        )
        assert (
            abs(group["taken"].sum() - group["target"].iloc[0])
            <= group.groupby("doc_id")["size"].sum().max() / 2
        )


def test_rejects_invalid_max_copies(spark):
    with pytest.raises(ValueError, match="max_copies"):
        plan_mix(documents(spark, []), round_robin_weights([1]), max_copies=0)
