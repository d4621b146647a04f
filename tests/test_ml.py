"""Tests for ML primitives against brute-force references, with small block and sample sizes to force many of each."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from seqlytics.ml import classifiers, logistic, medoids, metrics, ward
from seqlytics.ml.pca import with_sparse_components
from seqlytics.ml.seeding import build_weighted_coreset
from seqlytics.operators.bounded import create_small_dataframe
from tests.support import assert_rows, fit_ridge_logistic, rows


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.linalg.norm(left[:, None] - right[None], axis=-1)


@pytest.mark.parametrize("documents", [1, 2, 80])
def test_sparse_pca_matches_dense_pca(spark, documents):
    rng = np.random.default_rng(3)
    matrix = rng.poisson(np.linspace(0.02, 1, 60) ** 3, (documents, 60)) * np.linspace(
        1, 4, 60
    )
    counts = rng.integers(1, 9, documents)
    entries = [
        (int(row), str(column), float(matrix[row, column]))
        for row, column in zip(*np.nonzero(matrix))
    ]
    projected_df = with_sparse_components(
        create_small_dataframe(
            spark, list(enumerate(counts.tolist())), "document int, uses int"
        ),
        create_small_dataframe(
            spark, entries, "document int, word string, value double"
        ),
        2,
    )
    coordinates = np.repeat(
        [components for _, components in rows(projected_df, "document", "components")],
        counts,
        axis=0,
    )
    eigenvalues = np.linalg.eigvalsh(
        np.cov(np.repeat(matrix, counts, axis=0).T, ddof=0)
    )[::-1]
    np.testing.assert_allclose(coordinates.mean(axis=0), 0, atol=1e-9)
    np.testing.assert_allclose(
        np.cov(coordinates.T, ddof=0), np.diag(eigenvalues[:2]), rtol=1e-3, atol=1e-8
    )


def test_fit_per_group_converges_for_small_and_large_groups(spark):
    rng = np.random.default_rng(4)
    inputs = rng.normal(size=(120, 3))
    groups = np.repeat([1, 2], [20, 100])
    labels = (inputs[:, 0] + rng.normal(size=120) > 0.5).astype(int)
    train_df = create_small_dataframe(
        spark,
        list(zip(groups.tolist(), inputs.tolist(), labels.tolist())),
        "key int, inputs array<double>, label int",
    )
    models = rows(logistic.fit_per_group(train_df, "key", 3))
    assert [key for key, *_ in models] == [1, 2]
    for key, intercept, coefficients in models:
        group_inputs = inputs[groups == key]
        residuals = (
            1 / (1 + np.exp(-intercept - group_inputs @ coefficients))
            - labels[groups == key]
        )
        np.testing.assert_allclose(
            [residuals.sum(), *(group_inputs.T @ residuals + coefficients)],
            0,
            atol=1e-3,
        )


@pytest.mark.parametrize("width", [3, 600])
def test_weighted_ridge_logistic_matches_reference_in_low_and_high_dimensions(
    spark, width
):
    rng = np.random.default_rng(10)
    inputs = rng.poisson([0.05, 1, 8] + [0.01] * (width - 3), (200, width)).astype(
        float
    )
    labels = (inputs[:, 1] + rng.normal(size=200) > 2).astype(int)
    train_df = create_small_dataframe(
        spark,
        list(zip(inputs.tolist(), labels.tolist())),
        "inputs array<double>, label int",
    )
    weighted_df = train_df.withColumns(
        {"features": array_to_vector("inputs"), "weight": 1.0 + 3 * F.col("label")}
    )
    np.testing.assert_allclose(
        logistic.fit_ridge_logistic(weighted_df, width),
        fit_ridge_logistic(inputs, labels, 1 + 3 * labels),
        atol=1e-4,
    )


def test_high_dimensional_ridge_logistic_avoids_full_hessian(spark, monkeypatch):
    num_features = 10_000
    rng = np.random.default_rng(12)
    aggregate_sizes = []
    terms = np.hstack(
        [rng.zipf(1.3, (4000, 6)) % 50_000, rng.integers(50_000, size=(4000, 6))]
    )
    labels = (np.sin(terms).sum(axis=1) + rng.normal(size=4000) > 3).astype(int)
    train_df = create_small_dataframe(
        spark,
        list(zip(terms.tolist(), labels.tolist())),
        "terms array<bigint>, label int",
    )
    hashed_df = HashingTF(
        numFeatures=num_features, inputCol="terms", outputCol="features"
    ).transform(train_df.coalesce(2))

    def spy_sum_in_chunks(df, partial_sum, shape, sum_in_chunks=logistic.sum_in_chunks):
        aggregate_sizes.append(np.prod(shape))
        return sum_in_chunks(df, partial_sum, shape)

    monkeypatch.setattr(logistic, "sum_in_chunks", spy_sum_in_chunks)
    intercept, coefficients = np.split(
        logistic.fit_ridge_logistic(
            hashed_df.withColumn("weight", F.lit(1.0)), num_features
        ),
        [1],
    )
    gradient = np.append(coefficients, 0)
    for features, label in hashed_df.select("features", "label").collect():
        residual = 1 / (1 + np.exp(-intercept - features.dot(coefficients))) - label
        gradient[np.append(features.indices, num_features)] += residual * np.append(
            features.values, 1
        )
    assert (
        np.abs(gradient).max() < 1e-2
        and max(aggregate_sizes) < 100 * num_features
        and len(aggregate_sizes) < 60
    )


def test_coreset_captures_outlier_cluster_and_preserves_total_weight(spark):
    items_df = spark.range(20_000).selectExpr(
        "id", "1 AS weight", "if(id < 2, 1e9, id / 20000) AS x"
    )
    coreset = build_weighted_coreset(
        items_df,
        "id",
        lambda a, b: np.abs(a["x"].to_numpy()[:, None] - b["x"].to_numpy()),
        3,
    )
    assert (
        coreset["weight"].sum() == 20_000
        and coreset.loc[coreset["x"] > 1, "weight"].sum() == 2
    )


@pytest.fixture
def weighted_points(spark):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(24, 2))
    weights = rng.integers(1, 6, 24)
    distances = pairwise_distances(points, points)
    items_df = create_small_dataframe(
        spark, list(enumerate(weights.tolist())), "id bigint, weight bigint"
    )
    pairs_df = create_small_dataframe(
        spark,
        [(a, b, float(distances[a, b])) for a, b in combinations(range(24), 2)],
        "a bigint, b bigint, distance double",
    )
    return points, weights, items_df, pairs_df


def test_kmedoids_and_silhouette_widths_match_brute_force(weighted_points):
    points, weights, items_df, _ = weighted_points
    distances = pairwise_distances(points, points)

    def distance_fn(left, right):
        return distances[np.ix_(left["id"], right["id"])]

    sweep_df = medoids.exact_silhouette_widths(
        medoids.kmedoids_sweep(items_df, distance_fn, [2, 4], drawn_per_pass=2),
        distance_fn,
    )
    for k, members in sweep_df.toPandas().sort_values("id").groupby("k"):
        labels = members["medoid"].to_numpy()
        centres = np.unique(labels)
        assert (
            len(centres) == k
            and (centres[distances[:, centres].argmin(axis=1)] == labels).all()
        )
        sums = np.stack(
            [
                distances[:, labels == centre] @ weights[labels == centre]
                for centre in centres
            ],
            axis=1,
        )
        sizes = np.array([weights[labels == centre].sum() for centre in centres])
        is_member = labels[:, None] == centres
        assert (sums[is_member] >= sums[is_member][labels] - 1e-9).all()
        intra = sums[is_member] / np.maximum(is_member @ sizes - 1, 1)
        inter = np.where(is_member, np.inf, sums / sizes).min(axis=1)
        np.testing.assert_allclose(
            members["width"],
            (is_member @ sizes > 1) * (inter - intra) / np.maximum(intra, inter),
        )


def test_best_medoid_candidate_is_near_optimal(spark):
    rng = np.random.default_rng(7)
    points = rng.normal(size=(2000, 8))
    weights = rng.zipf(2.5, 2000)
    distances = pairwise_distances(points, points)
    records = [
        (item_id, int(weight), 1, item_id == 0)
        for item_id, weight in enumerate(weights)
    ]
    members_df = create_small_dataframe(
        spark, records, "id bigint, weight bigint, cluster bigint, is_medoid boolean"
    )
    costs_df = medoids.finalist_sums(
        members_df,
        lambda left, right: pairwise_distances(points[left["id"]], points[right["id"]]),
    )
    min_cost, best_id = rows(costs_df.orderBy("sum").limit(1), "sum", "id")[0]
    assert (
        min_cost == pytest.approx(distances[best_id] @ weights)
        and min_cost <= 1.01 * (distances @ weights).min()
    )


def test_ward_tree_matches_brute_force_minimum_variance_merging(weighted_points):
    points, weights, items_df, pairs_df = weighted_points

    def weighted_sse(members: list[int]) -> float:
        return weights[members] @ (
            (points[members] - np.average(points[members], 0, weights[members])) ** 2
        ).sum(axis=1)

    clusters = {i: [i] for i in range(len(points))}
    expected_merges = []
    expected_cut = None
    while len(clusters) > 1:
        if len(clusters) == 3:
            expected_cut = [
                (member, cluster_id)
                for cluster_id, members in clusters.items()
                for member in members
            ]
        sse_increase, a, b = min(
            (
                weighted_sse(clusters[a] + clusters[b])
                - weighted_sse(clusters[a])
                - weighted_sse(clusters[b]),
                a,
                b,
            )
            for a, b in combinations(clusters, 2)
        )
        expected_merges.append((b, a, float(np.sqrt(2 * sse_increase)), len(clusters)))
        clusters[a] += clusters.pop(b)
    tree_df = ward.build_ward_tree(items_df, pairs_df)
    assert_rows(tree_df, expected_merges)
    assert_rows(ward.cut_tree(items_df, tree_df, 3), expected_cut)


@pytest.mark.parametrize(
    ("labels", "probability"), [([], 0.0), ([0, 0], 0.0), ([1], 1.0)]
)
def test_classifier_predicts_class_prior_for_empty_or_single_class_input(
    spark, labels, probability
):
    train_df = create_small_dataframe(
        spark, [(label,) for label in labels], "outcome int"
    ).withColumn("features", classifiers.to_feature_vector(["outcome"]))
    classifier = classifiers.fit_classifier(
        LogisticRegression(), train_df, "outcome", balanced=True
    )
    assert rows(classifier.score_positive(spark.range(1))) == [(0, probability)]


def test_metrics_match_known_confusion_matrix(spark):
    scored_df = create_small_dataframe(
        spark,
        [(1, 1)] * 3 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 4,
        "actual int, guess int",
    )
    assert_rows(
        metrics.binary_classification_report(scored_df, "actual", "guess"),
        [(3, 1, 2, 4, 0.75, 0.6, 2 / 3, 10 / 600**0.5)],
    )
    assert_rows(
        metrics.confusion_matrix(scored_df, "actual", "guess"),
        [(1, 1, 3, 0.75), (0, 1, 1, 0.25), (1, 0, 2, 1 / 3), (0, 0, 4, 2 / 3)],
    )
    assert_rows(
        scored_df.agg(
            metrics.r_squared("actual", "guess"), metrics.r_squared(F.lit(1), "guess")
        ),
        [(-0.2, None)],
    )
    assert metrics.roc_auc(scored_df, "actual", "guess") == pytest.approx(0.7)
