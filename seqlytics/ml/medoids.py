"""Weighted k-medoids with an arbitrary distance measure, for many values of k at once.

``items`` is a materialized DataFrame with ``id``, ``weight`` and any columns the measure needs. No distance matrix is
stored. Assignment is linear in the number of items, and medoids are recomputed only for clusters that changed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqlytics.functions.arrays import count_occurrences
from seqlytics.functions.numeric import exact_sum, ratio_or_zero, stable_uniform
from seqlytics.ml.seeding import build_weighted_coreset
from seqlytics.operators.bounded import collect_at_most, create_small_dataframe
from seqlytics.operators.ranking import top_k
from seqlytics.operators.tiles import (
    Measure,
    candidate_sums,
    distance_sums,
    distances_to,
)
from seqlytics.sources.workspace import materialize, release_materialized

_MAX_PASSES = 100
_MAX_BINS = 1_000_000

Medoids = dict[int, list[int]]

# Maps items with a ``cluster`` column to medoid candidates: ``cluster``, ``id`` and within-cluster distance ``sum``.
CentreSearch = Callable[[DataFrame, Measure], DataFrame]


def all_member_sums(members: DataFrame, measure: Measure) -> DataFrame:
    """Compute every member's distance sum. This finds the optimal medoid but is quadratic in cluster size."""
    weighted = members.withColumn("memberships", F.array("weight"))
    return distance_sums(weighted, "id", {"distance": measure}, within="cluster")


def _within_cluster_distances(
    members: DataFrame, candidates: pd.DataFrame, measure: Measure
) -> Column:
    """Return each member's distances to the ``candidates`` in its cluster. ``candidates`` must be small."""
    by_cluster = dict(list(candidates.groupby("cluster")))

    def compute_distances(pdf: pd.DataFrame) -> pd.Series:
        parts = (
            pd.Series(list(measure(group, by_cluster[cluster])), group.index)
            for cluster, group in pdf.groupby("cluster")
        )
        return pd.concat(parts).sort_index()

    return F.pandas_udf(compute_distances, "array<double>")(F.struct(*members.columns))


def finalist_sums(
    members: DataFrame, measure: Measure, jurors: int = 200, finalists: int = 10
) -> DataFrame:
    """Compute distance sums for each cluster's top medoid candidates in linear time (Okamoto et al., 2008).

    Every member is compared with a priority sample of size ``jurors`` from its cluster, giving an unbiased estimate of
    its sum. Exact sums are then computed for the current medoid and the ``finalists`` lowest-estimate members.
    """
    priority = F.col("weight") / (1 - stable_uniform(0, "id"))
    sample_df = top_k(
        members.withColumn("priority", priority),
        ["cluster"],
        [F.desc("priority"), "id"],
        jurors + 1,
    )
    sample = sample_df.toArrow().to_pandas().sort_values(["cluster", "rank"])
    threshold = (
        sample["priority"]
        .where(sample["rank"] > jurors, 0)
        .groupby(sample["cluster"])
        .transform("max")
    )
    samples = dict(
        list(
            sample.assign(
                vote=np.maximum(sample["weight"], threshold)
                * (sample["rank"] <= jurors)
            ).groupby("cluster")
        )
    )

    def estimate_sums(pdf: pd.DataFrame) -> pd.Series:
        sums = pd.Series(0.0, pdf.index)
        for cluster, group in pdf.groupby("cluster"):
            sums[group.index] = (
                measure(group, samples[cluster]) * samples[cluster]["vote"].to_numpy()
            ).sum(axis=1)
        return sums

    estimated = members.withColumn(
        "estimate", F.pandas_udf(estimate_sums, "double")(F.struct(*members.columns))
    )
    candidates = (
        top_k(
            estimated,
            ["cluster"],
            [F.desc("is_medoid"), "estimate", "id"],
            finalists + 1,
        )
        .toArrow()
        .to_pandas()
    )
    candidates["place"] = candidates.groupby("cluster").cumcount()
    distances = members.select(
        "cluster",
        "weight",
        F.posexplode(_within_cluster_distances(members, candidates, measure)),
    )
    sums = distances.groupBy("cluster", F.col("pos").alias("place")).agg(
        exact_sum(F.expr("col * weight")).alias("sum")
    )
    id_lookup = candidates[["cluster", "place", "id"]].to_numpy().tolist()
    id_lookup = create_small_dataframe(
        members.sparkSession, id_lookup, "cluster bigint, place int, id bigint"
    )
    return sums.join(id_lookup, ["cluster", "place"])


def challenger_sums(
    losses: np.ndarray, slack: float, members: DataFrame, measure: Measure
) -> DataFrame:
    """Compute distance sums for members that could beat their medoid by more than the relative tolerance ``slack``.

    Only valid for edit distances over ``codes`` where deleting or replacing a state costs at least its entry in
    ``losses``. A member's state counts and its cluster's count histograms then give a lower bound on its sum, and
    exact sums are computed only for members that the bound does not prune. The current medoid is also returned, with
    its sum divided by ``1 + slack``.
    """
    counts = F.array(
        *(count_occurrences("codes", state) for state in range(len(losses)))
    )
    with_counts = members.withColumn("counts", counts)
    state_counts = with_counts.select(
        "cluster", "weight", F.posexplode("counts").alias("state", "count")
    )
    histograms = collect_at_most(
        state_counts.groupBy("cluster", "state", "count").sum("weight"),
        _MAX_BINS,
        "state counts",
    )
    bins = {
        cluster: group.to_numpy()[:, 1:].T
        for cluster, group in pd.DataFrame(histograms).groupby(0)
    }

    def compute_lower_bounds(clusters: pd.Series, counts: pd.Series) -> pd.Series:
        bounds = pd.Series(0.0, clusters.index)
        for cluster, group in counts.groupby(clusters):
            state, count, weight = bins[cluster]
            count_diff = np.stack(group)[:, state] - count
            directed_bounds = (
                (losses[state] * np.maximum(diff, 0) - diff) @ weight
                for diff in (count_diff, -count_diff)
            )
            bounds[group.index] = np.maximum(*directed_bounds)
        return bounds

    medoid_sums = members.groupBy("cluster").agg(
        F.max(F.when(F.col("is_medoid"), F.col("id"))).alias("id"),
        (exact_sum(F.expr("distance * weight")) / (1 + slack)).alias("sum"),
    )
    with_bounds = with_counts.withColumn(
        "bound", F.pandas_udf(compute_lower_bounds, "double")("cluster", "counts")
    )
    candidates = (
        with_bounds.join(medoid_sums.drop("id"), "cluster")
        .where("bound < sum")
        .select(*members.columns)
    )
    weighted = members.withColumn("memberships", F.array("weight"))
    sums = candidate_sums(
        materialize(candidates), weighted, "id", "cluster", lambda _: measure
    )
    return sums.drop("group").union(medoid_sums)


def _init_medoids(
    items: DataFrame, measure: Measure, ks: Sequence[int], per_pass: int
) -> Medoids:
    """Choose initial medoids from a coreset: greedily add one for each k, then try swapping each in turn."""
    coreset = build_weighted_coreset(items, "id", measure, max(per_pass, *ks))
    distances = measure(coreset, coreset)

    def find_best_candidate(selected: list[int]) -> int:
        costs = (
            np.minimum(distances, distances[selected].min(axis=0, initial=np.inf))
            @ coreset["weight"].to_numpy()
        )
        costs[selected] = np.inf
        return int(costs.argmin())

    indices, medoids = [], {}
    for k in range(1, max(ks) + 1):
        indices.append(find_best_candidate(indices))
        for _ in range(3 * k):
            indices = [*indices[1:], find_best_candidate(indices[1:])]
        medoids[k] = sorted(coreset["id"].iloc[indices])
    return {k: medoids[k] for k in ks}


def _assign_to_medoids(
    items: DataFrame, measure: Measure, medoids: Medoids
) -> DataFrame:
    """Add ``nearest``, a map from each k to the item's two nearest medoids, each with ``medoid`` and ``distance``."""
    centres = (
        items.where(F.col("id").isin(sorted(set().union(*medoids.values()))))
        .toArrow()
        .to_pandas()
    )
    index_by_id = {medoid: index for index, medoid in enumerate(centres["id"])}

    def two_nearest(medoid_ids: list[int]) -> Column:
        # Break ties so that a medoid stays in its own cluster even if another medoid is at distance zero.
        struct_exprs = (
            f"struct(gaps[{index_by_id[medoid]}] AS distance, id != {medoid} AS foreign, {medoid}L AS medoid)"
            for medoid in medoid_ids
        )
        return F.expr(f"slice(sort_array(array({', '.join(struct_exprs)})), 1, 2)")

    with_distances = items.withColumn("gaps", distances_to(items, centres, measure))
    nearest_by_k = F.map_from_arrays(
        F.lit(list(medoids)), F.array(*map(two_nearest, medoids.values()))
    )
    return materialize(
        with_distances.select(*items.columns, nearest_by_k.alias("nearest"))
    )


def memberships(assigned: DataFrame) -> DataFrame:
    """Return one row per item and ``k``, with its ``medoid``, ``distance`` and second-nearest ``next_distance``."""
    return assigned.select("*", F.explode("nearest").alias("k", "two")).select(
        *assigned.drop("nearest").columns,
        "k",
        F.col("two")[0]["medoid"].alias("medoid"),
        F.col("two")[0]["distance"].alias("distance"),
        F.get("two", 1)["distance"].alias("next_distance"),
    )


def _update_medoids(
    members: DataFrame,
    changed: dict[int, tuple],
    measure: Measure,
    search: CentreSearch,
) -> dict:
    """Find the best medoid for each cluster in ``changed`` (fingerprint to (k, medoid)). Ties keep the current one."""
    rows = [(fingerprint, *cluster_key) for fingerprint, cluster_key in changed.items()]
    clusters = F.broadcast(
        create_small_dataframe(
            members.sparkSession, rows, "cluster bigint, k int, medoid bigint"
        )
    )
    changed_members = members.join(clusters, ["k", "medoid"]).withColumn(
        "is_medoid", F.col("id") == F.col("medoid")
    )
    sums = search(changed_members.drop("k", "medoid", "next_distance"), measure).join(
        clusters, "cluster"
    )
    is_non_medoid = F.col("id") != F.col("medoid")
    cost = F.round(F.col("sum") * F.when(is_non_medoid, 1).otherwise(1 - 1e-12), 10)
    return dict(
        sums.groupBy("cluster")
        .agg(F.min_by("id", F.struct(cost, is_non_medoid, "id")))
        .collect()
    )


def kmedoids_sweep(
    items: DataFrame,
    measure: Measure,
    ks: Sequence[int],
    searches: Sequence[CentreSearch] = (all_member_sums,),
    drawn_per_pass: int = 100,
) -> DataFrame:
    """Run k-medoids for each k and return the materialized items with their ``nearest`` medoids.

    Use ``memberships`` to explode the result into rows. Assignment and update steps alternate over all items until no
    medoid changes. Results are cached by a fingerprint of each cluster's members, so a cluster that recurs in a later
    pass or for another k is not searched again. The ``searches`` run in order, each starting once the previous one has
    converged. No k may exceed the number of items.
    """
    medoids = _init_medoids(items, measure, ks, drawn_per_pass)
    assigned = None
    for search in searches:
        medoids, assigned = _iterate_until_converged(
            items,
            measure,
            medoids,
            search,
            assigned or _assign_to_medoids(items, measure, medoids),
        )
    return assigned


def _iterate_until_converged(
    items: DataFrame,
    measure: Measure,
    medoids: Medoids,
    search: CentreSearch,
    assigned: DataFrame,
) -> tuple[Medoids, DataFrame]:
    medoid_cache = {}
    for _ in range(_MAX_PASSES):
        members = memberships(assigned)
        clusters = sorted(
            members.groupBy("k", "medoid").agg(F.bit_xor(F.xxhash64("id"))).collect()
        )
        if changed := {
            fingerprint: (k, medoid)
            for k, medoid, fingerprint in clusters
            if fingerprint not in medoid_cache
        }:
            medoid_cache |= _update_medoids(members, changed, measure, search)
        updated = {
            k: sorted(
                medoid_cache[fingerprint]
                for cluster_k, _, fingerprint in clusters
                if cluster_k == k
            )
            for k in medoids
        }
        if updated == medoids:
            return medoids, assigned
        release_materialized(assigned)
        medoids, assigned = updated, _assign_to_medoids(items, measure, updated)
    raise RuntimeError(f"k-medoids did not settle within {_MAX_PASSES} passes")


def exact_silhouette_widths(assigned: DataFrame, measure: Measure) -> DataFrame:
    """Return ``memberships`` with the exact silhouette ``width``, using one pass over all pairs for all values of k."""
    members = memberships(assigned).select("id", "weight", "k", "medoid", "distance")
    cluster_sizes = sorted(
        members.groupBy("k", "medoid").agg(F.sum("weight")).collect()
    )
    clusters = ", ".join(
        f"struct({k} AS k, {medoid}L AS cluster, {size}L AS size)"
        for k, medoid, size in cluster_sizes
    )
    clusters = F.expr(f"array({clusters})")

    def membership_weight(group: Column) -> Column:
        return F.when(
            F.col("nearest")[group["k"]][0]["medoid"] == group["cluster"],
            F.col("weight"),
        ).otherwise(0)

    weighted = assigned.withColumn(
        "memberships", F.transform(clusters, membership_weight)
    ).drop("nearest")
    sums = distance_sums(weighted, "id", {"distance": measure})
    is_own_cluster = F.col("cluster") == F.col("medoid")
    intra_mean = F.max(F.when(is_own_cluster, F.try_divide("sum", F.col("size") - 1)))
    nearest_mean = F.min(F.when(~is_own_cluster, F.col("sum") / F.col("size")))
    return materialize(
        sums.select("id", "sum", F.inline(F.array(F.get(clusters, "group"))))
        .join(members, ["id", "k"])
        .groupBy(*members.columns)
        .agg(
            ratio_or_zero(
                nearest_mean - intra_mean, F.greatest(nearest_mean, intra_mean)
            ).alias("width")
        )
    )


def medoid_silhouette_widths(assigned: DataFrame) -> DataFrame:
    """Return ``memberships`` with a simplified silhouette ``width`` based only on the two nearest medoids."""
    margin = F.col("next_distance") - F.col("distance")
    return memberships(assigned).withColumn(
        "width", ratio_or_zero(margin, "next_distance")
    )


def silhouettes(members: DataFrame) -> DataFrame:
    """Compute the weighted mean silhouette width for each k in a sweep."""
    return members.groupBy("k").agg(
        (exact_sum(F.col("width") * F.col("weight")) / F.sum("weight")).alias(
            "silhouette"
        )
    )


def select_best_clustering(
    items: DataFrame,
    measure: Measure,
    max_clusters: int,
    searches: Sequence[CentreSearch],
    exact: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return each item's ``medoid`` and ``distance`` for the best ``k`` by ``silhouette``, and the score of every k.

    With ``exact``, silhouettes take one pass over all pairs; otherwise items are compared only with the medoids.
    """
    max_k = min(max_clusters, items.count())
    ks = range(min(2, max_k), max_k + 1)
    if not max_k:
        schema = "id bigint, weight bigint, k int, medoid bigint, distance double, width double"
        members = create_small_dataframe(items.sparkSession, [], schema)
    else:
        assigned = kmedoids_sweep(items, measure, ks, searches)
        members = (
            exact_silhouette_widths(assigned, measure)
            if exact
            else medoid_silhouette_widths(assigned)
        )
    scores = materialize(silhouettes(members))
    best = members.join(scores.orderBy(F.desc("silhouette"), "k").limit(1), "k")
    return best.select("id", "medoid", "distance", "k", "silhouette"), scores
