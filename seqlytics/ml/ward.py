"""Ward's minimum-variance hierarchical clustering over a materialized pairwise distance table.

Ward linkage is reducible: a merge never brings a cluster closer to a third one. All pairs of mutual nearest
neighbours can therefore be merged in the same iteration without changing the dendrogram (Sumengen et al., 2021).

A cluster is identified by its smallest member id. The tree has one row per merge: cluster ``id`` is merged
into ``parent`` at ``height``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlytics.functions.numeric import or_zero
from seqlytics.operators import ordered
from seqlytics.operators.bounded import create_small_dataframe
from seqlytics.sources.workspace import materialize, release_materialized

_MERGES_SCHEMA = "id bigint, parent bigint, cost double"


def _merge_mutual_neighbours(clusters: DataFrame, costs: DataFrame) -> DataFrame:
    """Return each cluster's parent, merged weight and merge cost. Unmerged clusters are their own parent."""
    # Break ties by a hash of the pair: it is the same for both endpoints and spreads ties over many pairs.
    edges = costs.select(
        F.explode(F.array("a", "b")).alias("id"),
        F.struct("cost", F.xxhash64("a", "b").alias("tie"), "a", "b").alias("edge"),
    )
    nearest = edges.groupBy("id").agg(F.min("edge").alias("edge")).join(clusters, "id")
    candidate_edges = nearest.groupBy("edge").agg(
        F.collect_list(F.struct("id", "weight")).alias("ends"),
        F.sum("weight").alias("merged_weight"),
    )
    is_mutual = F.size("ends") == 2
    return materialize(
        candidate_edges.select("*", F.inline("ends")).select(
            "id",
            "weight",
            F.when(is_mutual, F.col("edge.a")).otherwise(F.col("id")).alias("parent"),
            "merged_weight",
            or_zero(F.when(is_mutual, F.col("edge.cost"))).alias("cost"),
        )
    )


def _update_merge_costs(costs: DataFrame, parents: DataFrame) -> DataFrame:
    """Apply the Lance-Williams update, generalised so that both sides of a pair can merge at once."""
    sides = {
        side: parents.select(
            F.col("id").alias(side), F.struct(*parents.columns).alias(f"_{side}")
        )
        for side in "ab"
    }
    a, b = F.col("_a"), F.col("_b")
    between_cost = F.sum((a["weight"] + b["weight"]) * F.col("cost"))
    within_cost = F.max(b["merged_weight"] * a["cost"] + a["merged_weight"] * b["cost"])
    return materialize(
        costs.join(sides["a"], "a")
        .join(sides["b"], "b")
        .filter(a["parent"] != b["parent"])
        .groupBy(
            F.least(a["parent"], b["parent"]).alias("a"),
            F.greatest(a["parent"], b["parent"]).alias("b"),
        )
        .agg(
            (
                (between_cost - within_cost)
                / F.max(a["merged_weight"] + b["merged_weight"])
            ).alias("cost")
        )
    )


def build_ward_tree(items: DataFrame, distances: DataFrame) -> DataFrame:
    """Build the dendrogram of ``items`` (``id``, ``weight``) from ``distances`` (``a`` < ``b``, ``distance``).

    ``own_cluster_from`` is the smallest number of clusters at which a merge is undone.
    """
    clusters = items.select("id", F.col("weight").cast("double"))
    weighted = distances.join(clusters.toDF("a", "weight_a"), "a").join(
        clusters.toDF("b", "weight_b"), "b"
    )
    size_factor = 2 / (1 / F.col("weight_a") + 1 / F.col("weight_b"))
    costs = weighted.select(
        "a", "b", (size_factor * F.pow("distance", 2)).alias("cost")
    )
    merges = [create_small_dataframe(items.sparkSession, [], _MERGES_SCHEMA)]
    while not costs.isEmpty():
        parents = _merge_mutual_neighbours(clusters, costs)
        merges.append(
            parents.filter(F.col("id") != F.col("parent")).select(
                "id", "parent", "cost"
            )
        )
        clusters = parents.filter(F.col("id") == F.col("parent")).select(
            "id", F.col("merged_weight").alias("weight")
        )
        previous_costs = costs
        costs = _update_merge_costs(costs, parents)
        release_materialized(previous_costs)
    tree = reduce(DataFrame.union, merges).withColumn("depth", -F.col("cost"))
    ranked = (
        ordered.split_by_range(tree, [], ["depth", "id"])
        .add(place=ordered.row_number())
        .rows()
    )
    return ranked.select(
        "id",
        "parent",
        F.sqrt("cost").alias("height"),
        (F.col("place") + 1).alias("own_cluster_from"),
    )


def cut_tree(items: DataFrame, tree: DataFrame, k: int) -> DataFrame:
    """Cut the dendrogram into ``k`` clusters and return each item's ``cluster``.

    Roots are found by pointer jumping: each iteration triples the number of parent links followed.
    """
    applied_merges = tree.filter(F.col("own_cluster_from") > k)
    links = materialize(
        items.join(applied_merges, "id", "left").select(
            "id",
            F.coalesce("parent", "id").alias("cluster"),
            F.isnull("parent").alias("done"),
        )
    )
    while not links.filter(~F.col("done")).isEmpty():
        next_hop = links.toDF("cluster", "next", "done")
        for _ in range(2):
            links = (
                links.drop("done")
                .join(next_hop, "cluster")
                .select("id", F.col("next").alias("cluster"), "done")
            )
        links = materialize(links)
    return links.drop("done")
