"""Cluster deliveries and identify the clusters associated with five-star ratings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqlytics.functions.numeric import or_zero, ratio_or_zero
from seqlytics.ml import medoids, ward
from seqlytics.ml.edit_join import least_losses
from seqlytics.ml.kmeans import kmeans_sweep
from seqlytics.operators.distributions import share_of_group
from seqlytics.operators.tiles import distance_matrix
from seqlytics.plans.parcels.distances import MATCHING_MEASURES, Routes, read_routes
from seqlytics.plans.parcels.orders import read_parcels
from seqlytics.plans.parcels.sequences import count_scans_per_bin, step_sequences
from seqlytics.session import run_concurrently
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.workspace import materialize

STAR_RATINGS = {"one_star": 1, "five_star": 5}
CENTRE_TOLERANCE = 0.045


def index_routes(routes: Routes, measure: str) -> DataFrame:
    """Return the materialized routes with an ``id`` ordered by route text and their one- and five-star order counts."""
    star_counts = {
        name: or_zero(F.col("ratings")[score]) for name, score in STAR_RATINGS.items()
    }
    return routes.numbered(measure).withColumns(star_counts).drop("ratings")


def join_route_details(
    df: DataFrame, indexed_routes: DataFrame, *id_columns: str
) -> DataFrame:
    """Replace ``id`` with the route's text and counts, and each of ``id_columns`` with its route's text."""
    other_columns = [name for name in df.columns if name != "id"]
    for name in id_columns:
        df = (
            df.withColumnRenamed(name, "_route")
            .join(
                indexed_routes.select("id", "sequence").toDF("_route", name),
                "_route",
                "left",
            )
            .drop("_route")
        )
    return indexed_routes.join(df, "id").select(
        F.col("sequence").alias("sequence_text"),
        F.col("weight").alias("order_count"),
        *STAR_RATINGS,
        *other_columns,
    )


def cluster_by_medoids(
    routes: Routes, max_clusters: int = 12, measure: str = "rate"
) -> tuple[DataFrame, DataFrame]:
    """Return each route's medoid for the k with the best silhouette score, and the score of every k tried."""
    indexed_routes = index_routes(routes, measure)
    # Only optimal matching has a lower bound that lets the search skip the distance sums of most cluster members.
    pruned_search = partial(
        medoids.challenger_sums, least_losses(routes.costs.swap_costs), 0.0
    )
    search = pruned_search if measure in MATCHING_MEASURES else medoids.all_member_sums
    points = indexed_routes.drop("sequence")
    assignments, silhouettes = medoids.select_best_clustering(
        points, routes.measure(measure), max_clusters, [search], exact=True
    )
    return join_route_details(assignments, indexed_routes, "medoid"), silhouettes


def cluster_ratings(clusters: DataFrame, cluster_column: str) -> DataFrame:
    """Return each cluster's rating counts, five-star precision and recall, and rank by F1 score.

    The ranking window is unpartitioned, so the number of clusters must be small.
    """
    totals = clusters.groupBy(cluster_column).agg(
        *(F.sum(name).alias(name) for name in ("order_count", *STAR_RATINGS))
    )
    precision = ratio_or_zero("five_star", F.col("five_star") + F.col("one_star"))
    scored = totals.withColumns(
        {"precision": precision, "recall": or_zero(share_of_group("five_star"))}
    )
    f1 = ratio_or_zero(
        2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")
    )
    return scored.withColumn(
        "five_star_rank", F.row_number().over(Window.orderBy(f1.desc(), cluster_column))
    )


def cluster_by_ward(routes: Routes, clusters: int, measure: str = "rate") -> DataFrame:
    """Return each route's position in the Ward dendrogram and its ``cluster`` when cut into ``clusters`` clusters.

    A cluster is identified by its first route. The cluster that a route identifies is merged with ``merges_into``
    at ``height``, and remains separate in every cut with at least ``own_cluster_from`` clusters.
    """
    indexed_routes = index_routes(routes, measure)
    distances = distance_matrix(
        indexed_routes.drop("sequence"), "id", {"distance": routes.measure(measure)}
    )
    tree = materialize(
        ward.build_ward_tree(
            indexed_routes, materialize(distances.toDF("a", "b", "distance"))
        )
    )
    assignments = ward.cut_tree(indexed_routes, tree, clusters).join(
        tree.withColumnRenamed("parent", "merges_into"), "id", "left"
    )
    return join_route_details(
        assignments.fillna({"own_cluster_from": 1}),
        indexed_routes,
        "cluster",
        "merges_into",
    )


def sweep_cluster_purity(
    deliveries: DataFrame,
    max_clusters: int = 50,
    min_purity: float = 0.6,
    seed: int = 0,
) -> DataFrame:
    """Run k-means on the binned ``scans`` of one- and five-star deliveries for every k from 2 to ``max_clusters``.

    Clusters whose five-star share exceeds ``min_purity`` are flagged as targets.
    """
    rated = deliveries.filter(F.col("review_score").isin(*STAR_RATINGS.values()))
    counts = F.array(
        *(F.count_if(F.col("review_score") == score) for score in STAR_RATINGS.values())
    )
    points = materialize(
        rated.groupBy(F.col("scans").cast("array<double>").alias("vector")).agg(
            counts.alias("counts")
        )
    )
    clusters = kmeans_sweep(points, range(2, max_clusters + 1), CENTRE_TOLERANCE, seed)
    one_star = F.get("counts", 0)
    five_star = F.get("counts", 1)
    purity = five_star / (one_star + five_star)
    rating_columns = {
        "one_star": one_star,
        "five_star": five_star,
        "purity": purity,
        "is_target": purity > min_purity,
    }
    return clusters.withColumns(rating_columns).drop("counts")


def sequence_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_clusters: int = 12,
    measure: str = "rate",
) -> DataFrame:
    """Run k-medoids on all deliveries and write the silhouette scores, cluster assignments and cluster ratings."""
    sequences = materialize(step_sequences(*read_parcels(spark, data_dir)))
    clusters, silhouettes = cluster_by_medoids(
        Routes.of(sequences), max_clusters, measure
    )
    store = Outputs(spark, out_dir)
    clusters = store.table("route_clusters", clusters)
    keyed_sequences = sequences.withColumn("sequence_text", F.array_join("states", ">"))
    order_clusters = keyed_sequences.join(clusters, "sequence_text").select(
        "order_id", "review_score", "medoid"
    )
    run_concurrently(
        spark,
        lambda: store.csv("silhouettes", silhouettes),
        lambda: store.table("order_clusters", order_clusters),
        lambda: store.csv("cluster_ratings", cluster_ratings(clusters, "medoid")),
    )
    return clusters


def sequence_ward_tree(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clusters: int = 4,
    measure: str = "rate",
) -> DataFrame:
    """Write the Ward (minimum-variance) dendrogram of all delivery routes and the cluster ratings for one cut."""
    store = Outputs(spark, out_dir)
    tree = store.table(
        "route_tree", cluster_by_ward(read_routes(spark, data_dir), clusters, measure)
    )
    store.csv("cluster_ratings", cluster_ratings(tree, "cluster"))
    return tree


def cluster_target_sweep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_clusters: int = 50,
    min_purity: float = 0.6,
    seed: int = 0,
) -> DataFrame:
    """Find scan timing clusters with a high five-star share, and write their five-star count and purity for each k."""
    clusters = sweep_cluster_purity(
        count_scans_per_bin(*read_parcels(spark, data_dir)),
        max_clusters,
        min_purity,
        seed,
    )
    one_star, five_star = (
        or_zero(F.sum(F.when(F.col("is_target"), F.col(name)))) for name in STAR_RATINGS
    )
    targets = clusters.groupBy("k").agg(
        five_star.alias("five_star"),
        F.try_divide(five_star, one_star + five_star).alias("purity"),
    )
    Outputs(spark, out_dir).csv("targets_by_k", targets)
    return clusters
