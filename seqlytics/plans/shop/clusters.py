"""Cluster shoppers by their daily state sequences leading up to the first purchase."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.ml.edit_join import least_losses
from seqlytics.ml.medoids import select_best_clustering, challenger_sums, finalist_sums
from seqlytics.operators.sequences import most_frequent_sequences, position_profile
from seqlytics.plans.parcels.distances import Routes
from seqlytics.plans.shop.log import read_events
from seqlytics.plans.shop.states import daily_counts, build_state_sequences
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.workspace import materialize

MEDOID_TOLERANCE = 0.05
CLUSTERS_SCHEMA = """
    user_id bigint, sequence_text string, repeat_buyer boolean, medoid string, distance double, k int,
    silhouette double"""


def build_shopper_sequences(events: DataFrame) -> DataFrame:
    """Return each cross-category buyer's daily ``states`` and whether they purchased on more than one date."""
    purchases_by_user = events.filter(F.col("event_type") == "purchase").groupBy(
        "user_id"
    )
    repeat_flags = purchases_by_user.agg(
        (F.min(F.to_date("event_ts")) < F.max(F.to_date("event_ts"))).alias(
            "repeat_buyer"
        )
    )
    return (
        build_state_sequences(daily_counts(events))
        .join(repeat_flags, "user_id")
        .select("user_id", "states", "repeat_buyer")
    )


def cluster_shoppers(
    shoppers: DataFrame, max_clusters: int = 12, tolerance: float = MEDOID_TOLERANCE
) -> tuple[DataFrame, DataFrame]:
    """Return each shopper's medoid by optimal matching distance, and the silhouette score for each cluster count.

    ``shoppers`` must be materialized. Nearly every sequence is unique, so no step compares all pairs. A medoid's
    total distance is guaranteed to be within the relative ``tolerance`` of the best cluster member's. A tolerance
    of 0 finds the exact medoid at a higher cost.
    """
    distinct_sequences = Routes.of(shoppers, "repeat_buyer")
    items = distinct_sequences.numbered("rate").drop("ratings")
    search_fns = finalist_sums, partial(
        challenger_sums, least_losses(distinct_sequences.costs.swap_costs), tolerance
    )
    assignments, silhouettes = select_best_clustering(
        items.drop("sequence"),
        distinct_sequences.measure("rate"),
        max_clusters,
        search_fns,
        exact=False,
    )
    sequence_lookup = items.select("id", "sequence")
    with_medoids = assignments.withColumnRenamed("medoid", "centre").join(
        sequence_lookup.toDF("centre", "medoid"), "centre"
    )
    sequence_clusters = materialize(
        with_medoids.join(sequence_lookup.toDF("id", "sequence_text"), "id")
    )
    users = shoppers.withColumn("sequence_text", F.array_join("states", ">")).join(
        sequence_clusters, "sequence_text"
    )
    return (
        users.select(
            "user_id",
            "sequence_text",
            "repeat_buyer",
            "medoid",
            "distance",
            "k",
            "silhouette",
        ),
        silhouettes,
    )


def build_cluster_profiles(users: DataFrame) -> DataFrame:
    """Profile each ``medoid``, day and state: user count and share, daily entropy and mode, and mean days in state."""
    return position_profile(users, "medoid").select(
        "medoid",
        (F.col("position") - 1).alias("day_no"),
        "state",
        F.col("sequences").alias("user_count"),
        "share",
        "entropy",
        "is_modal",
        F.col("mean_positions").alias("mean_days"),
    )


def shopper_sequence_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_clusters: int = 12,
    tolerance: float = MEDOID_TOLERANCE,
) -> DataFrame:
    """Cluster shoppers and write the assignments, silhouette scores, and each cluster's size and repeat-buyer share."""
    out = Outputs(spark, out_dir)
    users, silhouettes = cluster_shoppers(
        materialize(build_shopper_sequences(read_events(spark, data_dir))),
        max_clusters,
        tolerance,
    )
    users = out.table("shopper_clusters", users)
    agg_exprs = F.count("*").alias("users"), F.avg(
        F.col("repeat_buyer").cast("int")
    ).alias("repeat_share")
    out.csv("silhouettes", silhouettes)
    out.csv("cluster_sizes", users.groupBy("medoid").agg(*agg_exprs))
    return users


def shopper_cluster_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile the saved clusters by day and write their most frequent sequences, clustering first if none are saved."""
    out = Outputs(spark, out_dir)

    def compute_clusters() -> DataFrame:
        return cluster_shoppers(
            materialize(build_shopper_sequences(read_events(spark, data_dir)))
        )[0]

    users = out.resume("shopper_clusters", CLUSTERS_SCHEMA, compute_clusters)
    users = users.withColumn("states", F.split("sequence_text", ">"))
    out.csv("frequent_sequences", most_frequent_sequences(users, "medoid", 10))
    return build_cluster_profiles(users)
