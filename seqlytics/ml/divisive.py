"""Divisive hierarchical clustering for any distance measure, in linear time per tree level.

Items are embedded in a low-dimensional Euclidean space using only their distances to a few landmarks (landmark MDS;
de Silva and Tenenbaum, 2004). Each cluster is then split along its principal axis, and the split is refined by 2-means
(Boley, 1998). Large clusters are split level by level in distributed passes over all items. Once a cluster fits in a
single task, that task applies the same algorithm locally, down to individual items.

A node is identified by its ``path``, with one bit per ancestor split, where 0 is the child with the greater weight.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlytics.ml.seeding import build_weighted_coreset
from seqlytics.operators.bounded import (
    to_numpy_matrix,
    create_small_dataframe,
    sum_in_chunks,
)
from seqlytics.operators.parallelism import shuffle_partition_count
from seqlytics.operators.tiles import Measure
from seqlytics.sources.workspace import materialize, release_materialized

MAX_ROWS_PER_TASK = 32_768

_KMEANS_STEPS = 2
_NODES_SCHEMA = "path string, weight double, scatter double"
_NODE_ARROW_TYPE = pa.struct(
    {"path": pa.string(), "weight": pa.float64(), "scatter": pa.float64()}
)

# Takes a function of (vectors, weights) and the shape of its result, and sums that result over all items.
SumAggregator = Callable[
    [Callable[[np.ndarray, np.ndarray], np.ndarray], tuple[int, ...]], np.ndarray
]


def compute_landmark_embedding(
    items: DataFrame,
    measure: Measure,
    num_landmarks: int = 60,
    size: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Embed materialized items and return a materialized DataFrame of ``id``, ``weight`` and ``vector``.

    Distant and rare items get their own landmarks.
    """

    def squared_distance(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
        return measure(left, right) ** 2

    if items.isEmpty():
        return items.select("id", "weight", F.array(F.lit(0.0)).alias("vector"))
    partitioned_df = materialize(
        items.repartition(shuffle_partition_count(items.sparkSession), "id")
    )
    landmarks = build_weighted_coreset(
        partitioned_df, "id", squared_distance, -(-num_landmarks // 3), 3, seed
    )
    sq_dists = squared_distance(landmarks, landmarks)
    mean_sq_dists = sq_dists.mean(axis=0)
    gram = (
        mean_sq_dists + mean_sq_dists[:, None] - sq_dists - mean_sq_dists.mean()
    ) / 2
    eigenvalues, eigenvectors = (
        part[..., : -size - 1 : -1] for part in np.linalg.eigh(gram)
    )
    projection = eigenvectors / np.sqrt(
        np.where(eigenvalues > 1e-9 * eigenvalues[0], eigenvalues, np.inf)
    )

    def embed(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(
            list((mean_sq_dists - squared_distance(rows, landmarks)) @ projection / 2)
        )

    vector = F.pandas_udf(embed, "array<double>")(F.struct(*partitioned_df.columns))
    embedded_df = materialize(
        partitioned_df.select("id", "weight", vector.alias("vector"))
    )
    release_materialized(partitioned_df)
    return embedded_df


class HyperplaneTree:
    """A binary tree of hyperplane splits. A node's children are at indices ``first_child`` and ``first_child + 1``."""

    def __init__(self, size: int, root: str = ""):
        self.paths, self.described = [root], []
        self.first_child = np.array([-1])
        self.normals = np.zeros((1, size))
        self.offsets = np.zeros(1)

    def locate(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each vector."""
        nodes = np.zeros(len(vectors), int)
        active = np.arange(len(vectors))
        while len(active := active[self.first_child[nodes[active]] >= 0]):
            parents = nodes[active]
            nodes[active] = self.first_child[parents] + (
                np.vecdot(vectors[active], self.normals[parents])
                > self.offsets[parents]
            )
        return nodes

    def _moments(
        self, aggregate: SumAggregator, first_leaf: int, with_spread: bool
    ) -> tuple[np.ndarray, ...]:
        """Return row counts, weights, means and optionally covariances for the leaves from ``first_leaf`` onwards."""
        num_leaves = len(self.first_child) - first_leaf
        size = self.normals.shape[1]

        def compute_partial_sums(
            vectors: np.ndarray, weights: np.ndarray
        ) -> np.ndarray:
            leaves = self.locate(vectors) - first_leaf
            vectors, weights, leaves = (
                values[leaves >= 0] for values in (vectors, weights, leaves)
            )
            terms = [np.ones(len(leaves)), weights, *(weights * vectors.T)]
            products = (
                term * coordinate
                for term in terms[2:]
                for coordinate in vectors.T
                if with_spread
            )
            return np.column_stack(
                [
                    np.bincount(leaves, term, num_leaves)
                    for term in chain(terms, products)
                ]
            )

        row_counts, weights, *moment_sums = aggregate(
            compute_partial_sums, (num_leaves, 2 + size + with_spread * size**2)
        ).T
        means, second_moments = np.split(
            np.array(moment_sums).T / np.maximum(weights, 1e-300)[:, None],
            [size],
            axis=1,
        )
        covariances = (
            second_moments.reshape(num_leaves, size, size)
            - means[:, :, None] * means[:, None]
            if with_spread
            else None
        )
        return row_counts, weights, means, covariances

    def grow(self, aggregate: SumAggregator, max_leaf_rows: int) -> HyperplaneTree:
        """Repeatedly split every leaf with more than ``max_leaf_rows`` rows, unless its variance is negligible."""
        first_leaf = 0
        while True:
            row_counts, weights, means, covariances = self._moments(
                aggregate, first_leaf, with_spread=True
            )
            variances = np.trace(covariances, axis1=1, axis2=2)
            to_split = np.flatnonzero(
                (row_counts > max_leaf_rows)
                & (variances > 1e-10 * np.vecdot(means, means))
            )
            if not len(to_split):
                return self
            parents = first_leaf + to_split
            first_leaf = len(self.first_child)
            self.described += zip(
                map(self.paths.__getitem__, parents),
                weights[to_split],
                (weights * variances)[to_split],
            )
            self.first_child[parents] = first_leaf + 2 * np.arange(len(to_split))
            self.first_child = np.pad(
                self.first_child, (0, 2 * len(to_split)), constant_values=-1
            )
            self.normals = np.pad(self.normals, [(0, 2 * len(to_split)), (0, 0)])
            self.offsets = np.pad(self.offsets, (0, 2 * len(to_split)))

            normals = np.linalg.eigh(covariances[to_split]).eigenvectors[..., -1]
            midpoints = means[to_split]
            for _ in range(_KMEANS_STEPS + 1):
                self.normals[parents], self.offsets[parents] = normals, np.vecdot(
                    normals, midpoints
                )
                _, child_weights, centroids, _ = self._moments(
                    aggregate, first_leaf, with_spread=False
                )
                normals = centroids[1::2] - centroids[::2]
                midpoints = (centroids[1::2] + centroids[::2]) / 2
            for parent, is_first_lighter in zip(
                parents, child_weights[::2] < child_weights[1::2]
            ):
                self.paths += [
                    self.paths[parent] + bit
                    for bit in ("10" if is_first_lighter else "01")
                ]


def build_divisive_tree(
    points: DataFrame, max_task_rows: int = MAX_ROWS_PER_TASK
) -> tuple[DataFrame, DataFrame]:
    """Build the cluster tree from the output of ``compute_landmark_embedding``.

    Returns each ``id`` with its leaf ``path``, and the internal nodes. Each node has a ``weight`` and a ``scatter``,
    the weighted sum of squared distances to its mean, which decreases from parent to child.
    """
    size = (points.select(F.size("vector")).first() or [1])[0]

    def aggregate_points(sum_fn: Callable, shape: tuple[int, ...]) -> np.ndarray:
        return sum_in_chunks(
            points,
            lambda batch: sum_fn(
                to_numpy_matrix(batch["vector"]), batch["weight"].to_numpy()
            ),
            shape,
        )

    top_tree = HyperplaneTree(size).grow(aggregate_points, max_task_rows)

    @F.arrow_udf("string")
    def get_leaf_path(vectors: pa.Array) -> pa.Array:
        return pa.array(top_tree.paths).take(top_tree.locate(to_numpy_matrix(vectors)))

    def build_subtree(members: pa.Table) -> pa.Table:
        vectors = to_numpy_matrix(members["vector"])
        weights = members["weight"].to_numpy()
        subtree = HyperplaneTree(size, members["path"][0].as_py()).grow(
            lambda sum_fn, _: sum_fn(vectors, weights), 1
        )
        leaves = pa.table(
            {
                "vector": members["vector"],
                "path": pa.array(subtree.paths).take(subtree.locate(vectors)),
            }
        )
        nodes = pa.Table.from_struct_array(
            pa.array(subtree.described, _NODE_ARROW_TYPE)
        )
        return pa.concat_tables([leaves, nodes], promote_options="default")

    # Deduplicate by vector: identical points cannot be split, so a large group of them would never fit in one task.
    distinct_df = (
        points.groupBy("vector")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("path", get_leaf_path("vector"))
    )
    subtrees_df = materialize(
        distinct_df.groupBy("path").applyInArrow(
            build_subtree, f"vector array<double>, {_NODES_SCHEMA}"
        )
    )
    top_nodes_df = create_small_dataframe(
        points.sparkSession, top_tree.described, _NODES_SCHEMA
    )
    leaves = (
        points.select("id", "vector").join(subtrees_df, "vector").select("id", "path")
    )
    return leaves, subtrees_df.where(F.isnull("vector")).drop("vector").union(
        top_nodes_df
    )


def cut_tree(leaves: DataFrame, nodes: DataFrame, num_clusters: int) -> DataFrame:
    """Add a ``cluster`` column with the path of each leaf's cluster after splitting the highest-scatter nodes."""
    split_nodes_df = nodes.orderBy(F.desc("scatter"), "path").limit(num_clusters - 1)
    split_paths = sorted(path for (path,) in split_nodes_df.select("path").collect())
    depth = F.size(
        F.filter(
            F.lit(split_paths).cast("array<string>"),
            lambda path: F.startswith("path", path),
        )
    )
    return leaves.withColumn("cluster", F.left("path", depth))
