"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlytics.llm.frames import aggregate_per_key, stored
from seqlytics.sources.workspace import release_materialized

LINKS_SCHEMA = "item bigint, root bigint"


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct vertices of the given edges, and the smallest vertex in each one's component."""
    vertices, indices = np.unique(np.concatenate((left, right)), return_inverse=True)
    edges = indices.reshape(2, -1)
    roots = np.arange(len(vertices))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return vertices, vertices[roots]


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items, roots = local_connected_components(
            batch["item"].to_numpy(), batch["root"].to_numpy()
        )
        yield pa.record_batch({"item": items, "root": roots})


def _with_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = aggregate_per_key(
        edges, "item", F.min("root").alias("least")
    ).withColumnRenamed("item", join_key)
    return edges.join(min_neighbours, join_key, "left")


def _run_star_contraction(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step (Kiveris et al., 2014) on edges directed to their smaller vertex."""
    large_star = _with_min_neighbour(edges, "root").select(
        "item", F.coalesce("least", "root").alias("root")
    )
    source = F.when(F.col("root") == F.col("least"), F.col("item")).otherwise(
        F.col("root")
    )
    return (
        _with_min_neighbour(large_star, "item")
        .select(source.alias("item"), F.col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no item pointing to a root is an endpoint of any other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "item")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("edges"), F.max("points").alias("points")
    )
    return degrees.filter("points = 1 AND edges > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Map each item in the (``item``, ``root``) edge list to the smallest item in its component.

    The component roots themselves have no output row. No task holds all edges of an item or a component, and
    the number of iterations is logarithmic in the component size.
    """
    # Sort so a retried task contracts the same batches. Mixing output from two different contractions is invalid.
    sorted_links = (
        links.select("item", "root")
        .hint("rebalance", "item")
        .sortWithinPartitions("item", "root")
    )
    contracted = sorted_links.mapInArrow(_contract_batches, LINKS_SCHEMA)
    edges = stored(contracted.filter("item > root").distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = stored(_run_star_contraction(edges))
        release_materialized(previous_edges)
    return edges
