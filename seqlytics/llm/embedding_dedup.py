"""Near-duplicate embedding detection: retrieve candidates by learned binary codes, then verify by exact cosine."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqlytics.llm.binary_codes import (
    CodeSizeLimits,
    HammingIndex,
    to_unit_vectors,
    fit_index,
)
from seqlytics.llm.buckets import assign_tiles, map_tiles, shared_buckets
from seqlytics.llm.collisions import PACKED_SCHEMA, find_candidate_entries, pack_entries
from seqlytics.llm.components import (
    LINKS_SCHEMA,
    connected_components,
    local_connected_components,
)
from seqlytics.llm.frames import bounded_sample, no_broadcast, aggregate_per_key, stored
from seqlytics.operators.bounded import to_arrow_lists, to_numpy_matrix
from seqlytics.operators.parallelism import shuffle_partition_count
from seqlytics.sources.workspace import release_materialized

_BLOCK_VECTORS = 256
_ENCODE_BATCH_SIZE = 1024

# Limit each pass's shuffle files to about 500 bytes per vector, and each shard to about 10 MB.
_TABLES_PER_PASS = 16
_ENTRIES_PER_SHARD = 1 << 18


def _group_by_length(vectors: pa.Array) -> Iterator[np.ndarray]:
    """Yield the row indices for each distinct vector length."""
    lengths = pc.list_value_length(vectors).to_numpy()
    return (np.flatnonzero(lengths == length) for length in np.unique(lengths))


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = to_numpy_matrix(vectors)
    return to_unit_vectors(matrix, matrix.shape[1])


def _prepare_embeddings(
    embeddings: DataFrame, id_col: str, vector: str, label: str | None
) -> DataFrame:
    """Return one row per item. ``scope`` hashes the label and vector length; ``digest`` is null for invalid rows."""
    label_value = F.lit(0) if label is None else F.col(label)
    values = F.col(vector)
    is_finite = F.forall(values, lambda value: F.abs(value) < math.inf)
    is_valid = (
        label_value.isNotNull() & is_finite & F.exists(values, lambda value: value != 0)
    )
    row = F.struct(
        F.when(
            is_valid,
            F.array(*(F.xxhash64(F.lit(seed), label_value, values) for seed in (1, 2))),
        ).alias("digest"),
        F.xxhash64(label_value, F.size(values)).alias("scope"),
        values.alias("vector"),
    )
    keyed = embeddings.select(
        F.col(id_col).cast("bigint").alias("item"), row.alias("row")
    ).filter("item IS NOT NULL")
    return keyed.groupBy("item").agg(F.max("row").alias("row")).select("item", "row.*")


def _learn_index(
    valid_df: DataFrame,
    threshold: float,
    tables: int,
    recall: float,
    sample_size: int,
    code_size: CodeSizeLimits,
) -> HammingIndex:
    sample = (
        bounded_sample(valid_df, "digest", sample_size)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )
    largest_group = max(_group_by_length(sample), key=len, default=None)
    points = (
        np.ones((1, 1))
        if largest_group is None
        else _normalize_vectors(sample.take(largest_group))
    )
    return fit_index(points, threshold, tables, recall, size=code_size)


def _find_candidates(
    points: DataFrame, index: HammingIndex, tables: range, shards: int
) -> DataFrame:
    """Return the (``item``, ``table``, ``bucket``) entries in ``tables`` that may collide with a similar vector."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in map(batch.take, _group_by_length(batch["vector"])):
                chunks = (
                    rows[start : start + _ENCODE_BATCH_SIZE]
                    for start in range(0, len(rows), _ENCODE_BATCH_SIZE)
                )
                codes = [
                    index.keys_and_sketches(to_numpy_matrix(chunk["vector"]), tables)
                    for chunk in chunks
                ]
                keys, sketches = map(np.vstack, zip(*codes))
                yield pack_entries(
                    rows["item"].to_numpy(),
                    rows["scope"].to_numpy(),
                    tables,
                    keys,
                    sketches,
                    shards,
                )

    return find_candidate_entries(
        points.select("item", "scope", "vector").mapInArrow(encode, PACKED_SCHEMA),
        index.sketch_radius,
    )


def _find_bucket_members(points: DataFrame, index: HammingIndex) -> DataFrame:
    """Compute ``shared_buckets`` over all hash tables. Each pass frees its shuffle files before the next starts."""
    tables = range(index.tables)
    shards = max(
        shuffle_partition_count(points.sparkSession),
        points.count() * _TABLES_PER_PASS // _ENTRIES_PER_SHARD,
    )
    candidate_dfs = [
        stored(
            _find_candidates(
                points, index, tables[start : start + _TABLES_PER_PASS], shards
            )
        )
        for start in tables[::_TABLES_PER_PASS]
    ]
    members = shared_buckets(reduce(DataFrame.union, candidate_dfs))
    release_materialized(*candidate_dfs)
    return members


def _compute_table_keys(index: HammingIndex, vector: str) -> Column:
    @F.arrow_udf("array<bigint>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ENCODE_BATCH_SIZE):
                vectors = batch[start : start + _ENCODE_BATCH_SIZE]
                keys = np.empty((len(vectors), index.tables), np.int64)
                for rows in _group_by_length(vectors):
                    keys[rows] = index.keys(to_numpy_matrix(vectors.take(rows)))
                yield to_arrow_lists(keys)

    return encode(vector)


def _assign_cliques(
    members: DataFrame, points: DataFrame, threshold: float
) -> DataFrame:
    """Set ``class_id`` to the item's leader if it is within half the threshold angle, otherwise to its own id.

    By the triangle inequality, all items in a class are linked to each other, so they need no pairwise comparison.
    """
    half_angle_cosine = math.cos(math.acos(threshold) / 2) + 1e-12

    def assign_class_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs in map(batch.take, _group_by_length(batch["vector"])):
                is_close = (
                    np.vecdot(
                        _normalize_vectors(pairs["vector"]),
                        _normalize_vectors(pairs["leader_vector"]),
                    )
                    >= half_angle_cosine
                )
                class_ids = pa.array(np.where(is_close, pairs["leader"], pairs["item"]))
                yield pairs.select(["item", "copies"]).append_column(
                    "class_id", class_ids
                )

    item_leaders = members.select("item", "leader").dropDuplicates(["item"])
    item_vectors = item_leaders.join(
        no_broadcast(points.select("item", "copies", "scope", "vector")), "item"
    )
    leader_vectors = points.select(
        F.col("item").alias("leader"), "scope", F.col("vector").alias("leader_vector")
    )
    pairs = item_vectors.join(no_broadcast(leader_vectors), ["leader", "scope"])
    return pairs.mapInArrow(
        assign_class_ids, "item bigint, copies bigint, class_id bigint"
    )


def _rerank(rows: pa.RecordBatch, radius: int, threshold: float) -> pa.RecordBatch:
    """Verify cross-class pairs and return each linked item's local component root and link count.

    ``rows`` must contain complete tiles of equal-length vectors.
    """
    tile, side, table, item, copies, class_id = (
        rows[name].to_numpy()
        for name in ("tile", "side", "table", "item", "copies", "class_id")
    )
    keys = rows["keys"].flatten().to_numpy().reshape(len(rows), -1)
    unit_vectors = _normalize_vectors(rows["vector"])
    tile_ends = np.searchsorted(tile, tile, side="right")
    active = np.arange(len(rows))
    links = [np.empty((2, 0), np.int64)]
    for offset in range(1, (tile_ends - active).max()):
        active = active[active + offset < tile_ends[active]]
        left = active[
            (class_id[active] != class_id[active + offset])
            & (side[active] == -side[active + offset])
        ]
        key_diffs = keys[left] ^ keys[left + offset]
        # Keep a pair only in the first hash table where it collides, so it is counted once.
        is_first_collision = (key_diffs == 0).argmax(axis=1) == table[left]
        left = left[is_first_collision][
            np.bitwise_count(key_diffs[is_first_collision]).sum(axis=1) <= radius
        ]
        left = left[
            np.vecdot(unit_vectors[left], unit_vectors[left + offset]) >= threshold
        ]
        links.append(np.stack((left, left + offset)))
    pairs = np.hstack(links)
    items, roots = local_connected_components(*item[pairs])
    link_counts = np.bincount(
        np.searchsorted(items, item[pairs.ravel()]),
        copies[pairs[::-1].ravel()],
        len(items),
    )
    return pa.record_batch(
        {"item": items, "root": roots, "partners": link_counts.astype(np.int64)}
    )


def _rerank_tiles(
    radius: int, threshold: float, rows: pa.RecordBatch, _: np.ndarray
) -> Iterator[pa.RecordBatch]:
    return (
        _rerank(rows.take(group), radius, threshold)
        for group in _group_by_length(rows["vector"])
    )


def _find_links(points: DataFrame, index: HammingIndex, threshold: float) -> DataFrame:
    """Return ``item``-to-``root`` edges with partial link counts in ``partners``. Each neighbor is counted once."""
    members = _find_bucket_members(points, index)
    colliding = points.join(
        no_broadcast(members.select("item").distinct()), "item", "left_semi"
    )
    candidates = stored(
        colliding.withColumn("keys", _compute_table_keys(index, "vector"))
    )
    cliques = stored(_assign_cliques(members, candidates, threshold))

    entries = members.select("bucket", "table", "item", F.lit(1).alias("weight")).join(
        no_broadcast(cliques), "item"
    )
    tiled = assign_tiles(entries, _BLOCK_VECTORS).join(
        no_broadcast(candidates.select("item", "keys", "vector")), "item"
    )
    inter_clique = map_tiles(
        tiled,
        partial(_rerank_tiles, index.radius, threshold),
        f"{LINKS_SCHEMA}, partners bigint",
    )

    clique_sizes = aggregate_per_key(cliques, "class_id", F.sum("copies").alias("size"))
    intra_clique = cliques.join(clique_sizes, "class_id").select(
        "item", "class_id", F.col("size") - F.col("copies")
    )
    links = stored(inter_clique.union(intra_clique))
    release_materialized(members, candidates, cliques)
    return links


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    *,
    id_col: str = "vec_id",
    vector: str = "embedding",
    label: str | None = None,
    recall: float = 0.99,
    tables: int | None = None,
    sample_size: int = 4096,
    code_size: CodeSizeLimits = CodeSizeLimits(),
) -> DataFrame:
    """Link and cluster vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per integer id with ``n_links`` (the number of other vectors directly linked to it),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (true for that smallest id). If a
    ``label`` column is given, only rows with the same label are compared.

    The binary codes are trained on at most ``sample_size`` distinct vectors, but every row is indexed. Recall is
    about ``recall`` for pairs at the threshold and higher for more similar pairs; pairs below it are never linked.
    More ``tables`` allow longer keys at the same recall, which reduces random collisions. The default, six times
    the fifth root of the row count, keeps random collisions per vector and hash table constant as the input grows.

    Identical vectors are always linked. A vector has no links if it is null, empty or all zeros, contains a null
    or non-finite value, or has a null label. Vectors of different lengths are never linked. Rows are deduplicated
    by id, rows with a null id are dropped, other columns are ignored, and empty input produces an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    prepared_df = stored(_prepare_embeddings(embeddings, id_col, vector, label))
    valid_df = prepared_df.filter("digest IS NOT NULL")
    tables = tables or math.ceil(6 * (valid_df.count() + 1) ** 0.2)
    index = _learn_index(valid_df, threshold, tables, recall, sample_size, code_size)

    distinct_df = valid_df.groupBy("digest").agg(
        F.min("item").alias("item"),
        F.count("*").alias("copies"),
        F.first("scope").alias("scope"),
        F.first("vector").alias("vector"),
    )
    points = stored(distinct_df)
    links = _find_links(points, index, threshold)

    link_counts = links.groupBy("item").agg(F.sum("partners").alias("partners"))
    linked = points.join(no_broadcast(link_counts), "item", "left").join(
        no_broadcast(connected_components(links)), "item", "left"
    )
    digest_results = linked.select(
        "digest",
        (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
        F.coalesce("root", "item").alias("component_id"),
    )
    valid_results = valid_df.join(no_broadcast(digest_results), "digest").select(
        "item", "n_links", "component_id"
    )
    all_results = valid_results.union(
        prepared_df.filter("digest IS NULL").select("item", F.lit(0), "item")
    )
    return all_results.withColumn(
        "kept", F.col("item") == F.col("component_id")
    ).withColumnRenamed("item", id_col)
