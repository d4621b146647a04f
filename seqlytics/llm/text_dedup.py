"""Near-duplicate document detection using weighted Jaccard similarity of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqlytics.llm.bag_minhash import compute_band_keys, build_shingle_bags
from seqlytics.llm.buckets import (
    assign_tiles,
    map_tiles,
    filter_multiclass_buckets,
    shared_buckets,
)
from seqlytics.llm.components import (
    LINKS_SCHEMA,
    connected_components,
    local_connected_components,
)
from seqlytics.llm.frames import no_broadcast, temp_column_name, stored
from seqlytics.llm.key_filter import KeyBloomFilter
from seqlytics.llm.texts import (
    TextBatch,
    to_list_array,
    parent_indices,
    map_text_batches,
    slice_text_batches,
    sanitize_text,
)
from seqlytics.sources.workspace import release_materialized

# Target number of shingles per tile block, including a fixed overhead for each text.
_BLOCK_SHINGLES = 1 << 17
_SHINGLES_PER_TEXT = 256
_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** rows) ** bands``. With the defaults,
    this false negative rate is 0.0003 at the threshold and below 1e-8 for ``s >= 0.9``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 27
    rows: int = 6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and words, bands and rows must be positive"
            )

    def reached(self, overlap, total_size):
        """Return whether two multisets with the given overlap and combined size meet the Jaccard threshold."""
        return overlap / (total_size - overlap) >= self.threshold

    def elements(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        bags = build_shingle_bags(TextBatch(strings), self.shingle_words)
        return bags.elements(), bags.offsets


def _digest(text: str) -> Column:
    return F.substring(F.unhex(F.sha2(sanitize_text(text), 256)), 1, 16)


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per item with its text ``digest``, LSH ``buckets`` and an ``is_repeated`` flag for duplicate ids."""

    def compute_buckets(batch: TextBatch) -> pa.Array:
        return to_list_array(
            *compute_band_keys(
                build_shingle_bags(batch, similarity.shingle_words),
                similarity.bands,
                similarity.rows,
            )
        )

    hashed = texts.withColumns(
        {
            "digest": _digest("text"),
            "buckets": map_text_batches("text", compute_buckets, "array<bigint>"),
        }
    )
    return hashed.groupBy("item").agg(
        F.min("digest").alias("digest"),
        F.min_by("buckets", "digest").alias("buckets"),
        (F.count("*") > 1).alias("is_repeated"),
    )


def _assign_leader_classes(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Set each candidate's ``class_id`` to its leader if their texts meet the threshold, otherwise to its own id."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in slice_text_batches(batches, "text", "leader_text"):
            bags = (
                similarity.elements(pairs[name]) for name in ("text", "leader_text")
            )
            is_similar = [
                similarity.reached(
                    len(np.intersect1d(left, right, assume_unique=True)),
                    len(left) + len(right),
                )
                for left, right in zip(
                    *(np.split(elements, offsets[1:-1]) for elements, offsets in bags)
                )
            ]
            class_ids = np.where(is_similar, pairs["leader"], pairs["item"])
            yield pa.record_batch({"item": pairs["item"], "class_id": class_ids})

    leaders = candidates.filter("is_pivot").select(
        F.col("item").alias("leader"), F.col("text").alias("leader_text")
    )
    leader_pairs = (
        candidates.filter("item != leader")
        .drop("is_pivot")
        .join(no_broadcast(leaders), "leader")
    )
    self_assigned = candidates.filter("item = leader").select(
        "item", F.col("item").alias("class_id")
    )
    return leader_pairs.mapInArrow(verify_pairs, "item bigint, class_id bigint").union(
        self_assigned
    )


def _filter_by_overlap_bound(
    unresolved: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the items, with their ``size``, that share enough shingles with other classes to possibly match.

    This exact upper bound prunes, in linear time, the many texts that collide only because of a common passage.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, "text"):
            elements, offsets = similarity.elements(batch["text"])
            items = batch.select(["item", "class_id"]).append_column(
                "size", pa.array(np.diff(offsets))
            )
            yield items.take(parent_indices(offsets)).append_column(
                "element", pa.array(elements)
            )

    elements = unresolved.mapInArrow(
        explode_shingles, "item bigint, class_id bigint, size bigint, element bigint"
    )
    shared_counts = (
        filter_multiclass_buckets(elements.withColumnRenamed("element", "bucket"))
        .groupBy("item", "size")
        .count()
    )
    return shared_counts.filter(
        similarity.reached(F.col("count"), F.col("size") + F.col("count"))
    ).drop("count")


def _count_pairwise_overlaps(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a matrix with the number of elements shared by each pair of different texts in a tile."""
    _, inverse, text_counts = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    is_shared = text_counts[inverse] > 1
    rows = parent_indices(offsets)[is_shared]
    columns = (np.cumsum(text_counts > 1) - 1)[inverse[is_shared]]
    overlaps = np.zeros((len(offsets) - 1,) * 2)
    for chunk_start in range(0, np.count_nonzero(text_counts > 1), _MATRIX_COLUMNS):
        in_chunk = (columns >= chunk_start) & (columns < chunk_start + _MATRIX_COLUMNS)
        incidence = np.zeros((len(overlaps), _MATRIX_COLUMNS), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - chunk_start] = 1
        overlaps += incidence @ incidence.T
    return overlaps


def _link_tiles(
    similarity: SimilarityConfig, rows: pa.RecordBatch, tiles: np.ndarray
) -> Iterator[pa.RecordBatch]:
    class_ids = rows["class_id"].to_numpy()
    tile_links = []
    for start, end in pairwise(tiles.tolist()):
        elements, offsets = similarity.elements(rows["text"][start:end])
        sizes = np.diff(offsets)
        left, right = np.nonzero(
            np.triu(
                similarity.reached(
                    _count_pairwise_overlaps(elements, offsets), sizes[:, None] + sizes
                ),
                1,
            )
        )
        tile_links.append(
            local_connected_components(
                class_ids[start + left], class_ids[start + right]
            )
        )
    yield pa.record_batch(
        [np.concatenate(endpoints) for endpoints in zip(*tile_links)], ["item", "root"]
    )


def _get_candidate_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Materialize the ``leader`` of each item that shares a bucket, along with the text its sketch was built from."""
    role_aggs = F.first("leader").alias("leader"), F.expr(
        "some(item = pivot) AS is_pivot"
    )
    item_roles = stored(members.groupBy("item").agg(*role_aggs))
    bloom_filter = KeyBloomFilter.of(item_roles, "item")
    prefiltered, _ = bloom_filter.split(texts, "item")
    min_digest_row = F.min_by(
        F.struct("item", "leader", "is_pivot", "text"), _digest("text")
    ).alias("row")
    candidates = stored(
        prefiltered.join(no_broadcast(item_roles), "item")
        .groupBy("item")
        .agg(min_digest_row)
        .select("row.*")
    )
    release_materialized(item_roles, bloom_filter.words)
    return candidates


def _get_unresolved_members(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the members of buckets that still have cross-class pairs to compare.

    Buckets whose pivots are in the same class are merged to avoid sending a text to a tile once per band.
    """
    # A bucket of two needs no further work if its only pair was covered by the leader comparison.
    pending = (
        members.filter("bucket_size > 2 OR pivot != leader OR item = leader")
        .select("item", "pivot")
        .distinct()
    )
    pivot_buckets = classes.select(
        F.col("item").alias("pivot"), F.col("class_id").alias("bucket")
    )
    rebucketed = pending.join(no_broadcast(pivot_buckets), "pivot").join(
        no_broadcast(classes), "item"
    )
    return filter_multiclass_buckets(
        rebucketed.select("bucket", "item", "class_id").distinct()
    )


def _find_duplicate_components(
    texts: DataFrame, distinct_sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected components of the graph that links similar texts sharing a bucket."""
    members = shared_buckets(
        distinct_sketches.select("item", F.explode("buckets").alias("bucket"))
    )
    candidates = _get_candidate_texts(texts, members)
    classes = stored(_assign_leader_classes(candidates, similarity))
    unresolved = stored(_get_unresolved_members(members, classes))

    candidate_texts = no_broadcast(candidates.select("item", "text"))
    unresolved_texts = (
        unresolved.select("item", "class_id")
        .dropDuplicates(["item"])
        .join(candidate_texts, "item")
    )
    filtered_members = stored(
        unresolved.join(
            no_broadcast(_filter_by_overlap_bound(unresolved_texts, similarity)), "item"
        )
    )
    weighted = filtered_members.withColumn(
        "weight", F.col("size") + _SHINGLES_PER_TEXT
    ).drop("size")
    tiled = assign_tiles(weighted, _BLOCK_SHINGLES).join(candidate_texts, "item")

    links = classes.toDF("item", "root").union(
        map_tiles(tiled, partial(_link_tiles, similarity), LINKS_SCHEMA)
    )
    roots = connected_components(links)
    release_materialized(members, candidates, classes, unresolved, filtered_members)
    return roots


def _assign_classes(
    documents: DataFrame, similarity: SimilarityConfig, id_col: str, text: str
) -> DataFrame:
    """Return each ``item`` with its ``class_id`` and an ``is_repeated`` flag for duplicate ids."""
    texts = documents.select(
        F.col(id_col).cast("bigint").alias("item"), sanitize_text(text).alias("text")
    )
    texts = texts.filter("item IS NOT NULL")
    sketches = stored(_compute_sketches(texts, similarity))
    distinct_sketches = stored(
        sketches.groupBy("digest").agg(
            F.min("item").alias("item"), F.first("buckets").alias("buckets")
        )
    )
    roots = _find_duplicate_components(texts, distinct_sketches, similarity)

    with_roots = distinct_sketches.join(no_broadcast(roots), "item", "left")
    classes = with_roots.select("digest", F.coalesce("root", "item").alias("class_id"))
    return sketches.join(no_broadcast(classes), "digest").select(
        "item", "class_id", "is_repeated"
    )


def find_duplicate_classes(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group documents into classes of exact and near duplicates.

    Returns one row per integer id with ``class_id``, the smallest id in its connected component, and ``kept``,
    which is true for that id. Exact duplicates are collapsed first. Distinct texts become candidate pairs if their
    BagMinHash signatures share a band, and are linked only if the weighted Jaccard similarity of their shingle
    multisets is at least ``similarity.threshold``. Neither bucket size nor matches per document are capped.

    Texts are compared in full, regardless of length. Null is treated as an empty text, and a text without words
    matches only identical texts. Rows with the same id count as one document, represented by the text with the
    smallest digest. Rows with a null id are excluded, other columns are ignored, and empty input returns no rows.
    """
    return _assign_classes(documents, similarity, id_col, text).select(
        F.col("item").alias(id_col),
        "class_id",
        (F.col("item") == F.col("class_id")).alias("kept"),
    )


def drop_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest id in each ``find_duplicate_classes`` class.

    If that id is repeated, only one of its rows is kept. Rows with a null id cannot be distinguished from their
    duplicates, so all are kept. A row is shuffled only if it matches a Bloom filter of the ids with rows to drop.
    """
    affected_ids = stored(
        _assign_classes(documents, similarity, id_col, text).filter(
            "item != class_id OR is_repeated"
        )
    )
    maybe_affected, unaffected = KeyBloomFilter.of(affected_ids, "item").split(
        documents, id_col
    )
    duplicate_ids = affected_ids.filter("item != class_id").select(
        F.col("item").alias(id_col)
    )
    retained = maybe_affected.join(no_broadcast(duplicate_ids), id_col, "left_anti")
    row_number_col = temp_column_name()
    ranked = retained.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(id_col).orderBy(_digest(text))),
    )
    return unaffected.unionByName(
        ranked.filter(F.col(row_number_col) == 1).drop(row_number_col)
    )
