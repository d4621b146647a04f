"""Pairwise comparison within hash buckets under heavy skew, where one bucket may hold a third of all items.

Every item is first compared with one leader, which groups a large cluster of near-duplicates into one class in
linear time. The remaining candidates are the pairs in a bucket that belong to different classes. These are
compared in bounded-size tiles, so buckets are never capped or sent to a single task, and no pair table is written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqlytics.llm.frames import aggregate_per_key, stored
from seqlytics.sources.workspace import release_materialized


def shared_buckets(entries: DataFrame) -> DataFrame:
    """Materialize the entries (``item``, ``bucket``) of non-singleton buckets, with three added columns.

    ``bucket_size`` is the number of items in the bucket. ``pivot`` is the bucket's most central item, the one with
    the largest total size over its buckets. ``leader`` is the most central pivot among the item's buckets.
    """
    item_window = Window.partitionBy("item")
    sizes = aggregate_per_key(
        entries, "bucket", F.count("*").alias("bucket_size")
    ).filter("bucket_size > 1")
    members = stored(
        entries.join(sizes, "bucket").withColumn(
            "reach", F.sum("bucket_size").over(item_window)
        )
    )
    pivots = aggregate_per_key(
        members, "bucket", F.min(F.struct(-F.col("reach"), "item")).alias("best")
    )
    leader_cols = {
        "pivot": F.col("best.item"),
        "leader": F.min("best").over(item_window)["item"],
    }
    with_leaders = stored(
        members.join(pivots, "bucket").withColumns(leader_cols).drop("reach", "best")
    )
    release_materialized(members)
    return with_leaders


def filter_multiclass_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that contain more than one ``class_id``."""
    bucket_flags = aggregate_per_key(
        members, "bucket", (F.min("class_id") < F.max("class_id")).alias("mixed")
    )
    return members.join(bucket_flags.filter("mixed"), "bucket", "left_semi")


def assign_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Replicate members (``bucket``, ``item``, ``class_id``, ``weight``) across tiles, adding ``tile`` and ``side``.

    Each bucket is split into blocks of about ``block_weight``, and a tile holds one or two blocks. Two members of
    a bucket with different classes share exactly one tile in which their sides sum to 0. If the largest class spans
    several blocks, those are never paired with each other, so this hot class is only compared with the other classes.
    """
    class_weights = members.groupBy("bucket", "class_id").agg(
        F.sum("weight").alias("weight")
    )
    bucket_stats = aggregate_per_key(
        class_weights,
        "bucket",
        F.sum("weight").alias("total"),
        F.max(F.struct("weight", "class_id")).alias("largest"),
    )
    hot_class = F.when(F.col("largest.weight") > block_weight, F.col("largest"))
    hot_weight = F.coalesce(hot_class["weight"], F.lit(0))
    layouts = bucket_stats.filter("largest.weight < total").select(
        "bucket",
        hot_class["class_id"].alias("crowd"),
        F.ceil((F.col("total") - hot_weight) / block_weight).alias("mixed_blocks"),
        F.ceil(hot_weight / block_weight).alias("crowd_blocks"),
    )

    is_hot = F.col("class_id") == F.col("crowd")
    mixed_blocks = F.col("mixed_blocks")
    item_hash = F.xxhash64("item")
    block = F.when(is_hot, mixed_blocks + F.pmod(item_hash, "crowd_blocks")).otherwise(
        F.pmod(item_hash, mixed_blocks)
    )
    num_partners = F.when(is_hot, mixed_blocks).otherwise(
        mixed_blocks + F.col("crowd_blocks")
    )
    replicated = members.join(layouts, "bucket").select(
        *members.columns,
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), num_partners - 1)).alias("partner"),
    )
    return replicated.select(
        *members.drop("bucket", "weight").columns,
        F.xxhash64(
            "bucket", F.least("block", "partner"), F.greatest("block", "partner")
        ).alias("tile"),
        F.signum(F.col("block") - F.col("partner")).cast("tinyint").alias("side"),
    )


def map_tiles(
    tiled_df: DataFrame,
    compare: Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``compare`` on batches of complete tiles, passing the rows and the tile offsets."""

    def compare_complete_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            tiles = rows["tile"].to_numpy()
            starts = np.concatenate(([0], np.flatnonzero(tiles[1:] != tiles[:-1]) + 1))
            pending = [rows[int(starts[-1]) :]]
            if len(starts) > 1:
                yield from compare(rows[: int(starts[-1])], starts)
        for rows in pending:
            yield from compare(rows, np.array([0, len(rows)]))

    return (
        tiled_df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(compare_complete_tiles, schema)
    )
