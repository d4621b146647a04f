"""Candidate generation for Hamming hash tables without creating a row per entry.

A large index has a hundred or more entries per vector. Nearly all are in singleton buckets or collide by chance.
Entries are shuffled as packed binary arrays, a few tables at a time, and only likely matches are unpacked to rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seqlytics.llm.texts import mix64

PACKED_SCHEMA = "shard bigint, entries binary"

_ENTRY_DTYPE = np.dtype(
    [
        ("bucket", "<u8"),
        ("sketch", "<u8", 2),
        ("item", "<i8"),
        ("table", "<i4"),
        ("shared", "?"),
    ]
)

# Larger buckets bypass the filter, so their pairs are compared later in bounded-size tiles.
_SCREENING_BUCKET_SIZE = 64


def pack_entries(
    items: np.ndarray,
    scopes: np.ndarray,
    tables: range,
    keys: np.ndarray,
    sketches: np.ndarray,
    num_shards: int,
) -> pa.RecordBatch:
    """Pack one entry per item and table into a binary array per shard. ``keys`` has one column per table.

    Entries that already collide within this batch are flagged as ``shared``. Only one of them goes to the bucket's
    shard and the rest are salted across shards, so a hot bucket does not end up in a single task.
    """
    buckets = mix64(
        mix64(scopes.view(np.uint64)[:, None] + np.array(tables, np.uint64))
        ^ keys.view(np.uint64)
    ).ravel()
    order = np.argsort(buckets)
    buckets, (row, table) = buckets[order], np.divmod(order, len(tables))
    is_repeat = np.concatenate(([False], buckets[1:] == buckets[:-1]))
    shard = buckets % num_shards
    shard[is_repeat] = (
        mix64(buckets[is_repeat] + items.view(np.uint64)[row[is_repeat]]) % num_shards
    )

    order = np.argsort(shard.astype(np.min_scalar_type(num_shards)), kind="stable")
    shard = shard[order].astype(np.int64)
    row = row[order]
    entries = np.empty(len(order), _ENTRY_DTYPE)
    entries["bucket"], entries["table"] = buckets[order], tables.start + table[order]
    entries["item"], entries["sketch"] = items[row], sketches.take(row, axis=0)
    entries["shared"] = (is_repeat | np.roll(is_repeat, -1))[order]
    starts = np.flatnonzero(np.diff(shard, prepend=-1))
    packed = [
        entries[start:end].tobytes() for start, end in pairwise([*starts, len(entries)])
    ]
    return pa.record_batch(
        {"shard": shard[starts], "entries": pa.array(packed, pa.binary())}
    )


def _filter_by_sketch_distance(entries: np.ndarray, radius: int) -> np.ndarray:
    order = np.argsort(entries["bucket"])
    buckets = entries["bucket"][order]
    is_repeat = np.concatenate(([False], buckets[1:] == buckets[:-1]))
    entries = entries[
        order[is_repeat | np.roll(is_repeat, -1) | entries["shared"][order]]
    ]

    sizes = np.unique(entries["bucket"], return_counts=True)[1]
    ends = np.repeat(np.cumsum(sizes), sizes)
    is_oversized = np.repeat(sizes > _SCREENING_BUCKET_SIZE, sizes)
    sketches = entries["sketch"]
    is_shared = entries["shared"]
    is_candidate = is_shared | is_oversized
    left = np.flatnonzero(~is_oversized)
    for offset in range(1, _SCREENING_BUCKET_SIZE):
        left = left[left + offset < ends[left]]
        within_radius = (
            np.bitwise_count(sketches[left] ^ sketches[left + offset]).sum(axis=1)
            <= radius
        )
        # A shared entry represents others whose sketches are in other shards, so its pairs cannot be ruled out.
        matched = left[within_radius | is_shared[left] | is_shared[left + offset]]
        is_candidate[matched] = is_candidate[matched + offset] = True
    return entries[is_candidate]


def find_candidate_entries(packed: DataFrame, radius: int) -> DataFrame:
    """Return every entry from ``pack_entries`` with a same-bucket sketch within ``radius`` bits, plus false positives."""

    def filter_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = b"".join(
            entries for batch in batches for entries in batch["entries"].to_pylist()
        )
        candidates = _filter_by_sketch_distance(
            np.frombuffer(buffer, _ENTRY_DTYPE), radius
        )
        yield pa.record_batch(
            {
                name: candidates[name].astype(np.int64)
                for name in ("item", "table", "bucket")
            }
        )

    return packed.groupBy("shard").applyInArrow(
        filter_shard, "item bigint, table bigint, bucket bigint"
    )
