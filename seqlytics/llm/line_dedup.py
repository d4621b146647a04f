"""Remove boilerplate lines that appear in many documents, such as menus, notices and licences.

A line's key is the line with ASCII whitespace trimmed and ASCII letters lowercased. Keys are counted as 128-bit
hashes. The distinct hashes are partitioned into shards of bounded size. In each shard, a minimal perfect hash
indexes an array of 64-bit fingerprints and an array of document counts, using about ten bytes per key. Documents
then look up their lines in those arrays by hash, so individual lines are never shuffled as text.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.llm.frames import (
    aggregate_per_key,
    temp_column_name,
    stored,
    with_struct_fields,
)
from seqlytics.llm.perfect_hash import PerfectHash
from seqlytics.llm.texts import (
    TextBatch,
    list_sums,
    to_list_array,
    counts_to_offsets,
    parent_indices,
    map_text_batches,
    to_struct_array,
    slice_bounds,
    slice_text_batches,
    sanitize_text,
)
from seqlytics.operators.bounded import create_small_dataframe
from seqlytics.sources.files import read_parquet, write_parquet
from seqlytics.sources.workspace import release_materialized

KEYS_PER_SHARD = 1 << 19
BROADCAST_BYTES = 64 << 20
PROBES_PER_TASK = 1 << 20

_SLICE_BYTES = 4 << 20
_SHARD_SCHEMA = "shard int, words binary, level_offsets array<bigint>, fingerprints binary, counts binary"
_SETTINGS_SCHEMA = "shards int, size bigint, min_chars int, least_count bigint"
_RESULT_SCHEMA = "struct<kept_text: string, n_lines: bigint, n_dropped: bigint>"


class Lines:
    """The flattened lines of a batch of texts. Text ``i`` spans ``lines[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, strings: pa.Array):
        split = pc.split_pattern(strings.cast(pa.string()), "\n")
        self.lines = split.flatten()
        self.offsets = counts_to_offsets(split.value_lengths().to_numpy())

    def keys(self, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and key hashes of the lines whose key has at least ``min_chars`` code points."""
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(self.lines))
        line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        key_bytes = keys.cast(pa.binary()).to_numpy(zero_copy_only=False)[line_indices]
        return line_indices, np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, key_bytes)), "<u8"
        ).reshape(-1, 2)

    def without(self, drop_indices: np.ndarray) -> pa.StructArray:
        """Rebuild the texts without the lines at ``drop_indices``, and include total and dropped line counts."""
        keep_mask = np.ones(len(self.lines), bool)
        keep_mask[drop_indices] = False
        n_lines = np.diff(self.offsets)
        n_kept = list_sums(keep_mask, self.offsets)
        texts = pc.binary_join(
            to_list_array(self.lines.filter(keep_mask), counts_to_offsets(n_kept)), "\n"
        )
        return to_struct_array(
            kept_text=texts, n_lines=n_lines, n_dropped=n_lines - n_kept
        )


def _hashes_to_columns(hashes: np.ndarray) -> dict[str, np.ndarray]:
    return dict(zip(("high", "low"), np.ascontiguousarray(hashes.T).view(np.int64)))


def _columns_to_hashes(table: pa.Table) -> np.ndarray:
    return np.column_stack([table["high"], table["low"]]).view(np.uint64)


def _shard_column(n_shards: int) -> Column:
    return F.pmod("high", n_shards).cast("int")


@dataclass(frozen=True)
class Shard:
    """One partition of the index: key fingerprints and document counts, ordered by perfect hash slot."""

    slot_hash: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, counts: np.ndarray) -> Shard:
        slot_hash = PerfectHash.of(hashes)
        order = slot_hash.slots(hashes).argsort()
        return cls(
            slot_hash,
            hashes[order, 1],
            counts[order].astype(np.min_scalar_type(counts.max())),
        )

    @classmethod
    def from_row(cls, row: Mapping) -> Shard:
        fingerprints = np.frombuffer(row["fingerprints"], "<u8")
        counts = np.frombuffer(
            row["counts"], f"<u{len(row['counts']) // len(fingerprints)}"
        )
        slot_hash = PerfectHash(
            np.frombuffer(row["words"], "<u8"), np.array(row["level_offsets"])
        )
        return cls(slot_hash, fingerprints, counts)

    def as_row(self) -> dict:
        return {
            "words": self.slot_hash.words.tobytes(),
            "level_offsets": self.slot_hash.level_offsets.tolist(),
            "fingerprints": self.fingerprints.tobytes(),
            "counts": self.counts.tobytes(),
        }

    def documents_with(self, hashes: np.ndarray) -> np.ndarray:
        """Return each key's document count, or 0 if the fingerprint check shows that the key is not indexed."""
        slots = self.slot_hash.slots(hashes)
        return np.where(
            (slots >= 0) & (self.fingerprints[slots] == hashes[:, 1]),
            self.counts[slots],
            0,
        ).astype(int)


@dataclass(frozen=True)
class LineIndex:
    """A materialized table with one row per non-empty shard. ``size`` is the total size of its arrays in bytes."""

    table: DataFrame
    shards: int
    size: int
    min_chars: int
    least_count: int

    def save(self, path: str) -> None:
        """Write the index to a new directory so later jobs can clean more documents without recounting."""
        write_parquet(self.table, f"{path}/shards")
        # Write the settings last so that an interrupted save cannot be loaded.
        settings = [(self.shards, self.size, self.min_chars, self.least_count)]
        write_parquet(
            create_small_dataframe(self.table.sparkSession, settings, _SETTINGS_SCHEMA),
            f"{path}/settings",
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        """Load an index written by ``save``. The shards are read lazily from their files."""
        settings = read_parquet(spark, f"{path}/settings", _SETTINGS_SCHEMA).first()
        return cls(read_parquet(spark, f"{path}/shards", _SHARD_SCHEMA), *settings)


def _count_keys(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the document count of each distinct key within each slice of texts."""
    for batch in slice_text_batches(batches, "text", limit=_SLICE_BYTES):
        lines = Lines(batch["text"])
        line_indices, hashes = lines.keys(min_chars)
        occurrences = pa.table(
            _hashes_to_columns(hashes)
            | {"text": parent_indices(lines.offsets)[line_indices]}
        )
        counts = occurrences.group_by(["high", "low"], use_threads=False).aggregate(
            [("text", "count_distinct")]
        )
        yield from counts.rename_columns(["high", "low", "documents"]).to_batches()


def _build_shard(keys: pa.Table) -> pa.Table:
    row = Shard.of(_columns_to_hashes(keys), keys["documents"].to_numpy()).as_row()
    return pa.Table.from_pylist([row]).add_column(0, "shard", keys["shard"][:1])


def build_line_index(
    docs: DataFrame,
    text: str = "text",
    min_chars: int = 1,
    least_count: int = 2,
    keys_per_shard: int = KEYS_PER_SHARD,
) -> LineIndex:
    """Index the document frequency of every line key with at least ``min_chars`` code points.

    All texts are read in full, and every row counts as a document, including duplicates. Keys found in fewer than
    ``least_count`` documents are omitted. The default omits keys unique to one document, which make up most keys
    and would not be dropped at any threshold.
    """
    partial_counts = docs.select(sanitize_text(text).alias("text")).mapInArrow(
        partial(_count_keys, min_chars), "high bigint, low bigint, documents bigint"
    )
    counts = partial_counts.groupBy("high", "low").agg(
        F.sum("documents").alias("documents")
    )
    keys = stored(counts.filter(F.col("documents") >= least_count))
    n_shards = max(1, -(-keys.count() // keys_per_shard))
    table = stored(
        keys.withColumn("shard", _shard_column(n_shards))
        .groupBy("shard")
        .applyInArrow(_build_shard, _SHARD_SCHEMA)
    )
    release_materialized(keys)
    size_bytes = table.agg(
        F.sum(F.length("words") + F.length("fingerprints") + F.length("counts"))
    ).first()[0]
    return LineIndex(table, n_shards, size_bytes or 0, min_chars, least_count)


def _probe_with_broadcast(
    docs: DataFrame, text: str, index: LineIndex, min_documents: int
) -> DataFrame:
    """Drop frequent lines by broadcasting all shards, which avoids a shuffle."""
    broadcast_rows = docs.sparkSession.sparkContext.broadcast(
        index.table.toArrow().to_pylist()
    )
    n_shards = index.shards
    min_chars = index.min_chars
    shard_cache = {}

    def drop_frequent_lines(texts: TextBatch) -> pa.Array:
        if not shard_cache:
            shard_cache.update(
                (row["shard"], Shard.from_row(row)) for row in broadcast_rows.value
            )
        lines = Lines(texts.strings)
        line_indices, hashes = lines.keys(min_chars)
        shard_ids = hashes[:, 0].view(np.int64) % n_shards
        is_frequent = np.zeros(len(line_indices), bool)
        for shard_id, shard in shard_cache.items():
            in_shard = shard_ids == shard_id
            is_frequent[in_shard] = (
                shard.documents_with(hashes[in_shard]) >= min_documents
            )
        return lines.without(line_indices[is_frequent])

    return with_struct_fields(
        docs, map_text_batches(text, drop_frequent_lines, _RESULT_SCHEMA, _SLICE_BYTES)
    )


def _list_probes(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, "text", limit=_SLICE_BYTES):
        lines = Lines(batch["text"])
        line_indices, hashes = lines.keys(min_chars)
        doc_indices = parent_indices(lines.offsets)[line_indices]
        source_columns = {
            "sender": batch["sender"].take(doc_indices),
            "line": line_indices - lines.offsets[doc_indices],
        }
        yield pa.record_batch(source_columns | _hashes_to_columns(hashes))


def _probe_with_shuffle(
    docs: DataFrame, text: str, id_column: str, index: LineIndex, min_documents: int
) -> DataFrame:
    """Drop frequent lines by shuffling hashes to their shards and joining the matching line numbers back.

    Probes are salted and each shard is replicated in proportion to its probe count, so hot lines do not cause skew.
    """
    doc_key = F.unhex(
        F.md5(F.concat_ws(":", F.xxhash64(id_column), sanitize_text(text)))
    )
    line_hashes = docs.select(
        doc_key.alias("sender"), sanitize_text(text).alias("text")
    ).mapInArrow(
        partial(_list_probes, index.min_chars),
        "sender binary, line bigint, high bigint, low bigint",
    )
    probes = stored(line_hashes.withColumn("shard", _shard_column(index.shards)))
    salt_counts = stored(
        probes.groupBy("shard").agg(
            F.ceil(F.count("*") / PROBES_PER_TASK).alias("lanes")
        )
    )
    salted = probes.join(salt_counts, "shard").withColumn(
        "lane", F.pmod(F.xxhash64("sender", "line"), "lanes")
    )
    replicas = index.table.join(salt_counts, "shard").withColumn(
        "lane", F.explode(F.expr("sequence(0, lanes - 1)"))
    )

    def probe_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
        counts = (
            Shard.from_row(shard.to_pylist()[0]).documents_with(
                _columns_to_hashes(queries)
            )
            if len(shard)
            else np.zeros(0)
        )
        return queries.select(["sender", "line"]).take(
            np.flatnonzero(counts >= min_documents)
        )

    # Deduplicate the probes: exact duplicate rows produce identical ones, which salting cannot spread out.
    probe_groups, shard_groups = (
        side.drop("lanes").groupBy("shard", "lane")
        for side in (salted.distinct(), replicas)
    )
    hits = stored(
        probe_groups.cogroup(shard_groups).applyInArrow(
            probe_shard, "sender binary, line bigint"
        )
    )
    release_materialized(probes, salt_counts)

    @F.arrow_udf(_RESULT_SCHEMA)
    def drop_frequent_lines(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for strings, frequent_lines in batches:
            for start, end in slice_bounds(
                pc.binary_length(strings).to_numpy(), _SLICE_BYTES
            ):
                lines = Lines(strings[start:end])
                line_numbers = frequent_lines[start:end]
                doc_offsets = np.repeat(
                    lines.offsets[:-1],
                    line_numbers.value_lengths().fill_null(0).to_numpy(),
                )
                yield lines.without(doc_offsets + line_numbers.flatten().to_numpy())

    key_col = temp_column_name()
    lines_col = temp_column_name()
    hits_per_doc = aggregate_per_key(
        hits.toDF(key_col, "line"), key_col, F.collect_list("line").alias(lines_col)
    )
    joined = docs.withColumn(key_col, doc_key).join(hits_per_doc, key_col, "left")
    return with_struct_fields(
        joined, drop_frequent_lines.asNondeterministic()(sanitize_text(text), lines_col)
    ).drop(key_col, lines_col)


def drop_repeated_lines(
    docs: DataFrame,
    index: LineIndex,
    min_documents: int = 10,
    text: str = "text",
    id_column: str = "doc_id",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add ``kept_text``, the text without lines whose key appears in at least ``min_documents`` indexed documents.

    ``n_lines`` is the original line count and ``n_dropped`` is the number removed. The index may come from another
    corpus. It is broadcast if its size is at most ``broadcast_bytes``; otherwise the line hashes are shuffled to
    its shards. Both strategies give the same result.

    All rows are preserved, including duplicates and rows with a null id, and empty input produces an empty result.
    A null or empty text counts as one empty line. Its ``kept_text`` is an empty string, as it is when every line
    is dropped. Texts are never truncated. Other columns pass through, except that the three output columns replace
    existing columns with the same names.
    """
    if min_documents < index.least_count:
        raise ValueError(
            f"the index holds only the lines of at least {index.least_count} documents"
        )
    if index.size <= broadcast_bytes:
        return _probe_with_broadcast(docs, text, index, min_documents)
    return _probe_with_shuffle(docs, text, id_column, index, min_documents)
