"""Vectorized word splitting, character classification and hashing for text batches stored in one byte array."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from seqlytics.functions.numeric import ColumnLike, as_column

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

LETTER, DIGIT, SPACE, OTHER = range(4)

SLICE_BYTES = 1 << 19

# The increment of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets: the start of each list, followed by the end of the last one."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_list(offsets: np.ndarray) -> np.ndarray:
    """Return the position within its parent list for each element of a flattened list array."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def list_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each list in a flattened list array. Empty lists sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    characters = pa.array(map(chr, code_points), pa.string())
    conditions = (
        pc.utf8_is_alpha(characters),
        pc.utf8_is_numeric(characters),
        pc.match_substring_regex(characters, r"[\t-\r\x85\pZ]"),
    )
    masks = [condition.to_numpy(zero_copy_only=False) for condition in conditions]
    return np.select(masks, [LETTER, DIGIT, SPACE], OTHER).astype(np.uint8)


_BYTE_TO_CLASS = _classify_code_points(np.arange(256)).tobytes()


class Spans(NamedTuple):
    """Byte ranges in a ``TextBatch``. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBatch:
    """A string array without nulls. Text ``i`` is the UTF-8 bytes ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, strings: pa.Array):
        self.strings = strings.cast(pa.large_string())
        _, offsets, data = self.strings.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(strings) + 1, 8 * self.strings.offset
        )
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]
        self._words = self._word_hashes = None

    def __len__(self) -> int:
        return len(self.strings)

    def lower(self) -> TextBatch:
        return TextBatch(pc.utf8_lower(self.strings))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.array(
            [
                np.count_nonzero(mask[start:end])
                for start, end in pairwise(self.offsets.tolist())
            ]
        )

    def classes(self) -> np.ndarray:
        """Return the Unicode character class of each byte: ``LETTER``, ``DIGIT``, ``SPACE`` or ``OTHER``."""
        classes = np.frombuffer(
            bytearray(self.data).translate(_BYTE_TO_CLASS), np.uint8
        )
        non_ascii = np.flatnonzero(self.data >= 0x80)
        code_points = np.frombuffer(
            self.data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        distinct, inverse = np.unique(code_points, return_inverse=True)
        classes[non_ascii] = np.repeat(
            _classify_code_points(distinct)[inverse],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return classes

    def blanks(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes that separate words."""
        return (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask`` within each text."""
        before = np.concatenate(([False], mask))
        after = np.concatenate((mask, [False]))
        is_boundary = before != after
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary & after)
        return Spans(
            starts,
            np.flatnonzero(is_boundary & before),
            np.searchsorted(starts, self.offsets),
        )

    def words(self) -> Spans:
        """Return the spans that match ``WORD_PATTERN``."""
        if self._words is None:
            self._words = self.runs(~self.blanks())
        return self._words

    def word_hashes(self) -> np.ndarray:
        if self._word_hashes is None:
            self._word_hashes = self.hashes(self.words().starts, self.words().ends)
        return self._word_hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all shingles of ``width`` consecutive words, and their per-text offsets.

        A text with at least one but fewer than ``width`` words produces a single shingle containing all of them.
        """
        hashes = self.word_hashes()
        offsets = self.words().offsets
        remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(hashes))
        shingles = hashes.copy()
        for shift, multiplier in enumerate(
            mix64(np.arange(1, width, dtype=np.uint64)) | 1, start=1
        ):
            shingles[:-shift] += (
                hashes[shift:] * multiplier * (remaining[:-shift] > shift)
            )
        is_valid = remaining >= width
        word_counts = np.diff(offsets)
        is_valid[offsets[:-1][word_counts > 0]] = True
        return mix64(shingles[is_valid]), counts_to_offsets(
            np.maximum(word_counts - width + 1, word_counts > 0)
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each non-empty range, reading 8-byte blocks."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def read_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return blocks[positions] << (64 - 8 * np.minimum(remaining, 8)).view(
                np.uint64
            )

        lengths = ends - starts
        hashes = mix64(
            read_blocks(starts, lengths) + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_ranges = np.flatnonzero(lengths > 8)
        tail_offsets = counts_to_offsets((lengths[long_ranges] - 1) // 8)
        range_indices = long_ranges[parent_indices(tail_offsets)]
        byte_offsets = 8 * (positions_in_list(tail_offsets) + 1)
        block_hashes = mix64(
            read_blocks(
                starts[range_indices] + byte_offsets,
                lengths[range_indices] - byte_offsets,
            )
            ^ mix64(byte_offsets.view(np.uint64))
        )
        hashes[long_ranges] = mix64(
            hashes[long_ranges] + list_sums(block_hashes, tail_offsets, np.uint64)
        )
        return hashes


def slice_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Group rows into consecutive ranges with a total size of about ``limit``. Individual rows are never split."""
    slice_ids = counts_to_offsets(sizes)[:-1] // limit
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    )


def _release_unused_memory() -> None:
    """Release unused memory held by Arrow's allocator and by the system allocator, which NumPy uses."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _with_memory_release(batches: Iterator) -> Iterator:
    """Release unused memory around each batch. Spark reuses workers, which would otherwise stay at peak memory."""
    for batch in batches:
        _release_unused_memory()
        yield batch
    _release_unused_memory()


def slice_text_batches(
    batches: Iterator[pa.RecordBatch], *column_names: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that the given text columns total about ``limit`` bytes, to bound array sizes per task."""
    for batch in _with_memory_release(batches):
        sizes = sum(
            pc.binary_length(batch[name]).to_numpy().astype(np.int64)
            for name in column_names
        )
        for start, end in slice_bounds(sizes, limit):
            yield batch[start:end]


def sanitize_text(text: ColumnLike) -> Column:
    """Prepare a column for ``TextBatch`` by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(as_column(text).cast("string")), F.lit(""))


def map_text_batches(
    text: ColumnLike,
    func: Callable[[TextBatch], pa.Array],
    return_type: str,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to batches of about ``limit`` bytes, without splitting any text."""

    @F.arrow_udf(return_type)
    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for strings in _with_memory_release(batches):
            for start, end in slice_bounds(pc.binary_length(strings).to_numpy(), limit):
                yield func(TextBatch(strings[start:end]))

    # Mark the UDF as nondeterministic so Spark does not duplicate the call in each filter on its result.
    return compute_slices.asNondeterministic()(sanitize_text(text))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flattened values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
