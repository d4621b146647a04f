"""A blocked Bloom filter for pre-filtering wide rows before a join in which most would have no match.

All bits of a key fall in one 64-bit word (Putze, Sanders and Singler, 2007). The filter is therefore a table of words,
built by an aggregation and probed by a single broadcast join, with no Python UDFs and no shuffle of the probe side.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqlytics.llm.frames import temp_column_name, stored

# Caps the broadcast size. Exceeding the filter's capacity only passes more false positives to the exact join.
MAX_WORDS = 1 << 20

# These give a false positive rate of about 1 in 200.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def _word_index(key: Column, size: int) -> Column:
    return F.pmod(F.shiftright(F.xxhash64(key), 6 * _BITS_PER_KEY), size)


def _bit_mask(key: Column) -> Column:
    positions = (
        F.shiftright(F.xxhash64(key), 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter of ``size`` words, stored sparsely: ``words`` contains only the nonzero ones."""

    words: DataFrame
    size: int

    @classmethod
    def of(
        cls, keys: DataFrame, key: str, max_words: int = MAX_WORDS
    ) -> KeyBloomFilter:
        """Build a filter from a materialized table's integer keys. Duplicates are allowed and nulls are ignored."""
        size = min(max_words, keys.count() // _KEYS_PER_WORD + 1)
        key_value = F.col(key).cast("bigint")
        by_word = keys.filter(key_value.isNotNull()).groupBy(
            _word_index(key_value, size).alias("word")
        )
        return cls(
            stored(by_word.agg(F.bit_or(_bit_mask(key_value)).alias("bits"))), size
        )

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows that may match a key and rows that definitely do not, preserving all columns."""
        word_col = temp_column_name()
        bits_col = temp_column_name()
        key_value = F.col(key).cast("bigint")
        probed = df.join(
            F.broadcast(self.words.toDF(word_col, bits_col)),
            _word_index(key_value, self.size) == F.col(word_col),
            "left",
        )
        may_match = key_value.isNotNull() & _bit_mask(key_value).bitwiseAND(
            F.bitwise_not(bits_col)
        ).eqNullSafe(0)
        return probed.filter(may_match).drop(word_col, bits_col), probed.filter(
            ~may_match
        ).drop(word_col, bits_col)
