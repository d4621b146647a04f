"""Tests that the Bloom filter has no false negatives at any size and rejects most non-matching rows."""

import pytest
from pyspark.sql import functions as F

from seqlytics.llm.key_filter import MAX_WORDS, KeyBloomFilter
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    add_conflicting_columns,
)
from tests.support import rows


@pytest.mark.parametrize("max_words, most_strays", [(MAX_WORDS, 200), (1, 18_000)])
def test_split_covers_each_row_once_without_false_negatives(
    spark, max_words, most_strays
):
    df = spark.range(-10_000, 10_000).select(F.col("id").cast("int"))
    bloom_filter = KeyBloomFilter.of(spark.range(-10_000, 10_000, 10), "id", max_words)
    candidates, unmatched = map(rows, bloom_filter.split(df, "id"))
    assert bloom_filter.words.count() <= max_words and sorted(
        candidates + unmatched
    ) == rows(df)
    assert (
        all(key % 10 for (key,) in unmatched) and len(candidates) <= 2000 + most_strays
    )


@pytest.mark.parametrize("keys", [[], [None], [7, 7, None]])
def test_split_never_matches_null_keys_and_preserves_duplicates_and_columns(
    spark, keys
):
    df = add_conflicting_columns(
        documents(spark, [(None, "a"), (7, None), (7, None), (8, "b")]), "word", "bits"
    )
    candidates_df, unmatched_df = KeyBloomFilter.of(
        documents(spark, [(key, "") for key in keys]), "doc_id"
    ).split(df, "doc_id")
    assert rows(candidates_df, "doc_id") == ([(7,), (7,)] if 7 in keys else [])
    assert candidates_df.columns == df.columns and rows(
        candidates_df.union(unmatched_df)
    ) == rows(df)
    assert_conflicting_columns_preserved(unmatched_df)
