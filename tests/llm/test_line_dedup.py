"""Tests for cross-document line deduplication, checked against an in-memory line count."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from seqlytics.llm import line_dedup, queries
from seqlytics.llm.line_dedup import LineIndex, build_line_index, drop_repeated_lines
from seqlytics.llm.perfect_hash import PerfectHash
from seqlytics.plans.statements import load_statement
from seqlytics.sources.workspace import scratch_scope
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows, data_dir, rows

PARAMETRIZE_BROADCAST = pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, -1], ids=["in_place", "at_shards"]
)


def expected_rows(
    corpus: list[tuple], min_documents: int, min_chars: int = 1
) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in corpus]
    doc_counts = Counter(
        key
        for _, lines in doc_lines
        for key in set(map(normalize, lines))
        if len(key) >= min_chars
    )
    kept_lines = [
        [line for line in lines if doc_counts[normalize(line)] < min_documents]
        for _, lines in doc_lines
    ]
    return [
        (doc_id, "\n".join(kept), len(lines), len(lines) - len(kept))
        for (doc_id, lines), kept in zip(doc_lines, kept_lines)
    ]


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(0)
    shared_lines = [
        "Log in",
        " LOG IN\t\r",
        "log  in",
        "ÄB",
        "äb",
        "\xa0log in",
        "\x1clog in",
        "x",
        "",
        " \x0b\x0c",
    ]
    shared_lines += [generate_text(seed, 5) for seed in range(60)]
    texts = [
        "\n".join(
            [
                *rng.choices(shared_lines, k=rng.randrange(5)),
                generate_text(100 + seed, 9),
            ]
        )
        for seed in range(120)
    ]
    texts += [
        None,
        "",
        "\n",
        "Log in",
        "once\n" * 50,
        "Log in\n" + generate_text(1, 200_000) + "\nlog in\n",
    ]
    return [*enumerate(texts), *[(7, texts[7])] * 4, (None, "Log in\nmine")]


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 2), np.uint64)
    keys[: count // 2, 0] = 5
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.slots(keys + np.uint64(1)).max(initial=-1) < count
    assert count < 1000 or 64 * len(perfect_hash.words) < 3.5 * count


def test_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.ones((2, 2), np.uint64))


@PARAMETRIZE_BROADCAST
def test_index_is_reusable_across_thresholds(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(line_dedup, "PROBES_PER_TASK", 20)
    docs_df = add_conflicting_columns(
        documents(spark, make_edge_case_corpus()),
        "shard",
        "line",
        "high",
        "sender",
        "n_lines",
    ).repartition(5)
    index = build_line_index(docs_df, keys_per_shard=8)
    assert index.shards > 5
    for min_documents in (2, 5):
        cleaned_df = drop_repeated_lines(
            docs_df, index, min_documents, broadcast_bytes=broadcast_bytes
        )
        expected = expected_rows(make_edge_case_corpus(), min_documents)
        assert_rows(
            cleaned_df.select("doc_id", "kept_text", "n_lines", "n_dropped"), expected
        )
    assert_conflicting_columns_preserved(cleaned_df)
    with pytest.raises(ValueError, match="at least 2"):
        drop_repeated_lines(docs_df, index, 1)


@PARAMETRIZE_BROADCAST
def test_index_applies_to_another_corpus_and_keeps_short_lines(spark, broadcast_bytes):
    indexed_df = documents(spark, [(1, "Imprint\nää\nold"), (2, "other")])
    index = build_line_index(indexed_df, min_chars=3, least_count=1, keys_per_shard=1)
    other_df = documents(spark, [(9, "new\n IMPRINT\nää")])
    cleaned_df = drop_repeated_lines(
        other_df, index, 1, broadcast_bytes=broadcast_bytes
    )
    assert rows(cleaned_df, "kept_text", "n_dropped") == [("new\nää", 1)]


@PARAMETRIZE_BROADCAST
def test_handles_empty_input_and_input_without_duplicate_lines(spark, broadcast_bytes):
    for corpus in ([], [(1, None), (2, "a\nb")]):
        docs_df = documents(spark, corpus)
        cleaned_df = drop_repeated_lines(
            docs_df, build_line_index(docs_df), broadcast_bytes=broadcast_bytes
        )
        assert_rows(
            cleaned_df.select("doc_id", "kept_text", "n_lines", "n_dropped"),
            expected_rows(corpus, 10),
        )


def test_counts_above_255_do_not_overflow(spark):
    docs_df = documents(
        spark, [(doc_id, "a\nb" if doc_id else "a") for doc_id in range(300)]
    )
    cleaned_df = drop_repeated_lines(docs_df, build_line_index(docs_df), 300)
    assert rows(cleaned_df.select("kept_text").distinct()) == [("",), ("b",)]


def test_small_index_lookup_avoids_shuffle(spark):
    docs_df = documents(spark, make_edge_case_corpus()[:50])
    assert (
        "Exchange"
        not in drop_repeated_lines(docs_df, build_line_index(docs_df))
        ._jdf.queryExecution()
        .toString()
    )


def test_query_matches_reference_sql(spark):
    result_df = queries.repeated_lines(spark, data_dir("sf0.01"))
    assert_matches_sql(result_df, load_statement("repeated_lines"), data_dir("sf0.01"))
    assert result_df.filter("n_dropped > 0").count() > 0


def test_query_hashes_null_text_as_empty_string(spark, tmp_path):
    documents(spark, [(1, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(queries.repeated_lines(spark, str(tmp_path))) == [
        (1, 1, 0, hashlib.sha256().hexdigest())
    ]


def test_saved_index_applies_to_new_documents_after_scratch_cleanup(spark, tmp_path):
    indexed_df = documents(
        spark, [(doc_id, f"Menu\nok\nSign in\nstory {doc_id}") for doc_id in range(3)]
    )
    with scratch_scope(spark):
        build_line_index(indexed_df, min_chars=3, keys_per_shard=1).save(
            f"{tmp_path}/index"
        )
    index = LineIndex.load(spark, f"{tmp_path}/index")
    assert (index.shards, index.min_chars, index.least_count) == (2, 3, 2)
    new_df = documents(spark, [(7, " MENU\nok\nstory 1\nsign in"), (8, None)])
    for broadcast_bytes in index.size, -1:
        cleaned_df = drop_repeated_lines(
            new_df, index, 3, broadcast_bytes=broadcast_bytes
        )
        assert rows(cleaned_df, "doc_id", "kept_text", "n_dropped") == [
            (7, "ok\nstory 1", 2),
            (8, "", 0),
        ]
