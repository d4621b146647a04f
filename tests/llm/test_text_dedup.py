"""Tests for BagMinHash and near-duplicate clustering against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from seqlytics.llm.bag_minhash import build_shingle_bags, compute_signatures
from seqlytics.llm.queries import near_duplicates
from seqlytics.llm.text_dedup import (
    SimilarityConfig,
    drop_duplicates,
    find_duplicate_classes,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    find_connected_components,
    make_texts,
    add_conflicting_columns,
)
from tests.support import rows


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def brute_force_clusters(texts: list[str]) -> dict[int, int]:
    tokenized = [text.lower().split() for text in texts]
    bags = [
        Counter(
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        )
        for words in tokenized
    ]
    sets = [
        {
            (shingle, occurrence)
            for shingle, count in bag.items()
            for occurrence in range(count)
        }
        for bag in bags
    ]
    pairs = combinations(range(len(texts)), 2)
    return find_connected_components(
        range(len(texts)),
        (
            (a, b)
            for a, b in pairs
            if 9 * len(sets[a] & sets[b]) >= 4 * (len(sets[a]) + len(sets[b]))
        ),
    )


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ((37, 5, 1, 1, 0), (20, 11, 1, 0, 1)),
        ((1,), (2,)),
        ((1000, 3), (700, 4)),
        ((1, 0), (0, 1)),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(first, second):
    texts = (
        " ".join(f"w{word} " * count for word, count in enumerate(counts))
        for counts in (first, second)
    )
    sig_a, sig_b = compute_signatures(build_shingle_bags(make_texts(*texts), 1), 8000)
    assert (sig_a == sig_b).mean() == pytest.approx(
        sum(map(min, first, second)) / sum(map(max, first, second)), abs=0.02
    )


def test_signature_is_independent_of_other_texts_in_batch():
    batch = [
        generate_text(1, 3),
        "",
        generate_text(2, 30_000),
        generate_text(3, 50) * 9,
    ]
    unbatched = [
        compute_signatures(build_shingle_bags(make_texts(text), 5), 162)[0]
        for text in batch
    ]
    np.testing.assert_array_equal(
        compute_signatures(build_shingle_bags(make_texts(*batch), 5), 162), unbatched
    )


def test_clustering_matches_brute_force_for_large_clusters_chains_and_shared_passages(
    spark, monkeypatch
):
    monkeypatch.setattr("seqlytics.llm.text_dedup._BLOCK_SHINGLES", 6000)
    frequent_text = generate_text(1, 200)
    base_text = generate_text(2, 100)
    shared_passage = generate_text(3, 90)
    repeated_phrase = generate_text(4, 30)
    texts = (
        [frequent_text] * 150
        + [mutate_text(frequent_text, seed, 1) for seed in range(60)]
        + [frequent_text.upper()]
    )
    texts += [mutate_text(frequent_text, seed, 5) for seed in range(60, 80)]
    texts += [mutate_text(base_text, seed, 1 + seed % 2) for seed in range(60)]
    texts += [
        f"{shared_passage} {generate_text(seed, 4 + seed % 40)}"
        for seed in range(100, 180)
    ]
    texts += [" ".join([repeated_phrase] * repeats) for repeats in (1, 3, 9, 10)] + [
        generate_text(seed, 60) for seed in range(200, 230)
    ]
    texts += [
        " ".join(generate_text(5, 400).split()[start : start + 94])
        for start in range(0, 300, 10)
    ]
    random.Random(0).shuffle(texts)

    clusters_df = find_duplicate_classes(
        documents(spark, enumerate(texts)).repartition(3)
    )
    assert rows(clusters_df) == [
        (doc_id, root, doc_id == root)
        for doc_id, root in brute_force_clusters(texts).items()
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(6, 300_000)
    input_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "two words"),
        (5, "Two  words"),
        (6, "words two"),
        (-7, long_text),
    ]
    input_rows += [
        (8, mutate_text(long_text, 1, 500)),
        (9, long_text[: len(long_text) // 2] + generate_text(7, 150_000)),
        (10, "again"),
        (10, "again"),
    ]
    input_rows += [(None, "two words"), (None, "two words")]
    df = add_conflicting_columns(documents(spark, input_rows), "kept")
    deduplicated_df = drop_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert [doc_id for (doc_id,) in rows(deduplicated_df, "doc_id")] == [
        None,
        None,
        -7,
        1,
        3,
        4,
        6,
        9,
        10,
    ]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_deduplicates_with_saturated_key_filter_and_duplicate_ids(spark, monkeypatch):
    input_rows = [
        (doc_id, generate_text(doc_id % 400, 30)) for doc_id in range(1000)
    ] + [(3, generate_text(3, 30)), (999, generate_text(199, 30))]
    monkeypatch.setattr("seqlytics.llm.key_filter._KEYS_PER_WORD", 10_000)
    assert (
        rows(drop_duplicates(documents(spark, input_rows)), "doc_id", "text")
        == input_rows[:400]
    )


def test_config_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)


@pytest.mark.parametrize("count", [0, 4])
def test_query_handles_small_and_empty_inputs(spark, tmp_path, count):
    texts = [
        generate_text(1, 100),
        generate_text(2, 100),
        f"{generate_text(1, 100)} more",
        f"{generate_text(2, 50)} {generate_text(3, 50)}",
    ]
    documents(spark, enumerate(texts[:count])).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (
        rows(near_duplicates(spark, str(tmp_path)), "doc_id", "class_id")
        == [(0, 0), (1, 1), (2, 0), (3, 3)][:count]
    )
