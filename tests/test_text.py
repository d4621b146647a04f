"""Test text analyses using plain Python reference implementations, round trips and held-out accuracy."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
import regex

from seqlytics.operators.bounded import create_small_dataframe
from seqlytics.operators.segmentation import segment
from seqlytics.plans.text import meaning, reviews, titles, translation
from seqlytics.sources.outputs import Outputs
from tests.support import assert_rows, data_dir, macro_recall, read_csv_output, rows


def test_rating_model_beats_random_baseline(spark, tmp_path):
    ratings_pdf = reviews.review_rating_model(
        spark, data_dir("sf0.1"), str(tmp_path)
    ).toPandas()
    validation_pdf = ratings_pdf[ratings_pdf["split"] == "validation"]
    assert macro_recall(validation_pdf["rating"], validation_pdf["predicted"]) >= 0.65
    assert (
        ratings_pdf["predicted"].isin([0, 1]).all()
        and (ratings_pdf["rating"].isna() == (ratings_pdf["split"] == "predict")).all()
    )
    assert (
        len(read_csv_output(tmp_path / "predicted_ratings.csv"))
        == ratings_pdf["rating"].isna().sum()
    )


def test_title_pairs_are_normalized_and_encoded(spark):
    records = [
        ("a", "茶x綠茶！", "It's tea, won't spoil"),
        ("b", "tea", "?"),
        ("c", "茶", ""),
    ]
    pairs = titles.build_title_pairs(
        create_small_dataframe(
            spark, records, "url string, title string, english_title string"
        )
    )
    target_ids = [0, 3, 2, 6, 7, 4, 5, 1]
    expected = [
        (
            "a",
            "茶綠茶",
            "it is tea will not spoil",
            [1, 0, 1],
            target_ids,
            target_ids[1:],
        ),
        ("b", "", "", [], [0, 1], [1]),
    ]
    assert_rows(titles.encode_pairs(pairs, Outputs(spark)), expected)


def test_one_hot_titles_are_zero_padded_and_target_is_shifted_by_one(spark, tmp_path):
    records = [("a", "綠茶", "tea"), ("b", "茶", "?")]
    pairs = titles.build_title_pairs(
        create_small_dataframe(
            spark, records, "url string, title string, english_title string"
        )
    )
    encoded_df = titles.encode_pairs(pairs, Outputs(spark, str(tmp_path)), one_hot=True)
    start = [1, 0, 0]
    end = [0, 1, 0]
    tea = [0, 0, 1]
    padding = [0, 0, 0]
    expected = [
        ("a", [[1, 0], [0, 1]], [start, tea, end], [tea, end, padding]),
        ("b", [[0, 1], [0, 0]], [start, end, padding], [end, padding, padding]),
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/one_hot_tensors"), expected)
    assert titles.one_hot_tensors(encoded_df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("job", "gaps"),
    [
        (titles.title_pair_encoding, ["", " "]),
        (titles.title_pair_encoding_to_chinese, [" ", ""]),
    ],
)
def test_title_token_ids_decode_to_text(spark, awkward, tmp_path, job, gaps):
    encoded_pairs = job(spark, awkward, str(tmp_path)).collect()
    source_vocab, target_vocab = (
        dict(
            rows(
                spark.read.parquet(f"{tmp_path}/{side}_vocabulary"), "token_id", "token"
            )
        )
        for side in ("source", "target")
    )
    assert encoded_pairs and list(target_vocab.values()) == sorted(
        target_vocab.values()
    )
    for pair in encoded_pairs:
        assert gaps[0].join(map(source_vocab.get, pair.source_ids)) == pair.source_text
        assert (
            gaps[1].join(map(target_vocab.get, pair.target_ids[1:-1]))
            == pair.target_text
        )


def test_segmentation_learns_recurring_words_and_respects_user_dictionary(spark):
    phrases = [
        list(words)
        for words in combinations(["綠茶", "保溫杯", "大容量", "不鏽鋼", "禮盒"], 3)
    ]
    phrases += [phrase[::-1] for phrase in phrases] + [
        ["新", "500ml", "綠茶", "tea"],
        ["綠", "茶壺蓋子墊"],
        [],
    ]
    texts_df = create_small_dataframe(
        spark,
        [(i, "".join(phrase) or None) for i, phrase in enumerate(phrases)],
        "id int, text string",
    )
    user_words_df = create_small_dataframe(spark, [("茶壺蓋子墊",)], "word string")
    assert_rows(
        segment(texts_df, ["id"], user_words_df, learned_length=4), enumerate(phrases)
    )


def test_user_words_in_any_script_take_precedence_over_most_likely_dictionary_words(
    spark,
):
    expected_tokens = [
        ["研究", "生命", "起源"],
        ["研究生", "很", "忙"],
        ["買", "USB-C 快充線", "和", "Tea pot", "!"],
    ]
    expected_tokens += [
        ["tea", " ", "pots"],
        ["é", "usb", "\n", "\n", "甲乙", "丙", "😀"],
    ]
    texts = [
        "研究生命起源",
        "研究生很忙",
        "買USB-C 快充線和Tea pot!",
        "tea pots",
        "éusb\n\n甲乙丙😀",
    ]
    entries = [
        ("研究", 900),
        ("研究生", 40),
        ("生命", 500),
        ("起源", 1),
        ("快充", 99),
        (None, 3),
        ("", 1),
    ]
    entries += [("很忙", None), ("很忙", 0), ("甲乙", 7), (" 乙丙", 7)]
    dictionary_df = create_small_dataframe(spark, entries, "word string, frequency int")
    user_words_df = create_small_dataframe(
        spark,
        [(" USB-C 快充線",), ("tea pot",), ("usb",), (None,), (" ",)],
        "word string",
    )
    texts_df = create_small_dataframe(
        spark, list(enumerate(texts)), "id int, text string"
    )
    assert_rows(
        segment(texts_df, ["id"], user_words_df, dictionary_df),
        enumerate(expected_tokens),
    )


def test_textrank_matches_random_walk_stationary_distribution():
    vectors = np.random.default_rng(1).normal(size=(9, 3))[[*range(9), 0, 0, 4]] * (
        [[1]] * 8 + [[0]] + [[1]] * 3
    )
    unit_vectors = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9
    )
    adjacency = np.maximum(unit_vectors @ unit_vectors.T, 0) * (1 - np.eye(12))
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = (
        0.85 * adjacency / adjacency.sum(axis=1, keepdims=True) + 0.15 / 12
    )
    np.testing.assert_allclose(
        meaning.compute_textrank(vectors),
        np.linalg.matrix_power(transition_matrix, 500)[0],
        rtol=1e-6,
    )


def test_translation_model_translates_held_out_titles_and_can_be_reloaded(
    spark, tmp_path
):
    translated_df = translation.title_translation_model(
        spark, data_dir("sf0.1"), str(tmp_path)
    )
    for title in translated_df.collect():
        assert (
            title.matched_words
            == (
                Counter(title.translation.split()) & Counter(title.target_text.split())
            ).total()
        )
    word_overlap, bigram_overlap = read_csv_output(
        tmp_path / "validation_scores.csv"
    ).iloc[0]
    assert word_overlap >= 0.55 and bigram_overlap >= 0.3

    sample_row = translated_df.select("source_text", "translation").first()
    sources_df = create_small_dataframe(
        spark, [sample_row[:1], ("",), ("?",)], "source_text string"
    )
    retranslated_df = translation.PhraseTranslator(
        spark.read.parquet(f"{tmp_path}/phrases")
    ).translate(sources_df)
    assert_rows(retranslated_df, [tuple(sample_row), ("", ""), ("?", "")])


def test_learn_phrases_aligns_words_at_any_position_in_long_titles(spark):
    rng = np.random.default_rng(5)
    source_words = [
        chr(0x4E00 + 2 * word_id) + chr(0x4E01 + 2 * word_id) for word_id in range(400)
    ]
    title_word_ids = [rng.choice(400, 90, replace=False) for _ in range(40)]
    records = [
        (
            str(word_ids),
            "".join(source_words[word_id] for word_id in word_ids),
            " ".join(f"w{word_id}" for word_id in word_ids),
        )
        for word_ids in title_word_ids
    ]
    pairs = create_small_dataframe(
        spark, records, "url string, source_text string, target_text string"
    )
    alignments = dict(
        rows(translation.learn_phrases(pairs, reach=3), "english", "word")
    )
    assert alignments == {
        f"w{word_id}": source_words[word_id] for word_id in np.unique(title_word_ids)
    }
