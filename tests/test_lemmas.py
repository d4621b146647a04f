"""Tests for lemmatisation with predefined and learned suffix rules, using hand-written word families."""

from itertools import combinations

import pytest

from seqlytics.plans.text import word_forms
from tests.support import write_tables, rows

NOUNS = """
    parcel parcels, shop shops, order orders, price prices, colour colours, size sizes, shoe shoes, seller sellers,
    box boxes, tax taxes, watch watches, brush brushes, glass glasses, bus buses, waltz waltzes, shelf shelves,
    leaf leaves, woman women, postman postmen, battery batteries, delivery deliveries, copy copies, city cities,
    party parties, story stories, knife knives, child children, mouse mice, new, news, gas, his, less, series, always"""
VERBS = """
    pack packs packed packing, open opens opened opening, return returns returned returning,
    wait waits waited waiting, work works worked working, clean cleans cleaned cleaning, buy bought, ring, red"""


def parse_word_families(text: str) -> list[list[str]]:
    return [family.split() for family in text.split(",")]


def test_lemma_counts_and_lemmatised_texts_match_expected(spark, tmp_path):
    box_text = "Boxes, box; BOXES boxe!"
    texts = [box_text, "axes ax glass glas", box_text, "postmens postmen postman", None]
    input_dir = write_tables(
        spark,
        tmp_path,
        documents=[{"doc_id": i, "text": text} for i, text in enumerate(texts)],
    )
    assert rows(word_forms.review_lemmas(spark, input_dir, f"{tmp_path}/out")) == [
        ("ax", 1, "ax", 1, 1),
        ("axes", 1, "axes", 1, 1),
        ("box", 2, "box", 6, 2),
        ("boxe", 2, "boxe", 2, 2),
        ("boxes", 4, "box", 6, 2),
        ("glas", 1, "glas", 1, 1),
        ("glass", 1, "glass", 1, 1),
        ("postman", 1, "postman", 2, 1),
        ("postmen", 1, "postman", 2, 1),
        ("postmens", 1, "postmen", 1, 1),
    ]
    stored = dict(spark.read.parquet(f"{tmp_path}/out/lemmatised_texts").collect())
    assert [stored[doc_id] for doc_id in (0, 3, 4)] == [
        ["box", "box", "box", "boxe"],
        ["postmen", "postman", "postman"],
        [],
    ]


@pytest.mark.parametrize(
    ("text", "learned", "least_recall"),
    [(NOUNS, False, 0.85), (f"{NOUNS},{VERBS}", True, 0.75)],
)
def test_precision_and_recall_on_word_families(
    spark, tmp_path, text, learned, least_recall
):
    input_dir = write_tables(spark, tmp_path, documents=[{"doc_id": 1, "text": text}])
    lemma_by_word = dict(
        rows(
            word_forms.review_lemmas(spark, input_dir, learned=learned), "word", "lemma"
        )
    )
    predicted = {
        frozenset(pair)
        for pair in combinations(lemma_by_word, 2)
        if len(set(map(lemma_by_word.get, pair))) == 1
    }
    expected = {
        frozenset(pair)
        for family in parse_word_families(text)
        for pair in combinations(family, 2)
    }
    assert (
        len(predicted & expected) / len(predicted) >= 0.95
        and len(predicted & expected) / len(expected) >= least_recall
    )


def test_learned_suffix_rules_match_english_inflection(spark, tmp_path):
    input_dir = write_tables(
        spark, tmp_path, documents=[{"doc_id": 1, "text": NOUNS + VERBS}]
    )
    rules = rows(
        word_forms.review_suffix_rules(spark, input_dir),
        "ending",
        "replacement",
        "support",
    )
    assert rules == [
        ("ed", "", 6),
        ("es", "", 7),
        ("ies", "y", 6),
        ("ing", "", 6),
        ("s", "", 15),
    ]
