"""Tests for maximal-scoring segments and toxicity scoring on held-out documents. The insults are made-up words."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seqlytics.llm.queries import toxicity_scores
from seqlytics.llm.segments import (
    ExtremeValueDistribution,
    fit_extreme_value_distribution,
    maximal_segments,
)
from seqlytics.llm.tables import SCHEMAS
from seqlytics.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from seqlytics.operators.bounded import create_small_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import roc_auc, data_dir, rows, query_to_pandas

INSULTS = ("zorkface", "quibnut", "xylodolt")


def reference_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the highest-scoring segment by brute force (shortest on ties), then recurse on both sides of it."""
    spans = ((start, end) for end in range(len(scores) + 1) for start in range(end))
    start, end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:end]) <= 0:
        return []
    best = (offset + start, offset + end, sum(scores[start:end]))
    return [
        *reference_segments(scores[:start], offset),
        best,
        *reference_segments(scores[end:], offset + end),
    ]


@settings(deadline=None, max_examples=400)
@given(st.lists(st.integers(-6, 5), max_size=25))
def test_maximal_segments_match_reference(scores):
    assert maximal_segments(scores) == reference_segments(scores)


def test_p_values_are_calibrated_for_random_segments():
    rng = np.random.default_rng(0)
    scores = [2 + rng.exponential(1.6, rng.poisson(0.8)) for _ in range(20_000)]
    distribution = fit_extreme_value_distribution(
        sum(map(len, scores)), sum(map(sum, scores)), 20_000 * 500, 2
    )
    max_scores = np.array([max(doc_scores, default=0) for doc_scores in scores])
    assert (
        distribution.surprise(max_scores, 500) > -np.log(0.05)
    ).mean() == pytest.approx(0.05, abs=0.006)
    assert ExtremeValueDistribution(1, 1e-3).surprise(
        np.array([5000.0]), 1000
    ) == pytest.approx(5000)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [generate_text(seed, 80) for seed in range(400)]
    for doc_id in range(60):
        words = texts[doc_id].split() + rng.choices(INSULTS, k=3)
        texts[doc_id] = " ".join(rng.sample(words, len(words)))
    # A third of the rows are duplicates of one toxic text. Its benign words must not be learned as toxic.
    texts += [f"{texts[0]} teapot teapot"] * 200
    labels = [
        (doc_id, None, int(doc_id < 60 or doc_id >= 400)) for doc_id in range(600)
    ]
    labels += [(None, 1, 1), (70, 1, None)]
    return fit_toxicity(
        add_conflicting_columns(documents(spark, enumerate(texts))),
        create_small_dataframe(spark, labels, SCHEMAS["labels"]),
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    first = "Zorkface, you “quibnut” xylodolt"
    second = "QUIBNUT ban zorkfaces xylodolt"
    text = (
        f"{generate_text(1, 100_000)} 😀 {first}! {generate_text(2, 200_000)} {second}"
    )
    (scored_row,) = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert [
        text[passage.start : passage.end] for passage in scored_row.toxic_passages
    ] == [first, second]
    assert scored_row.toxicity > 0.9


def test_handles_edge_case_rows(spark, model):
    toxic_text = " ".join(INSULTS)
    input_rows = [
        (None, toxic_text),
        (None, "ban"),
        (1, None),
        (2, ""),
        (3, "teapot"),
        (3, "teapot"),
        (4, toxic_text),
        (5, "?!"),
    ]
    df = add_conflicting_columns(documents(spark, input_rows), "toxicity")
    scored_df = score_toxicity(df, model)
    assert all(
        0 <= row.toxicity <= 1 and (row.toxicity >= 0.5) == (row.text == toxic_text)
        for row in scored_df.collect()
    )
    assert_conflicting_columns_preserved(scored_df)
    assert rows(drop_toxic(df, model), "doc_id", "toxicity") == [
        (doc_id, "extra") for doc_id in (None, 1, 2, 3, 3, 5)
    ]


def test_model_fitted_on_single_class_drops_no_rows(spark):
    df = documents(spark, [(doc_id, generate_text(doc_id, 30)) for doc_id in range(9)])
    labels_df = create_small_dataframe(
        spark, [(doc_id, 1, 1) for doc_id in range(9)], SCHEMAS["labels"]
    )
    assert drop_toxic(df, fit_toxicity(df, labels_df)).count() == 9


def test_log_odds_and_passage_scores_match_manual_calculation(spark):
    texts = [
        generate_text(seed, 30)
        + " zap" * (seed < 20 or seed == 99)
        + " yuk" * (seed < 8)
        for seed in range(100)
    ]
    labels_df = create_small_dataframe(
        spark,
        [(doc_id, 1, int(doc_id < 20)) for doc_id in range(100)],
        SCHEMAS["labels"],
    )
    fitted_model = fit_toxicity(documents(spark, enumerate(texts)), labels_df)
    totals = np.array(
        [
            sum(len(set(text.split())) for text in class_texts)
            for class_texts in (texts[:20], texts[20:])
        ]
    )

    def log_odds(*counts: int) -> float:
        return np.subtract(
            *np.log(
                (counts + totals / totals.sum())
                / (totals - counts + totals / totals.sum())
            )
        )

    (scored_row,) = score_toxicity(
        documents(spark, [(1, "ban zap ban ban yuk ban")]), fitted_model, significance=1
    ).collect()
    expected = log_odds(20, 1) + 2 * fitted_model.lexicon.background + log_odds(8, 0)
    assert [passage[:3] for passage in scored_row.toxic_passages] == [
        (4, 19, pytest.approx(expected, abs=1e-5))
    ]
    assert (
        score_toxicity(
            documents(spark, []), fit_toxicity(documents(spark, []), labels_df)
        ).collect()
        == []
    )


def test_stem_generalizes_to_unseen_forms_only_if_seen_in_multiple_documents(spark):
    def inflect(stem: str, suffixes: str) -> str:
        return " ".join(stem + suffix for suffix in suffixes)

    texts = [
        generate_text(seed, 80) + f" {' '.join(INSULTS)}" * (seed < 60)
        for seed in range(300)
    ]
    for doc_id, suffixes in enumerate(("abcde", "fghij", "klmno")):
        texts[doc_id] += f" {inflect('grumbo', suffixes)}"
    texts[3] += f" {inflect('quaxle', 'abcdefghijklmno')}"
    labels_df = create_small_dataframe(
        spark,
        [(doc_id, 1, int(doc_id < 60)) for doc_id in range(300)],
        SCHEMAS["labels"],
    )
    fitted_model = fit_toxicity(documents(spark, enumerate(texts)), labels_df)
    unseen_df = documents(
        spark, [(1, inflect("grumbo", "uvwxyz")), (2, inflect("quaxle", "uvwxyz"))]
    )
    assert rows(drop_toxic(unseen_df, fitted_model), "doc_id") == [(2,)]


def test_auc_and_accuracy_on_held_out_documents(spark):
    scored_pdf = toxicity_scores(spark, data_dir("sf0.1")).toPandas()
    assert (
        scored_pdf["held_out"]
        == [zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scored_pdf["doc_id"]]
    ).all()
    held_out_pdf = scored_pdf[scored_pdf["held_out"]].merge(
        query_to_pandas("FROM labels", data_dir("sf0.1"))
    )
    assert roc_auc(held_out_pdf["toxic"], held_out_pdf["score"]) >= 0.95
    assert (held_out_pdf["predicted"] == held_out_pdf["toxic"]).mean() >= 0.98
