"""Tests for gradient-trained models, checked against finite differences, exact solvers and held-out data."""

from dataclasses import replace

import numpy as np
import pytest

from seqlytics.ml.kernel_svm import fit_kernel_svm
from seqlytics.ml.recurrent import LSTMNetwork, train_network
from seqlytics.operators.bounded import create_small_dataframe
from seqlytics.plans.dialysis import recurrent
from seqlytics.plans.engagement import paragraphs
from seqlytics.plans.mail.features import COUNT_COLUMNS
from seqlytics.plans.mail.models import mail_kernel_classifier
from seqlytics.session import map_concurrently
from tests.support import roc_auc, data_dir, write_tables, read_csv_output, rows, table


def finite_differences(func, point: np.ndarray) -> np.ndarray:
    deltas = 1e-6 * np.eye(point.size).reshape(-1, *point.shape)
    return (
        np.reshape(
            [func(point + delta) - func(point - delta) for delta in deltas], point.shape
        )
        / 2e-6
    )


def test_unseen_post_vectors_predict_their_tokens(spark, tmp_path):
    embeddings = paragraphs.post_paragraph_vectors(
        spark, data_dir("sf0.1"), str(tmp_path)
    ).toPandas()
    tokens, texts = (
        embeddings[embeddings["kind"] == kind] for kind in ("token", "text")
    )
    token_vectors = dict(zip(tokens["item"], tokens["vector"]))
    train_tokens = [
        token
        for text in texts.loc[texts["trained"], "item"]
        for token in text.split("\t")
        if token
    ]
    assert (
        set(train_tokens) == set(token_vectors)
        and np.isfinite(np.stack(embeddings["vector"])).all()
    )
    negative_samples = np.stack([token_vectors[token] for token in train_tokens[::40]])
    auc_scores = []
    for text, vector in texts.loc[~texts["trained"], ["item", "vector"]].itertuples(
        index=False
    ):
        if positive_scores := [
            token_vectors[token] @ vector
            for token in text.split("\t")
            if token in token_vectors
        ]:
            auc_scores.append(
                np.mean(np.array(positive_scores)[:, None] > negative_samples @ vector)
            )
    assert len(auc_scores) > 300 and np.mean(auc_scores) > 0.8
    losses = read_csv_output(tmp_path / "losses.csv")
    assert losses["unseen_loss"].is_monotonic_decreasing and losses[
        "unseen_loss"
    ].max() < 2 * np.log(2)


def test_unseen_posts_do_not_affect_other_vectors(spark, tmp_path):
    def compute_vectors(scoring_texts: list[str]) -> dict:
        posts = [("training", text, 23) for text in ("a\tb\ta", "b\t\tc", "")]
        posts += [("scoring", text, 19) for text in scoring_texts]
        lines = [
            {"source_file": source, "raw_line": text + "\x011" * num_fields}
            for source, text, num_fields in posts
        ]
        input_dir = write_tables(
            spark, tmp_path / str(len(scoring_texts)), post_lines=lines
        )
        vectors_df = paragraphs.post_paragraph_vectors(spark, input_dir, passes=2)
        return {
            (kind, item, trained): vector
            for kind, item, trained, vector in vectors_df.collect()
        }

    baseline, extended = map_concurrently(
        spark, compute_vectors, [["c\ta"], ["c\ta", "a\tb\ta", "z", "c\tz"]]
    )
    assert all(
        extended[key] == pytest.approx(vector, abs=1e-6)
        for key, vector in baseline.items()
    )
    assert set(extended) - set(baseline) == {
        ("text", "z", False),
        ("text", "c\tz", False),
    }
    assert (
        extended["text", "z", False]
        == extended["text", "", True]
        == [0] * 10
        != extended["text", "c\tz", False]
    )


@pytest.mark.parametrize(("labels", "score"), [([], -1.0), ([0, 0], -1.0), ([1], 1.0)])
def test_kernel_svm_handles_empty_or_single_class_input(spark, labels, score):
    train_df = create_small_dataframe(
        spark, [([0.0], label) for label in labels], "vector array<double>, label int"
    )
    assert rows(
        spark.range(1).select(
            fit_kernel_svm(train_df, "label", 1.0, 0.1).score("vector")
        )
    ) == [(score,)]


def test_lstm_gradients_match_finite_differences():
    network = LSTMNetwork.drawn(2, 3)
    labels = np.array([0, 1, 1, 0])
    sequences = np.random.default_rng(3).normal(size=(4, 5, 2))
    weight_gradients = finite_differences(
        lambda weights: replace(network, weights=weights)
        .losses(sequences, labels)
        .sum(),
        network.weights,
    )
    np.testing.assert_allclose(
        network.gradients(sequences, labels)[0], weight_gradients, atol=1e-7
    )
    input_gradients = finite_differences(
        lambda inputs: (1 / (1 + np.exp(-network.margins(inputs)))).sum(), sequences
    )
    np.testing.assert_allclose(
        network.gradients(sequences)[1], input_gradients, atol=1e-7
    )


def test_lstm_learns_order_of_two_spikes(spark):
    rng = np.random.default_rng(4)
    positions = rng.random((6000, 6)).argsort(axis=1)[:, :2]
    sequences = 3.0 * (np.arange(6)[:, None] == positions[:, None])
    labels = (positions[:, 0] < positions[:, 1]).astype(int)
    records = list(
        zip(sequences.tolist(), labels.tolist(), (np.arange(6000) % 5 > 0).tolist())
    )
    examples_df = create_small_dataframe(
        spark, records, "sequence array<array<double>>, label int, is_train boolean"
    ).coalesce(3)
    network, epochs = train_network(examples_df, LSTMNetwork.drawn(2, 8), max_epochs=4)
    assert ((network.margins(sequences[::5]) > 0) == labels[::5]).all()
    assert [epoch.number for epoch in epochs] == [0, 1, 2, 3, 4] and epochs[
        -1
    ].validation_loss < 0.1


def test_recurrent_model_predicts_hypotension_for_held_out_patients(spark, tmp_path):
    scored = recurrent.hypotension_recurrent_model(
        spark, data_dir("sf0.1"), str(tmp_path)
    ).toPandas()
    train, test = (scored[scored["split"] == name] for name in ("train", "test"))
    assert len(test) > 1000 and roc_auc(test["hypotension"], test["probability"]) > 0.7
    assert (scored["predicted"] == (scored["probability"] >= 0.5)).all()
    losses = read_csv_output(tmp_path / "losses.csv")["validation_loss"]
    assert len(losses) - 1 - losses.argmin() == 3
    importance = read_csv_output(tmp_path / "importance.csv").set_index("signal_name")[
        "importance"
    ]
    np.testing.assert_allclose(
        importance[list(recurrent.SIGNALS)], np.stack(train["gradients"]).mean(axis=0)
    )


def test_rnn_predicts_class_prior_for_single_class_training_data(spark):
    schema = "patient_id bigint, session_date date, measure_second int, hypotension int, history array<array<double>>"
    windows_df = table(
        spark,
        schema,
        [{"patient_id": i} for i in range(10)],
        hypotension=1,
        history=[[1.0] * 6] * 6,
    )
    scored_df, epochs = recurrent.predict_with_rnn(windows_df)
    assert (
        rows(scored_df, "probability", "predicted", "gradients")
        == [(1.0, 1, [0.0] * 6)] * 10
        and not epochs
    )
