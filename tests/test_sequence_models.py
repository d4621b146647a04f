"""Networks that read sequences: against finite differences, plain loops, and tasks that only order can solve."""

from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seqlytics.ml.encoder_decoder import (
    greedy_decode,
    init_translator_weights,
    translation_loss,
)
from seqlytics.ml.layers import log_softmax, no_dropout
from seqlytics.ml.local_sgd import Schedule, train
from seqlytics.ml.sequence_models import (
    classify_segments,
    init_network_weights,
    fit_segment_classifier,
    forward_pass,
    sequence_loss,
)
from seqlytics.operators.bounded import create_small_dataframe
from seqlytics.plans.ads.recurrent import (
    build_click_sequences,
    fit_forecaster,
    forecast_clicks,
)
from seqlytics.plans.bank.features import FEATURES_SCHEMA
from seqlytics.plans.bank.recurrent import bank_recurrent_model, build_history_segments
from seqlytics.plans.text.neural_translation import (
    fit_translator,
    split_into_chunks,
    title_neural_translation,
)
from seqlytics.plans.text.recurrent import review_recurrent_model, build_review_segments
from seqlytics.session import map_concurrently
from seqlytics.sources.outputs import Outputs
from tests.support import assert_rows, write_tables, read_csv_output, rows, table
from tests.test_learned_models import finite_differences

INPUT_SEQUENCES = [
    [[0.5, -1.0]],
    [[1.0, 0.2], [-0.3, 0.8], [0.1, 0.1]],
    [[-1.0, 1.0], [2.0, 0.0]],
]
NETWORKS = {
    "classes": (
        sequence_loss,
        init_network_weights(2, [3, 2], 3),
        {"sequence": INPUT_SEQUENCES, "label": [2, 0, 1]},
    ),
    "number": (
        sequence_loss,
        init_network_weights(2, [2], 1),
        {"sequence": INPUT_SEQUENCES, "label": [0.5, -2.0, 1.0]},
    ),
    "tokens": (
        sequence_loss,
        init_network_weights(2, [2], 2, 4),
        {"sequence": [[1, 1, 3], [0], [2, 1]], "label": [1, 0, 1]},
    ),
    "translation": (
        translation_loss,
        init_translator_weights(4, 5, 1.5, 2),
        {"source": [[1, 3, 3], [], [2]], "target": [[4, 1], [2, 2, 3], []]},
    ),
}
JOBS = (bank_recurrent_model, review_recurrent_model, title_neural_translation)


def perturb_weights(weights: dict) -> dict:
    random = np.random.default_rng(0)
    return {
        name: array + random.normal(0, 0.4, array.shape)
        for name, array in weights.items()
    }


@pytest.mark.parametrize("kind", NETWORKS)
def test_gradients_equal_finite_differences_under_dropout(kind):
    loss, weights, columns = NETWORKS[kind]
    weights, batch = perturb_weights(weights), pa.record_batch(
        columns | {"weight": [1.0, 0.5, 2.0]}
    )

    def dropped(changed: dict) -> tuple:
        random = np.random.default_rng(1)
        return loss(
            weights | changed, batch, lambda shape: (random.random(shape) > 0.2) / 0.8
        )

    gradients = dropped({})[1]()
    assert set(gradients) == set(weights) - {"stride"}
    for name, gradient in gradients.items():
        slopes = finite_differences(lambda own: dropped({name: own})[0], weights[name])
        np.testing.assert_allclose(gradient, slopes, atol=1e-7, err_msg=name)


@pytest.mark.parametrize("kind", NETWORKS)
def test_padding_changes_no_loss(kind):
    loss, weights, columns = NETWORKS[kind]
    weights, batch = perturb_weights(weights), pa.record_batch(
        columns | {"weight": [1.0, 0.5, 2.0]}
    )
    alone = sum(loss(weights, batch.slice(row, 1), no_dropout)[0] for row in range(3))
    assert loss(weights, batch, no_dropout)[0] == pytest.approx(alone)


def test_decoding_stops_and_does_not_depend_on_the_other_rows():
    weights = perturb_weights(init_translator_weights(6, 9, 2.0, 4))
    sources = pa.array([[1, 2, 3, 4, 5], [], [5], [2, 2]])
    weights["output"][-1, 0], weights["stride"][0] = -100, 2
    together = greedy_decode(weights, sources)
    assert list(map(len, together)) == [5, 0, 1, 2]
    assert together == [
        greedy_decode(weights, sources.slice(row, 1))[0] for row in range(4)
    ]


def test_many_blocks_learn_which_token_came_first_whatever_the_partitioning_and_test_labels(
    spark,
):
    random = np.random.default_rng(2)
    texts = [random.permutation(random.integers(2, 7)).tolist() for _ in range(1500)]
    labels = [int(text.index(0) < text.index(1)) for text in texts]
    given = zip(
        range(1500),
        [0] * 1500,
        texts,
        labels,
        ["train", "train", "train", "validation", "test"] * 300,
    )
    every = create_small_dataframe(
        spark,
        list(given),
        "id int, segment_no int, sequence array<int>, label int, split string",
    )
    misled = every.withColumn(
        "label", F.expr("if(split = 'test', 1 - label, label)")
    ).repartition(5, F.rand(1))
    schedule = Schedule(max_epochs=2, sweeps=6, rate=0.03, block_rows=400)

    def fit(own):
        segments = own.drop("label", "split")
        entities = own.select("id", "label", "split")
        return fit_segment_classifier(
            segments, entities, "id", init_network_weights(4, [8], 2, 6), schedule
        )

    (weights, epochs), (again, _) = map_concurrently(spark, fit, [every, misled])
    assert (
        epochs[0].train_loss == pytest.approx(np.log(2))
        and epochs[-1].validation_loss < 0.1
    )
    assert (
        forward_pass(weights, pa.array(texts[4::5]))[0].argmax(axis=1).tolist()
        == labels[4::5]
    )
    for name, array in weights.items():
        np.testing.assert_allclose(again[name], array, atol=1e-6)


def test_training_returns_the_weights_of_the_best_validation_loss(spark):
    given = [
        (number, [[1.0]], 1.0 if number < 8 else -1.0, number < 8, 1.0)
        for number in range(10)
    ]
    schema = "id int, sequence array<array<double>>, label double, is_train boolean, weight double"
    untrained = init_network_weights(1, [2], 1)
    best, epochs = train(
        create_small_dataframe(spark, given, schema),
        ["id"],
        sequence_loss,
        untrained,
        Schedule(patience=1),
    )
    assert (
        best is untrained
        and len(epochs) == 2
        and epochs[1].train_loss < 1 < epochs[1].validation_loss
    )
    with pytest.raises(ValueError, match="dropout"):
        replace(Schedule(), dropout=1.0)


def test_segments_count_by_their_steps(spark):
    weights = perturb_weights(init_network_weights(2, [3], 3, 5))
    lists = [[1, 2, 3], [4], [0, 0]]
    segments = create_small_dataframe(
        spark, list(zip("aab", lists)), "id string, sequence array<int>"
    )
    found = dict(
        rows(
            classify_segments(
                segments,
                create_small_dataframe(spark, list(zip("abc")), "id string"),
                "id",
                weights,
            )
        )
    )
    first, second, third = forward_pass(weights, pa.array(lists))[0]
    expected = np.exp(
        log_softmax(np.array([(3 * first + second) / 4, third, np.zeros(3)]))
    )
    np.testing.assert_allclose([found[name] for name in "abc"], expected, atol=1e-6)


def test_a_dominant_customer_keeps_every_step_in_order(spark, many_partitions):
    records = [
        {"actor_id": "hot", "action_time": -time, "amount": 1000.0 * time}
        for time in range(250)
    ]
    features = table(
        spark, FEATURES_SCHEMA, [*records, {"actor_id": "once", "action_time": 5}]
    )
    found = sorted(build_history_segments(features, 100).collect())
    assert [(row.actor_id, len(row.sequence)) for row in found] == [
        ("hot", 100)
    ] * 2 + [("hot", 50), ("once", 1)]
    amounts = [step[0] for row in found for step in row.sequence]
    np.testing.assert_allclose(
        amounts, [*np.log1p(np.arange(250))[::-1] / 2, 0], atol=1e-6
    )


def test_segments_hold_all_words_of_a_review(spark):
    texts = [None, "", " ", "Good, GOOD,", "one two three " * 1000]
    reviews = create_small_dataframe(
        spark, list(enumerate(texts)), "doc_id int, text string"
    )
    found = sorted(build_review_segments(reviews, 50, 7).collect())
    assert [row[:2] for row in found] == [
        (3, 0),
        *((4, number) for number in range(429)),
    ]
    short = found[0].sequence
    long = [token for row in found[1:] for token in row.sequence]
    assert (
        short == short[:2] * 2
        and long == long[:3] * 1000
        and 0 <= min(long) <= max(long) < 50
    )


def test_the_forecast_follows_a_rhythm_that_the_mean_misses(spark):
    days = [
        {
            "ad_id": ad,
            "stat_date": date(2020, 1, 1) + timedelta(day),
            "link_clicks": 9 * ((day + ad) % 3 == 0),
        }
        for ad in range(30)
        for day in range(40)
    ]
    schema = "ad_id bigint, stat_date date, impressions bigint, link_clicks bigint, purchases bigint, cost double"
    windows = build_click_sequences(
        table(spark, schema, days, impressions=20, cost=float("inf")), past_days=3
    )
    weights, _ = fit_forecaster(windows, [8], Schedule(max_epochs=1, sweeps=15))
    test = forecast_clicks(windows, weights).where("split = 'test'").toPandas()
    assert (
        len(test) == 30 * 11 and (test["predicted"] - test["target"]).abs().max() < 0.5
    )


def test_pieces_are_even_and_lose_no_token(spark):
    given = [
        ("long", list(range(7)), [7, 8]),
        ("short", [1], [2, 3, 4]),
        ("empty", [], []),
    ]
    titles = create_small_dataframe(
        spark, given, "url string, source array<int>, target array<int>"
    )
    expected = [
        ("long", 0, [0, 1], []),
        ("long", 1, [2, 3], [7]),
        ("long", 2, [4, 5, 6], [8]),
    ]
    expected += [("short", 0, [1], [2, 3, 4]), ("empty", 0, [], [])]
    assert_rows(split_into_chunks(titles, ["source", "target"], 3), expected)


def test_the_translator_learns_to_swap_neighbours_in_unseen_titles(spark):
    random = np.random.default_rng(3)
    sources = sorted({"".join(random.choice(list("abcdefgh"), 4)) for _ in range(500)})
    given = [
        (
            text,
            list(text),
            [text[place ^ 1].upper() for place in range(4)],
            "train" if number % 5 else "validation",
        )
        for number, text in enumerate(sources)
    ]
    given += [
        ("rare", list("abcd"), ["B", "A", "D", "seldom"], "train"),
        ("unseen", ["?"], [], "validation"),
    ]
    schema = "url string, source_tokens array<string>, target_tokens array<string>, split string"
    pairs = create_small_dataframe(spark, given, schema)
    translator = fit_translator(
        pairs, Outputs(spark), Schedule(max_epochs=1, sweeps=30), units=16, own_ids=8
    )
    found = translator.translate(pairs.where("split = 'validation'")).collect()
    assert (
        np.mean([row.translation == " ".join(row.target_tokens) for row in found])
        > 0.95
    )
    assert translator.weights["output"].shape[1] == 10
    assert ("unseen", "") in {(row.url, row.translation) for row in found}


def test_saved_networks_give_the_same_results_on_awkward_tables(
    spark, awkward, tmp_path
):
    def check(job) -> None:
        model_dir = tmp_path / job.__name__
        trained = job(spark, awkward, str(model_dir), max_epochs=1)
        found = rows(trained)
        assert len(found) == len({row[0] for row in found}) > 0 and None not in {
            row[-1] for row in found
        }
        assert_rows(job(spark, awkward, model_dir=str(model_dir)), found)
        before, after = read_csv_output(model_dir / "losses.csv")["train_loss"]
        assert after < before

    map_concurrently(spark, check, JOBS)


def test_empty_tables_give_no_rows(spark, tmp_path):
    names = ("bank_journey", "bank_accounts", "documents", "labels", "crawled_pages")
    folder = write_tables(spark, tmp_path, **dict.fromkeys(names, []))
    assert map_concurrently(spark, lambda job: job(spark, folder).count(), JOBS) == [
        0,
        0,
        0,
    ]
