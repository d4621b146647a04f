"""Tests for bank training tensors, principal components and the risk model."""

import json
from collections import Counter

import numpy as np
import regex
from pyspark.sql import functions as F

from seqlytics.plans.bank import (
    components,
    features,
    journey,
    model,
    rule_classes,
    sequences,
)
from tests.support import (
    assert_rows,
    data_dir,
    macro_recall,
    read_csv_output,
    rows,
    query_to_pandas,
    table,
)


def test_tensors_keep_latest_steps_with_left_padding(spark):
    steps = query_to_pandas(
        "FROM bank_actor_sequences ORDER BY step_no",
        data_dir("sf0.01"),
        "bank_actor_sequences",
    )
    length = steps.loc[steps["actor_label"] > 0, "step_no"].max()
    tensors = sequences.bank_training_tensors(spark, data_dir("sf0.01"))
    histories = {
        key: group[list(sequences.TENSOR_CHANNELS)].tail(length).to_numpy().tolist()
        for key, group in steps.groupby(["actor_id", "actor_label"])
    }
    expected = [
        (
            actor,
            int(label),
            len(history),
            [[0.0] * 3] * (length - len(history)) + history,
        )
        for (actor, label), history in histories.items()
    ]
    assert_rows(tensors.drop("split"), expected)
    for _, splits in (
        tensors.select("actor_label", "split")
        .toPandas()
        .groupby("actor_label")["split"]
    ):
        assert abs((splits == "test").sum() - 0.3 * len(splits)) < 1
        assert abs((splits == "validation").sum() - 0.25 * (splits != "test").sum()) < 1


def test_adds_session_columns_to_stored_feature_table(spark, tmp_path):
    stored = features.bank_transaction_features(
        spark, data_dir("sf0.001"), str(tmp_path), run_date="2020-02-01", version=2
    )
    columns = stored.columns
    count = stored.count()
    name = "features_201910_201912_labels_202001_2020-02-01_v2"
    for _ in range(2):
        sequences.bank_actor_sequences(
            spark, f"{tmp_path}/missing", str(tmp_path), name
        )
    updated = spark.read.parquet(f"{tmp_path}/{name}")
    assert updated.count() == count and set(updated.columns) >= {
        *columns,
        "gap_days",
        "session_no",
    }


def test_feature_versions_are_built_from_stored_extract(spark, tmp_path):
    extract = journey.bank_journey_extract(spark, data_dir("sf0.001"), str(tmp_path))
    expected = rows(
        features.build_transaction_features(features.clean_transactions(extract))
    )
    for version in (1, 2):
        stored = features.bank_transaction_features(
            spark, f"{tmp_path}/missing", str(tmp_path), version=version
        )
        assert_rows(stored.drop("amount_scaled"), expected)


def test_builds_one_record_per_actor_regardless_of_history_length(spark):
    long_history = spark.range(1, 100_002).selectExpr(
        "'long' AS actor_id", "0 AS actor_label", "id AS step_no"
    )
    steps = long_history.union(
        spark.range(1, 5).selectExpr("'flagged'", "1", "id")
    ).repartition(4)
    records = sequences.build_actor_records(
        steps.withColumns(dict.fromkeys(sequences.STEP_COLUMNS, F.col("step_no")))
    )
    assert sorted(records.select("actor_id", "session_no").collect()) == [
        ("flagged", [1, 2, 3, 4]),
        ("long", list(range(1, 100_002))),
    ]
    tensors = sequences.build_training_tensors(records).select(
        "actor_id", F.transform("tensor", lambda step: step[0])
    )
    assert_rows(
        tensors,
        [
            ("long", [99_998.0, 99_999.0, 100_000.0, 100_001.0]),
            ("flagged", [1.0, 2.0, 3.0, 4.0]),
        ],
    )


def test_parse_attributes_requires_single_well_formed_json_value(spark):
    expected_amounts = {
        '{"action":{"twd_amt":5}},{"x":1}': None,
        '{"action":{"twd_amt":6}}] junk': None,
        '{"action":{"twd_amt":7,"x":1,"x":2},"y":1,"y":2}': 7.0,
        '{"action":{"twd_amt":"8.5"},"channel":3}': 8.5,
        None: None,
    }
    parsed = journey.parse_attributes(
        table(spark, "bank_journey", [{"attrs": text} for text in expected_amounts])
    )
    assert dict(rows(parsed, "attrs", "twd_amt")) == expected_amounts


def test_classification_uses_first_matching_rule_from_rules_file(spark, tmp_path):
    rules = [
        {
            "rule_no": 2,
            "action_class": "small",
            "alternatives": ["cash", "card"],
            "amount_up_to": 100,
        },
        {
            "rule_no": 1,
            "action_class": "plain",
            "required": ["cash", "out"],
            "forbidden": ["fee"],
            "amount_above": 0,
        },
        {"rule_no": 3, "action_class": "exact", "exactly": "Cash out"},
    ]
    (tmp_path / "rules.json").write_text("\n".join(map(json.dumps, rules)))
    cases = [
        ("cash", 5.0, "plain"),
        ("cash", 0.0, "small"),
        ("cash fee", 101.0, "unclassified"),
    ]
    cases += [("Cash", 5.0, "exact")]
    records = [{"action_type": text, "amount": amount} for text, amount, _ in cases]
    cleaned = table(
        spark, f"{journey.EXTRACT_SCHEMA}, amount double", records, txn_type_desc="out"
    )
    classified = rule_classes.classify_transactions(
        cleaned, rule_classes.read_rules(spark, f"{tmp_path}/rules.json")
    )
    assert [row.action_class for row in classified.collect()] == [
        name for *_, name in cases
    ]


def assert_principal_components(
    scores: np.ndarray, matrix: np.ndarray, weights: np.ndarray
) -> None:
    eigenvalues = np.linalg.eigvalsh(np.cov(matrix.T, fweights=weights))[::-1]
    np.testing.assert_allclose(np.average(scores, 0, weights), 0, atol=1e-9)
    np.testing.assert_allclose(
        np.cov(scores.T, fweights=weights),
        np.diag(eigenvalues[: scores.shape[1]]),
        atol=1e-9,
    )


def test_location_components(spark, awkward):
    location_counts = Counter(
        query_to_pandas(
            "SELECT atm_location FROM journey_attributes", awkward, "journey_attributes"
        )["atm_location"].dropna()
    )
    tokens = {
        location: regex.findall(r"[\p{L}\p{Nd}]{2,}", location.lower())
        for location in location_counts
    }
    doc_freq = Counter(
        word
        for location in location_counts.elements()
        for word in set(tokens[location]) - {"store", "station"}
    )
    vocabulary = [
        word
        for word, count in doc_freq.items()
        if 0.001 <= count / location_counts.total() <= 0.99
    ]

    actual = components.bank_location_components(spark, awkward)
    assert_rows(
        actual.drop("components"),
        [
            (name, count, [word for word in tokens[name] if word in vocabulary])
            for name, count in location_counts.items()
        ],
    )
    actual = actual.toPandas()
    matrix = np.array(
        [
            [tokens[location].count(word) for word in vocabulary]
            for location in actual["atm_location"]
        ]
    )
    assert_principal_components(np.stack(actual["components"]), matrix, actual["uses"])


def test_action_components(spark, awkward):
    actual = components.bank_action_components(spark, awkward).toPandas()
    assert_principal_components(
        np.stack(actual["components"]), np.eye(len(actual)), actual["transactions"]
    )


def test_risk_model_detects_flagged_customers(spark, tmp_path):
    predictions = model.bank_laundering_model(
        spark, data_dir("sf0.1"), str(tmp_path)
    ).toPandas()
    probabilities = np.stack(predictions["probabilities"])
    test = predictions[predictions["split"] == "test"]
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert (probabilities.argmax(axis=1) == predictions["predicted_label"]).all()
    assert macro_recall(test["actor_label"], test["predicted_label"]) >= 0.55
    assert (
        read_csv_output(tmp_path / "confusion_matrix.csv")["rows"].sum() == len(test)
        and (tmp_path / "model").exists()
    )
    np.testing.assert_allclose(
        read_csv_output(tmp_path / "class_report.csv")["macro_recall"],
        macro_recall(test["actor_label"], test["predicted_label"]),
    )
