"""Tests for feed ingestion, measurement joins and the hypotension models. All patient data is synthetic."""

from datetime import date

import numpy as np
import pandas as pd

from seqlytics.operators.bounded import create_small_dataframe
from seqlytics.plans.dialysis import hypotension, ingest, signals
from tests.support import (
    roc_auc,
    assert_rows,
    data_dir,
    read_csv_output,
    fit_ridge_logistic,
    rows,
    query_to_pandas,
    table,
)

WINDOW_KEY = ["patient_id", "session_date", "measure_second"]


def test_ingest_parses_dirty_files_into_typed_readings(spark, tmp_path):
    (tmp_path / "feeds/wearable/7").mkdir(parents=True)
    pressure_lines = [
        '2,pressure,\ufeff7,1090824,"""93000.0""", 120 ,90,"",70',
        "",
        "3,pressure,7,1090824,93000,99",
        "4,pressure,7,1090931,93000,99",
    ]
    (tmp_path / "feeds/pressure.csv").write_text(
        "\n".join(["header", *pressure_lines]), encoding="utf-8"
    )
    (tmp_path / "feeds/wearable/7/watch_000007_1090825.csv").write_text(
        "header\n5,wearable,7,0,1,,,,,96,80.9\n6,wearable,7,0,61,,,,,96,80\n"
    )
    stored = ingest.dialysis_ingest(spark, f"{tmp_path}/feeds", f"{tmp_path}/out")
    assert rows(
        stored, "feed", "session_date", "second_of_day", "systole", "diastolic", "hr"
    ) == [
        ("pressure", date(2020, 8, 24), 34200, 120, 68, None),
        ("wearable", date(2020, 8, 25), 1, None, None, 80),
    ]
    assert rows(
        spark.read.json(f"{tmp_path}/out/rejected_lines.json"), "record_id"
    ) == [(4,), (6,)]


def test_downsampling_reads_ingested_machine_files(spark, tmp_path):
    for feed in ingest.FEED_FIELDS:
        (tmp_path / "feeds" / feed).mkdir(parents=True)
    lines = [
        f"{n},7,1090824,9300{n}," + ",".join(str(10 * n + i) for i in range(24))
        for n in (1, 2)
    ]
    (tmp_path / "feeds/machine/log.csv").write_text("\n".join(["header", *lines]))
    ingest.dialysis_ingest(
        spark, f"{tmp_path}/feeds", f"{tmp_path}/out", folder_per_feed=True
    )
    means = signals.dialysis_machine_downsample(
        spark, f"{tmp_path}/missing", f"{tmp_path}/out"
    )
    expected = {
        channel: 15.0 + i for i, channel in enumerate(ingest.FEED_FIELDS["machine"])
    }
    assert dict(rows(means, "channel", "mean_value")) == expected


def test_forecast_windows_span_past_and_target_rows_within_session(spark):
    schema = (
        "patient_id int, session_date date, second_of_day int, systole int, "
        + ", ".join(f"{name} double" for name in signals.HORIZON_SIGNALS)
    )
    readings = [(1, 120, 1.0), (2, 120, 3.0), (3, 100, None), (4, 101, 9.0)]
    records = [
        dict(zip(["second_of_day", "systole", "ufrate"], reading))
        for reading in readings
    ]
    trends = table(
        spark,
        schema,
        records,
        patient_id=1,
        session_date=date(2020, 8, 1),
        previous_systole=120.0,
    )
    windows = signals.build_forecast_windows(trends, past_rows=1, target_rows=2).drop(
        "patient_id", "session_date"
    )
    assert rows(windows) == [
        (2, "train", [[0, -1, 0, 0, 0]], [0, 1]),
        (3, "train", [[0, 1, 0, 0, 0]], [1, 0]),
    ]


def test_join_feeds_matches_reading_to_next_measurement(spark):
    schema = (
        "feed string, patient_id int, session_date date, second_of_day int, systole bigint, diastolic bigint, "
        "pulserate bigint, hr bigint, spo2 bigint, ufrate double, effectivebf double"
    )
    measurements = [
        {"feed": "pressure", "second_of_day": time, "systole": value}
        for time, value in [(100, 120), (101, 115), (200, 110), (300, 90)]
    ]
    readings = [
        {"feed": "machine", "second_of_day": time}
        for time in (50, 100, 101, 200, 300, 350)
    ]
    joined = signals.join_feeds(
        table(
            spark,
            schema,
            measurements + readings,
            patient_id=1,
            session_date=date(2020, 8, 1),
        )
    )
    expected = [
        (50, 120, None),
        (100, 120, None),
        (101, 110, 115),
        (200, 90, 110),
        (300, None, 90),
        (350, None, 90),
    ]
    assert_rows(joined.select("second_of_day", "systole", "previous_systole"), expected)


def test_ensemble_predicts_hypotension_for_held_out_patients(spark, tmp_path):
    scored = hypotension.hypotension_model(
        spark, data_dir("sf0.1"), str(tmp_path)
    ).toPandas()
    patients = scored[["patient_id", "split"]].drop_duplicates()
    test = scored[scored["split"] == "test"]
    split_ratios = pd.Series({"train": 0.3, "validation": 0.2, "test": 0.5})
    assert (
        patients["patient_id"].is_unique
        and (
            (patients["split"].value_counts() - split_ratios * len(patients)).abs() <= 1
        ).all()
    )
    assert roc_auc(test["hypotension"], test["probability"]) >= 0.7
    assert (
        scored["predicted"]
        == ((scored["probability_a"] + scored["probability_b"]) / 2 >= 0.4)
    ).all()
    report = read_csv_output(tmp_path / "test_report.csv").iloc[0]
    assert (
        spark.read.json(f"{tmp_path}/misclassified.json").count()
        == report["fp"] + report["fn"]
    )


def test_machine_model_predicts_hypotension_from_single_readings(spark):
    test = (
        hypotension.hypotension_machine_model(spark, data_dir("sf0.1"))
        .where("split = 'test'")
        .toPandas()
    )
    assert roc_auc(test["hypotension"], test["probability"]) >= 0.65


def test_per_patient_models_match_reference_logistic_regression(spark, awkward):
    windows = query_to_pandas(
        "FROM dialysis_measurement_windows ORDER BY ALL",
        awkward,
        "dialysis_measurement_windows",
    )
    expected = []
    for _, group in windows.groupby("patient_id"):
        if min(group["hypotension"].sum(), (1 - group["hypotension"]).sum()) < 2:
            continue
        held_out = (
            ((group.groupby("hypotension").cumcount() + 1) % 10)
            .isin([2, 5, 8])
            .to_numpy()
        )
        inputs = np.array([history[-1] for history in group["history"]])
        train = inputs[~held_out]
        inputs = (inputs - train.mean(axis=0)) / np.where(
            np.ptp(train, axis=0) > 0, train.std(axis=0), np.inf
        )
        intercept, *coefficients = fit_ridge_logistic(
            inputs[~held_out], group["hypotension"].to_numpy()[~held_out]
        )
        expected.append(
            group.loc[held_out, WINDOW_KEY].assign(
                expected=1 / (1 + np.exp(-intercept - inputs[held_out] @ coefficients))
            )
        )
    merged = (
        hypotension.hypotension_patient_models(spark, awkward)
        .toPandas()
        .merge(pd.concat(expected), "outer")
    )
    np.testing.assert_allclose(merged["probability"], merged["expected"], atol=1e-6)


def test_forward_selection_picks_most_predictive_signal_first(spark):
    rng = np.random.default_rng(9)
    histories = rng.normal(size=(600, 6, 6))
    labels = (
        histories[:, -1, signals.SIGNALS.index("ufrate")] + rng.normal(size=600) / 3 > 1
    )
    records = [
        (i % 20, int(label), history.tolist())
        for i, (label, history) in enumerate(zip(labels, histories))
    ]
    report = hypotension.run_forward_selection(
        create_small_dataframe(
            spark,
            records,
            "patient_id int, hypotension int, history array<array<double>>",
        )
    ).toPandas()
    selected = report[report["chosen"]].sort_values("round_no")
    assert (
        len(report) == 18
        and selected["signal_name"].iloc[0] == "ufrate"
        and selected["signal_name"].nunique() == 4
    )
    assert selected["f1"].tolist() == report.groupby("round_no")["f1"].max().tolist()
    assert (report["tp"] + report["fn"]).nunique() == 1 and set(
        report[["tp", "fp", "fn", "tn"]].sum(axis=1)
    ) == {300}
