"""Tests for mail features, resampling and models."""

import numpy as np
import pytest

from seqlytics.plans.mail import balance, features, models
from seqlytics.sources.tables import ALL_MAIL_COUNT_COLUMNS, MAIL_COUNT_COLUMNS
from tests.support import (
    roc_auc,
    data_dir,
    read_csv_output,
    rows,
    query_to_pandas,
    table,
)


@pytest.fixture(scope="module")
def sends():
    return query_to_pandas("FROM mail_sends", data_dir("sf0.1")).set_index("row_id")


def test_never_opened_is_imputed_with_max_recency_per_dataset(spark):
    cases = [
        ("3", 0),
        ("Never open", 1),
        ("10", 0),
        ("junk", 0),
        ("Never open", None),
        ("4", None),
    ]
    records = [
        {"row_id": row_id, "last_open_day": day, "open_flag": label}
        for row_id, (day, label) in enumerate(cases)
    ]
    features_df = features.build_open_features(table(spark, "mail_sends", records))
    assert rows(features_df, "row_id", "never_open", "open_days") == [
        (0, 0, 3),
        (1, 1, 10),
        (2, 0, 10),
        (3, 0, None),
        (4, 1, 4),
        (5, 0, 4),
    ]


def test_count_components_match_numpy_pca(spark, sends):
    result = (
        features.mail_count_components(spark, data_dir("sf0.1"))
        .toPandas()
        .set_index("row_id")
    )
    for activity, columns in MAIL_COUNT_COLUMNS.items():
        actual = result[result["activity"] == activity].loc[sends.index]
        labelled = sends.dropna(subset="open_flag")[columns]
        eigenvalues, eigenvectors = np.linalg.eigh(labelled.cov())
        loadings = eigenvectors[:, -1] * np.sign(max(eigenvectors[:, -1], key=abs))
        np.testing.assert_allclose(actual["loadings"].iloc[0], loadings)
        np.testing.assert_allclose(
            actual["explained_ratio"], eigenvalues[-1] / eigenvalues.sum()
        )
        np.testing.assert_allclose(
            actual["component"],
            (sends[columns] - labelled.mean()) @ loadings,
            atol=1e-8,
        )


@pytest.mark.parametrize("label", [None, 1])
def test_features_and_oversampling_handle_unlabelled_or_constant_input(spark, label):
    constant_df = table(
        spark,
        "mail_sends",
        [{"row_id": 1}, {"row_id": 2}],
        open_flag=label,
        **dict.fromkeys(ALL_MAIL_COUNT_COLUMNS, 3)
    )
    assert set(
        rows(
            features.compute_count_components(constant_df),
            "component",
            "loadings",
            "explained_ratio",
        )
    ) == {(None, None, None)}
    assert (
        rows(features.build_polynomial_features(constant_df), "scaled")
        == [(label and [0.0] * 10,)] * 2
    )
    assert balance.synthetic_minority(constant_df).count() == 0


@pytest.mark.parametrize("ratio", [2.5, 100])
def test_undersampling_keeps_all_opened_mails(spark, sends, ratio):
    sampled = (
        balance.mail_undersample(spark, data_dir("sf0.1"), ratio)
        .toPandas()
        .set_index("row_id")
    )
    counts = sends["open_flag"].value_counts()
    assert (
        sampled.index.is_unique
        and (sampled["open_flag"] == sends.loc[sampled.index, "open_flag"]).all()
    )
    assert sampled["open_flag"].value_counts().to_dict() == {
        1: counts[1],
        0: min(counts[0], int(ratio * counts[1])),
    }


def test_oversampling_interpolates_between_nearest_neighbours(spark, sends):
    synthetic = balance.minority_oversample(spark, data_dir("sf0.1")).toPandas()
    opened = sends.loc[sends["open_flag"] == 1, features.COUNT_COLUMNS].astype(float)
    assert sorted(synthetic["sample_no"]) == list(
        range(1, (sends["open_flag"] == 0).sum() - len(opened) + 1)
    )
    assert (
        np.ptp(synthetic["base_id"].value_counts().reindex(opened.index, fill_value=0))
        <= 1
        and (synthetic["base_id"] != synthetic["neighbour_id"]).all()
    )
    base = opened.loc[synthetic["base_id"]].to_numpy()
    neighbour = opened.loc[synthetic["neighbour_id"]].to_numpy()
    fifth_neighbour_sq_dist = {
        row_id: np.sort(((opened.to_numpy() - vector) ** 2).sum(axis=1))[5]
        for row_id, vector in zip(opened.index, opened.to_numpy())
    }
    assert (
        ((neighbour - base) ** 2).sum(axis=1)
        <= synthetic["base_id"].map(fifth_neighbour_sq_dist)
    ).all()
    np.testing.assert_allclose(
        np.stack(synthetic["features"]),
        base + synthetic[["fraction"]].to_numpy() * (neighbour - base),
    )
    np.testing.assert_allclose(
        synthetic["fraction"].quantile([0, 0.25, 0.5, 1]), [0, 0.25, 0.5, 1], atol=0.02
    )


@pytest.mark.parametrize("job", [models.mail_open_model, models.mail_open_network])
def test_model_auc_exceeds_recent_opens_baseline(spark, sends, tmp_path, job):
    scored = job(spark, data_dir("sf0.1"), str(tmp_path)).toPandas().set_index("row_id")
    validation = scored[scored["split"] == "validation"]
    auc = roc_auc(validation["open_flag"], validation["probability"])
    assert (
        auc
        > roc_auc(
            validation["open_flag"],
            sends.loc[validation.index, "open_count_last_10_days"],
        )
        + 0.01
    )
    assert (
        (
            validation["open_flag"].value_counts()
            - 0.35 * sends["open_flag"].value_counts()
        ).abs()
        < 1
    ).all()
    assert read_csv_output(tmp_path / "validation_report.csv")[
        "roc_auc"
    ].item() == pytest.approx(auc)
    assert set(read_csv_output(tmp_path / "predicted_opens.csv")["row_id"]) == set(
        sends.index[sends["open_flag"].isna()]
    )


def test_best_sweep_model_outperforms_rule_baseline(spark):
    sweep = models.mail_model_sweep(spark, data_dir("sf0.1")).toPandas()
    baseline_mcc = query_to_pandas(
        "SELECT mcc FROM mail_rule_baseline", data_dir("sf0.1"), "mail_rule_baseline"
    )["mcc"].iloc[0]
    assert len(sweep) == 8 and (sweep["tp"] + sweep["fn"]).nunique() == 1
    assert (
        sweep.loc[sweep["best"], "mcc"].item()
        == sweep["mcc"].max()
        > baseline_mcc + 0.05
    )


def test_most_correlated_feature_ranks_in_top_three(spark, sends):
    ranked = (
        models.mail_feature_importance(spark, data_dir("sf0.1"))
        .toPandas()
        .set_index("feature")
    )
    most_correlated = (
        sends[features.COUNT_COLUMNS].corrwith(sends["open_flag"]).abs().idxmax()
    )
    assert (
        len(ranked) == 16
        and ranked["importance"].sum() == pytest.approx(1)
        and ranked.loc[most_correlated, "importance_rank"] <= 3
    )
