"""Tests for post log parsing and the held-out performance of the engagement models."""

import numpy as np

from seqlytics.plans.engagement import features, models
from tests.support import (
    roc_auc,
    assert_rows,
    data_dir,
    read_csv_output,
    rows,
    query_to_pandas,
)


def line(line_id: int, source: str, **values: str) -> str:
    fields = dict.fromkeys(features.COUNT_FIELDS, "1") | values
    return (
        "\x01".join(
            [
                str(line_id),
                *(fields.get(name, "") for name in features.FIELDS_BY_SOURCE[source]),
            ]
        )
        + "\n"
    )


def test_extracts_features_and_quarantines_invalid_lines(spark, tmp_path):
    training_lines = [
        line(
            1,
            "training",
            media="Photo\tPhoto\tGIF\tphoto",
            domains="x",
            author_followers="9",
            liked="1581578117",
        ),
        line(2, "training"),
        line(3, "training", domains="x", reader_following="n/a"),
        line(4, "scoring"),
    ]
    logs = {
        "training": "".join(training_lines),
        "scoring": line(5, "scoring", domains="x") * 3,
        "old": line(6, "scoring"),
    }
    for source, lines in logs.items():
        (tmp_path / "logs" / source).mkdir(parents=True)
        (tmp_path / "logs" / source / "lines.txt").write_text(lines)
    actual = features.engagement_features(spark, f"{tmp_path}/logs", f"{tmp_path}/out")
    expected = [(1, 2, 1, 1.0, 8, 1), (2, 0, 0, 0.0, 0, 0)] + [
        (5, 0, 0, 2.0, 0, None)
    ] * 3
    assert_rows(
        actual.select(
            "line_id", "photos", "gifs", "domain_weight", "author_gap", "liked"
        ),
        expected,
    )
    assert rows(spark.read.json(f"{tmp_path}/out/invalid_lines.json"), "line_id") == [
        (3,),
        (4,),
        (6,),
    ]


def test_context_features_predict_engagement(spark, tmp_path):
    scored = models.engagement_models(
        spark, data_dir("sf0.1"), str(tmp_path)
    ).toPandas()
    for _, test in scored[scored["split"] == "test"].groupby("goal"):
        assert (
            test["outcome"].sum() < 200
            or roc_auc(test["outcome"], test["probability"]) >= 0.62
        )
    assert (scored.groupby("line_id")["split"].nunique() == 1).all() and (
        scored["outcome"].isna() == (scored["split"] == "predict")
    ).all()
    assert (
        4 * len(read_csv_output(tmp_path / "predictions.csv/goal=liked", header=None))
        == scored["outcome"].isna().sum()
    )


def test_text_features_predict_likes(spark):
    lines = query_to_pandas(
        "SELECT line_id, f[2] AS hashtags, f[24] <> '' AS liked "
        "FROM (SELECT *, string_split(raw_line, chr(1)) AS f FROM post_lines)",
        data_dir("sf0.1"),
    )
    scored = (
        models.engagement_text_models(spark, data_dir("sf0.1")).toPandas().merge(lines)
    )
    test = scored[scored["split"] == "test"]
    assert roc_auc(test["liked"], test["probabilities"].str[-1]) >= 0.62
    assert (
        np.stack(scored["text_vector"]).shape == (len(scored), 10)
        and not np.stack(scored.loc[scored["hashtags"] == "", "hashtag_vector"]).any()
    )
    assert (
        scored["hashtag_vector"].map(tuple).groupby(scored["hashtags"]).nunique() == 1
    ).all()
