"""Tests for approximate audience metrics, shard ranges, click forecasts and the purchase-power job."""

from datetime import date, timedelta

import numpy as np
import pytest

from seqlytics.operators.bounded import create_small_dataframe
from seqlytics.plans.ads import costs, forecast
from seqlytics.plans.audience import labels, log, traffic
from seqlytics.plans.purchase_power import model
from tests.support import (
    assert_rows,
    data_dir,
    read_csv_output,
    fit_ridge_logistic,
    rows,
    query_to_pandas,
)


def test_approx_reach_is_within_tolerance(spark, awkward):
    exact = query_to_pandas(
        """SELECT shop_id, reach_period, count(*) AS tags, count(DISTINCT user_id) AS exact
           FROM (SELECT *, unnest(['all', strftime(start_time + INTERVAL 8 HOUR, '%Y-%m')]) AS reach_period
                 FROM ad_tags)
           WHERE shop_id < 5000 GROUP BY 1, 2""",
        awkward,
        "ad_tags",
    )
    merged = log.shop_reach_approx(spark, awkward).toPandas().merge(exact, "outer")
    error = (merged["users"] - merged["exact"]).abs()
    assert (error <= np.maximum(0.15 * merged["exact"], 3)).all() and (
        error <= np.maximum(0.05 * merged["exact"], 2)
    ).mean() >= 0.95


def test_approx_labels_use_approx_medians_and_exact_ranks(spark, awkward):
    exact = query_to_pandas(
        """SELECT shop_id, t.user_id, count(*) AS visits, count(*) FILTER (hit_type = 'transaction') AS purchases,
                  round(coalesce(sum(purchase_value), 0), 2) AS spend
           FROM ad_tags t LEFT JOIN (
               SELECT DISTINCT user_id, session_id, purchase_time, ec_id, purchase_value, num_items
               FROM numeric_purchases WHERE is_paid
           ) p ON p.session_id = t.session_id AND purchase_time = start_time AND ec_id = advertiser
           WHERE hit_type IN ('track', 'transaction') AND NOT regexp_matches(user_agent, 'safari|bot')
             AND shop_id < 5000
           GROUP BY 1, 2""",
        awkward,
        "ad_tags",
        "numeric_purchases",
    )
    users = labels.audience_labels_approx(spark, awkward).toPandas()
    assert len(users) == len(exact) == len(users.merge(exact))
    assert (
        users["user_group"]
        == 2 * (users["purchases"] <= users["purchase_cut"])
        + (users["visits"] <= users["visit_cut"])
    ).all()
    for _, shop in users.groupby("shop_id"):
        for metric, cutoff in (("visits", "visit_cut"), ("purchases", "purchase_cut")):
            assert (shop[metric] == shop[cutoff]).any() and max(
                (shop[metric] < shop[cutoff]).mean(),
                (shop[metric] > shop[cutoff]).mean(),
            ) <= 0.51
        assert (
            shop["vip"]
            == (
                5 * shop["spend"].rank(method="min", ascending=False)
                < (shop["spend"] > 0).sum()
            )
        ).all()


def test_read_shards_prunes_partitions_outside_range(spark, awkward, tmp_path):
    audit = log.ad_log_shard_load(spark, awkward, str(tmp_path), "20200101", "20200105")
    expected = sum(hits for _, hits in rows(audit, "shard_date", "hits")[1:3])
    for part_file in (tmp_path / "ad_log.parquet/shard_date=20200105").glob(
        "*.parquet"
    ):
        part_file.write_bytes(b"made unreadable for the test")
    assert (
        log.read_shards(spark, str(tmp_path), "ad_log", "20200102", "20200103").count()
        == expected
    )


def test_traffic_extract_overwrites_previous_output(spark, awkward, tmp_path):
    traffic.ad_traffic_extract(spark, awkward, str(tmp_path))
    subset = traffic.ad_traffic_extract(
        spark, awkward, str(tmp_path), "20200101", "20200131", [1253]
    ).toPandas()
    assert (
        set(subset["shop_id"]) == {1253}
        and subset["local_time"].between("2020-01-01 08:00", "2020-02-01 08:00").all()
    )
    assert len(read_csv_output(tmp_path / "traffic_1253_20200101_20200131.csv")) == len(
        subset
    )

    labelled = labels.audience_labels(
        spark, f"{tmp_path}/missing", str(tmp_path), 1253, "20200101", "20200131"
    )
    assert (
        dict(rows(labelled, "user_id", "visits"))
        == subset["user_id"].value_counts().to_dict()
    )


def test_cost_metrics_handle_zero_denominators(spark):
    daily_stats = create_small_dataframe(
        spark,
        [
            (1, date(2020, 1, 1), 4, 3, 0, 6.0, 12.0),
            (2, date(2020, 1, 1), 1, 0, 0, 0.0, 5.0),
        ],
        costs.STATISTICS_SCHEMA,
    )
    assert_rows(
        costs.compute_cost_metrics(daily_stats, 1.0).select(
            "cpm", "cpc", "cpa", "roas"
        ),
        [(1500.0, 2.0, 99999.0, 2.0), (0.0, None, None, None)],
    )


def test_forecast_beats_rolling_mean_without_data_leakage(spark):
    rng = np.random.default_rng(8)
    records = [
        (
            ad,
            date(2020, 1, 1) + timedelta(day),
            int(rng.poisson(20 * ad)),
            int(rng.poisson(ad)),
            0,
            1.0,
            0.0,
        )
        for ad in range(1, 21)
        for day in range(50)
    ]
    predictions = (
        forecast.forecast_clicks_linear(
            create_small_dataframe(spark, records, costs.STATISTICS_SCHEMA)
        )
        .toPandas()
        .sort_values(["ad_id", "target_date"])
    )
    predictions["recent"] = predictions.groupby("ad_id")["target"].transform(
        lambda clicks: clicks.shift().rolling(7).mean()
    )
    test = predictions[predictions["split"] == "test"]
    r2_scores = {
        name: 1
        - ((test["target"] - test[name]) ** 2).mean() / test["target"].var(ddof=0)
        for name in ("predicted", "recent")
    }
    np.testing.assert_allclose(test["r2"], r2_scores["predicted"])
    assert r2_scores["predicted"] > r2_scores["recent"]

    last_day_changed = [
        (*row[:2], 999, 999, 9, 9.0, 9.0) if row[1] == records[-1][1] else row
        for row in records
    ]
    new_predictions = (
        forecast.forecast_clicks_linear(
            create_small_dataframe(spark, last_day_changed, costs.STATISTICS_SCHEMA)
        )
        .toPandas()
        .sort_values(["ad_id", "target_date"])
    )
    np.testing.assert_allclose(
        new_predictions["predicted"], predictions["predicted"], atol=1e-6
    )


def test_purchase_power_end_to_end(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    features = query_to_pandas(
        "FROM purchase_power_features", input_dir, "purchase_power_features"
    )
    targets = query_to_pandas(
        "FROM purchase_power_shift_labels WHERE stage = 'target'",
        input_dir,
        "purchase_power_shift_labels",
    )
    coefficients = model.purchase_power_train(
        spark, input_dir, str(tmp_path)
    ).toPandas()
    for label, group in features[features["stage"] == "train"].groupby("power_label"):
        inputs = (
            group.pivot(index="user_id", columns="feature", values="feature_value")
            .fillna(0)
            .sort_index()
        )
        outcomes = inputs.index.isin(
            targets.loc[
                (targets["item_label"] == label) | (targets["order_label"] == label),
                "user_id",
            ]
        )
        weight = max(1, (~outcomes).sum() // outcomes.sum())
        is_train = np.arange(1, len(inputs) + 1) % 5 > 0
        actual = coefficients[coefficients["power_label"] == label].set_index("feature")
        assert sorted(actual.index) == sorted(["intercept", *inputs]) and set(
            actual["positive_weight"]
        ) == {weight}
        optimum = fit_ridge_logistic(
            inputs.to_numpy()[is_train],
            outcomes[is_train],
            np.where(outcomes[is_train], weight, 1),
        )
        np.testing.assert_allclose(
            actual.loc[["intercept", *inputs], "coefficient"], optimum, atol=1e-5
        )

    # The input path does not exist, so the run must resume from its persisted stages.
    predictions = model.purchase_power_predict(
        spark, f"{tmp_path}/missing", str(tmp_path)
    )
    terms = features[features["stage"] == "predict"].merge(coefficients, "left")
    expected = [
        (
            *key,
            int(group["feature"].str.startswith("shift_").sum()),
            float((group["feature_value"] * group["coefficient"]).sum()),
        )
        for key, group in terms.groupby(["power_label", "user_id"])
    ]
    assert_rows(predictions, [(*row, row[-1] >= 3.5) for row in expected])
    assert sum(
        len(read_csv_output(folder)) for folder in tmp_path.rglob("*_2020-03.csv")
    ) == len(expected)


def test_purchase_power_run_requires_first_shard(spark):
    with pytest.raises(ValueError, match="needs a first shard"):
        model.purchase_power_run(spark, "unused", None, "", "20200229", "2020-03")
