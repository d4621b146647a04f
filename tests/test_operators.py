"""Tests for operators against pandas and NumPy references, using groups that span multiple partitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from seqlytics.operators import (
    distributions,
    joins,
    ordered,
    profile,
    sampling,
    sequences,
    timeseries,
)
from seqlytics.operators.bounded import collect_at_most, create_small_dataframe
from seqlytics.operators.ranking import top_k
from seqlytics.sources.workspace import materialize
from tests.support import assert_rows, rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def events(spark):
    """Return skewed events with one hot key, many null keys and long runs of null values."""
    rng = np.random.default_rng(1)
    keys = rng.choice(
        np.array(["hot", None, "a", "b"], object), 600, p=[0.6, 0.3, 0.05, 0.05]
    )
    records = [
        (
            key,
            time,
            int(rng.integers(100)) if time % 7 == 0 and not 150 < time < 450 else None,
        )
        for time, key in enumerate(keys)
    ]
    return create_small_dataframe(spark, records, "key string, time int, value int")


def test_range_partitioned_scans_match_native_window_functions(events):
    groups = ordered.split_by_range(events, ["key"], ["time"])
    scanned = groups.add(
        number=ordered.row_number(),
        running=ordered.running_sum("value"),
        whole=ordered.group_sum("value"),
        before=ordered.lag("value"),
        after=ordered.lead("value"),
        last=ordered.last_known("value"),
        next=ordered.next_known("value"),
    )
    key_window = Window.partitionBy("key")
    asc_window = key_window.orderBy("time")
    desc_window = key_window.orderBy(F.desc("time"))
    expected_df = events.select(
        "*",
        F.row_number().over(asc_window),
        F.sum(F.zeroifnull("value")).over(asc_window),
        F.sum("value").over(key_window),
        F.lag("value").over(asc_window),
        F.lead("value").over(asc_window),
        F.last("value", True).over(asc_window),
        F.last("value", True).over(desc_window),
    )
    assert rows(scanned.rows()) == rows(expected_df)
    assert groups.frame.groupBy("_slice").count().agg(F.max("count")).first()[0] < 120


def test_sessionize_splits_only_when_gap_exceeds_threshold(spark):
    steps_df = create_small_dataframe(
        spark, [(time,) for time in (0, 5, 15, 26, 27, 50)], "time int"
    )
    sessions_df = timeseries.sessionize(steps_df, [], "time", [], 10)
    assert rows(sessions_df, "step_no", "gap", "session_no") == [
        (1, 0, 0),
        (2, 5, 0),
        (3, 10, 0),
        (4, 11, 1),
        (5, 1, 1),
        (6, 23, 2),
    ]


def test_interpolation_crosses_partition_boundaries(events):
    keyed_df = events.where("key IS NOT NULL").withColumn("day", F.expr("time div 50"))
    filled = (
        timeseries.interpolate(keyed_df, ["key"], ["day", "time"], ["value"])
        .toPandas()
        .sort_values("time")
    )
    expected = (
        keyed_df.toPandas()
        .sort_values("time")
        .groupby("key")["value"]
        .transform(lambda values: values.interpolate())
    )
    np.testing.assert_allclose(filled["value"], expected)


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_matches_pandas(events, forward, strict):
    left_df = events.dropna(subset="key").drop("value")
    right_df = events.dropna()
    joined = (
        joins.asof_join(
            left_df, right_df, ["key"], "time", forward=forward, strict=strict
        )
        .toPandas()
        .sort_values("time")
    )
    direction = "forward" if forward else "backward"
    expected = pd.merge_asof(
        left_df.toPandas(),
        right_df.toPandas(),
        "time",
        by="key",
        direction=direction,
        allow_exact_matches=not strict,
    )
    np.testing.assert_array_equal(joined["value"], expected["value"])


def test_aggregate_since_previous_includes_start_and_excludes_end(spark):
    grid_df = create_small_dataframe(
        spark, [(100,), (200,), (201,), (300,)], "time int"
    )
    samples_df = create_small_dataframe(
        spark,
        [(50, 60), (99, 70), (100, 80), (150, 90), (200, 100), (300, 1)],
        "time int, rate int",
    )
    means_df = joins.aggregate_since_previous(
        grid_df, samples_df, [], "time", {"mean": F.avg("rate")}
    )
    assert_rows(means_df, [(100, 65.0), (200, 85.0), (201, 100.0), (300, None)])


def test_exact_quantiles_match_numpy(events):
    probabilities = {"least": 0, "low": 0.25, "odd": 0.63, "most": 1}
    groups = events.dropna().toPandas().groupby("key")["value"]
    expected = [
        (key, *np.quantile(values.astype(float), list(probabilities.values())).tolist())
        for key, values in groups
    ]
    assert_rows(
        distributions.exact_quantiles(
            events.dropna(subset="key"), ["key"], "value", probabilities
        ),
        expected,
    )


def test_top_share_and_top_rank_thresholds(spark):
    counts_df = distributions.cumulative_counts(
        create_small_dataframe(spark, [(5,), (3,), (1,), (1,)], "x int"), [], "x"
    )
    thresholds_df = counts_df.agg(
        distributions.top_share_threshold(50),
        distributions.top_share_threshold(20),
        distributions.top_rank_threshold(50),
        distributions.top_rank_threshold(25),
    )
    assert rows(thresholds_df) == [(1, 5, 5, None)]


def test_correlations_include_pairs_without_observations(spark):
    df = create_small_dataframe(
        spark,
        [(1.0, 6.0, 0.1, None), (2.0, 4.0, 0.1, None), (3.0, 2.0, 0.1, None)],
        "a double, b double, c double, d double",
    )
    expected = [
        ("a", "b", 3, -1.0),
        ("a", "c", 3, 0.0),
        ("b", "c", 3, 0.0),
        ("a", "d", 0, 0.0),
        ("b", "d", 0, 0.0),
        ("c", "d", 0, 0.0),
    ]
    assert_rows(distributions.pairwise_correlations(df, df.columns), expected)


def test_profile_includes_all_null_columns(spark):
    df = create_small_dataframe(
        spark,
        [(None, 1.004), (None, 1.0), (None, float("nan"))],
        "empty string, price double",
    )
    assert_rows(
        profile.profile_columns(df),
        [("empty", 1, 1.0, 0, None, 0), ("price", 1, 1 / 3, 1, "1.00", 2)],
    )
    assert_rows(profile.null_counts(df), [("empty", 3, 1.0), ("price", 0, 0.0)])


def test_stratified_split_has_exact_sizes_and_is_independent_of_partitioning(events):
    fractions = {"test": 0.3, "validation": 0.25}
    split_df = sampling.stratified_split(events, "time", ["key"], fractions, seed=3)
    for _, stratum in split_df.toPandas().groupby("key", dropna=False)["split"]:
        assert abs((stratum == "test").sum() - 0.3 * len(stratum)) <= 0.5
        assert (
            abs((stratum == "validation").sum() - 0.25 * (stratum != "test").sum())
            <= 0.5
        )
    assert rows(split_df) == rows(
        sampling.stratified_split(
            events.repartition(3), "time", ["key"], fractions, seed=3
        )
    )
    assert rows(split_df) != rows(
        sampling.stratified_split(events, "time", ["key"], fractions, seed=4)
    )


def test_results_are_deterministic_under_task_retries(events):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch.take(np.random.permutation(batch.num_rows))
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("loss made up for the test")

    def run_pipeline(df):
        split_df = sampling.stratified_split(df, "time", ["key"], {"test": 0.3})
        return rows(timeseries.sessionize(split_df, ["key"], "time", [], 2))

    assert run_pipeline(
        events.repartition(2).mapInArrow(fail_first_attempt, events.schema)
    ) == run_pipeline(events)


def test_top_k_applies_partial_limit_before_shuffle(spark, events, configure, capsys):
    top_df = top_k(events, ["key"], [F.desc("time")], 3)
    top_df.explain()
    assert "Partial" in capsys.readouterr().out
    expected = rows(top_df)
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": "2"})
    assert rows(top_k(events, ["key"], [F.desc("time")], 3)) == expected


def test_join_with_materialized_aggregate_uses_aqe_skew_join(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 100_000, numPartitions=8).withColumn(
        "user", F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id") % 1000)
    )
    joined_df = skewed_df.join(
        materialize(skewed_df.groupBy("user").agg(F.min("id").alias("first"))), "user"
    )
    result_df = joined_df.groupBy("user").agg(F.sum(F.col("id") - F.col("first")))
    result_df.collect()
    result_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_collect_at_most_raises_when_limit_is_exceeded(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_at_most(spark.range(3), 2, "rows")


def test_transition_rates_and_wide_format_export(spark):
    routes_df = create_small_dataframe(
        spark,
        [(list("AAB"), 1), (list("ABB"), 1), ([], 1)],
        "states array<string>, weight int",
    )
    assert_rows(
        sequences.transition_rates(sequences.extract_transitions(routes_df)),
        [("A", "A", 1, 1 / 3), ("A", "B", 2, 2 / 3), ("B", "B", 1, 1.0)],
    )
    wide_df = sequences.states_to_wide_format(routes_df.drop("weight"), 3, "step")
    assert_rows(wide_df, [("A", "A", "B"), ("A", "B", "B"), (None, None, None)])
