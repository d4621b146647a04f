"""Test file round trips and the handling of output and scratch directories."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml.classification import LogisticRegression

from seqlytics import cli
from seqlytics.ml.classifiers import to_feature_vector, fit_classifier
from seqlytics.plans.shop.log import shop_log_clean
from seqlytics.sources import files
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.workspace import (
    exists,
    materialize,
    materialize_all,
    release_materialized,
    create_scratch_dir,
    scratch_scope,
    get_shared_dir,
)
from tests.support import data_dir, read_csv_output, rows, table


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " a ",
        "a,b",
        '"',
        '""',
        "\\",
        'a\\"',
        "a\nb",
        "a\r\nb",
        "013",
        "#x",
        "é中",
    ]
    records = [
        {
            "text": text,
            "id": 2**63 - 1,
            "number": 0.1 + 0.2,
            "time": datetime(2019, 3, 10, 2, 30, 0, 1),
        }
        for text in texts
    ]
    original_df = table(
        spark, "text string, id bigint, number double, time timestamp_ntz", records
    )
    files.write_csv(original_df, f"{tmp_path}/all")
    assert rows(
        files.read_csv(spark, f"{tmp_path}/a*", original_df.schema, multiline=True)
    ) == rows(original_df)


def test_large_csv_file_is_split_across_tasks(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "20000"})
    (tmp_path / "large.csv").write_text(
        "id,text\n" + "".join(f'{i},"a, b"\n' for i in range(9000))
    )
    loaded_df = Outputs(spark).load_csv(
        "numbers", f"{tmp_path}/large.csv", "id int, text string"
    )
    assert len(loaded_df.inputFiles()) > 3 and rows(loaded_df) == [
        (i, "a, b") for i in range(9000)
    ]


def test_corrupt_records_and_invalid_timestamps_are_quarantined(spark, tmp_path):
    corrupt_line = "2019-10-01 00:00:00 UTC,view,1x,2,,b,abc,3,s"
    lines = [
        "header",
        '2019-10-01 00:00:00 UTC,view,1,2,,"two\nlines",9.5,3,s',
        corrupt_line,
        "never,view,4,2,,b,1,3,s",
    ]
    (tmp_path / "log.csv").write_text("\n".join(lines))
    cleaned_df = shop_log_clean(
        spark, f"{tmp_path}/log.csv", f"{tmp_path}/out", multiline=True
    )
    assert rows(cleaned_df, "product_id", "brand", "price") == [(1, "two\nlines", 9.5)]
    assert rows(spark.read.text(f"{tmp_path}/out/corrupt_events.txt")) == [
        (corrupt_line,)
    ]
    assert read_csv_output(tmp_path / "out/rejected_events.csv")[
        "product_id"
    ].tolist() == [4]
    assert read_csv_output(tmp_path / "out/clean_log.csv")["brand"].tolist() == [
        "two\nlines"
    ]


def test_model_scoring_works_after_csv_load_in_same_session(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("x,outcome\n0,0\n1,1\n")
    loaded_df = Outputs(spark).load_csv(
        "rows", f"{tmp_path}/rows.csv", "x double, outcome int"
    )
    examples_df = loaded_df.withColumn("features", to_feature_vector(["x"]))
    scored_df = fit_classifier(
        LogisticRegression(maxIter=2), examples_df, "outcome"
    ).score_positive(examples_df)
    assert [
        round(probability) for _, probability in rows(scored_df, "x", "probability")
    ] == [0, 1]


def test_write_shards_overwrites_only_matching_partitions(spark, tmp_path):
    schema = "id int, day string"
    path = f"{tmp_path}/log"
    files.write_shards(
        table(spark, schema, [{"id": 1, "day": "0101"}, {"id": 2, "day": "0102"}]),
        path,
        "day",
    )
    files.write_shards(table(spark, schema, [{"id": 3, "day": "0102"}]), path, "day")
    assert rows(files.read_parquet(spark, path, schema)) == [(1, "0101"), (3, "0102")]


def test_outputs_are_not_overwritten_by_default(spark, tmp_path):
    store = Outputs(spark, str(tmp_path))
    store.table("numbers", spark.range(2))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        store.table("numbers", spark.range(3))
    assert store.resume("numbers", "id bigint", pytest.fail).count() == 2
    assert store.table("numbers", spark.range(3), replace=True).count() == 3


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert rows(materialized_df) == [(0,), (1,), (2,)]


def test_materialize_writes_to_shared_mount_on_cluster(spark, on_a_cluster):
    materialized_df = materialize(spark.range(3))
    assert rows(materialized_df) == [(0,), (1,), (2,)] and all(
        str(on_a_cluster) in path for path in materialized_df.inputFiles()
    )
    release_materialized(materialized_df)
    assert list(on_a_cluster.iterdir()) == []


def test_cluster_rejects_dir_inaccessible_to_executors(spark, without_the_mount):
    with pytest.raises(RuntimeError, match="all executors share"):
        get_shared_dir(spark)


def test_cluster_requires_checkpoint_dir(spark, on_a_cluster):
    spark.conf.unset("spark.checkpoint.dir")
    with pytest.raises(RuntimeError, match="all executors share"):
        get_shared_dir(spark)


def test_scratch_paths_include_filesystem_scheme(spark):
    assert create_scratch_dir(spark).startswith("file:/")


def test_release_materialized_deletes_only_intermediate_results(spark, tmp_path):
    intermediate_df = materialize(spark.range(3))
    output_df = Outputs(spark, str(tmp_path)).table("kept", spark.range(3))
    path = intermediate_df.inputFiles()[0]
    release_materialized(intermediate_df, output_df)
    assert not exists(spark, path) and output_df.count() == 3


def test_cli_runs_job_with_parameters(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(
        [
            "mail_undersample",
            "--data-dir",
            data_dir("sf0.001"),
            "--ratio",
            "1",
            "--save",
            f"{tmp_path}/sample",
        ]
    )
    (_, unopened_count), (_, opened_count) = rows(
        spark.read.parquet(f"{tmp_path}/sample").groupBy("open_flag").count()
    )
    assert unopened_count == opened_count


def test_cli_requires_output_dir():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["ad_traffic_extract", "--data-dir", "tables"])


def test_load_csv_with_column_pruning_quarantines_rows_with_wrong_field_count(
    spark, tmp_path
):
    (tmp_path / "rows.csv").write_text(
        "a,b,c\n1,2,x\n2,junk,y\njunk,3,z\n4,5\n6,7,w,extra\n"
    )
    store = Outputs(spark)
    loaded_df = store.load_csv(
        "rows", f"{tmp_path}/rows.csv", "a int, b int, c string", ["c", "a"]
    )
    assert rows(loaded_df) == [("x", 1), ("y", 2)]
    assert rows(spark.read.text(store.path("corrupt_rows.txt"))) == [
        ("4,5",),
        ("6,7,w,extra",),
        ("junk,3,z",),
    ]


def test_scratch_scope_releases_only_its_own_intermediate_results(spark, tmp_path):
    def files_exist(paths: list[str]) -> set[bool]:
        return {exists(spark, path) for path in paths}

    preexisting_df = materialize(spark.range(3))
    with pytest.raises(ZeroDivisionError), scratch_scope(spark):
        with scratch_scope(spark):
            inner_paths = materialize(spark.range(3)).inputFiles()
        outer_paths = materialize_all(spark.range(3))[0].inputFiles()
        with ThreadPoolExecutor(1) as pool:
            other_thread_df = pool.submit(materialize, spark.range(3)).result()
        output_df = Outputs(spark, str(tmp_path)).table("kept", preexisting_df)
        assert files_exist(inner_paths) == {False} and files_exist(outer_paths) == {
            True
        }
        raise ZeroDivisionError
    assert files_exist(outer_paths) == {False}
    assert [
        df.count()
        for df in (preexisting_df, other_thread_df, output_df, materialize(output_df))
    ] == [3] * 4
