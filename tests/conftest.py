"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, SparkSession

from seqlytics.session import build_session, with_settings
from tests.awkward_tables import write_edge_case_tables
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("seqlytics-tests", "local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a data directory with nulls, duplicates, non-finite numbers, malformed strings and skewed keys."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir("sf0.01"), output_dir)
    return str(output_dir)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def on_a_cluster(spark, tmp_path_factory, monkeypatch) -> Iterator[Path]:
    """Patch the session to report a cluster master URL, and yield its mounted checkpoint directory."""
    checkpoint_dir = tmp_path_factory.mktemp("mount")
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster.invalid:7077")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with (
        with_settings(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ),
        with_settings(spark, {"spark.checkpoint.dir": checkpoint_dir.as_uri()}),
    ):
        yield checkpoint_dir


@pytest.fixture
def without_the_mount(on_a_cluster, monkeypatch) -> None:
    """Simulate executors without shared storage by deleting text files after the driver has listed them."""

    def read_then_delete(reader, path, original_read=DataFrameReader.text):
        df = original_read(reader, path)
        Path(path.removeprefix("file:")).unlink()
        return df

    monkeypatch.setattr(DataFrameReader, "text", read_then_delete)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE partition coalescing so that small shuffles span many partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
