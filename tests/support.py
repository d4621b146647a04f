"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seqlytics.operators.bounded import create_small_dataframe
from seqlytics.plans.statements import load_statement
from seqlytics.sources.tables import SCHEMAS


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def table(
    spark: SparkSession, name_or_schema: str, records: Iterable[dict], **defaults
) -> DataFrame:
    """Create a DataFrame from dicts. Columns missing from both the record and ``defaults`` are null."""
    schema = SCHEMAS.get(name_or_schema, name_or_schema)
    names = StructType.fromDDL(schema).names
    return create_small_dataframe(
        spark,
        [tuple(map((defaults | record).get, names)) for record in records],
        schema,
    )


def write_tables(spark: SparkSession, folder: Path, **records: Iterable[dict]) -> str:
    """Write each named table to ``folder`` as Parquet and return the folder path."""
    for name, table_records in records.items():
        table(spark, name, table_records).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def write_inbox_file(
    inbox: Path, table_name: str, records: list[dict], file_index: int
) -> None:
    """Write a Parquet file to a stream's input directory, setting its mtime so files are read in index order."""
    inbox.mkdir(exist_ok=True)
    path = inbox / f"{file_index}.parquet"
    pq.write_table(
        pa.Table.from_pylist(
            records, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )
    os.utime(path, (1_600_000_000 + file_index,) * 2)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot reorder rows."""

    def flatten(values) -> list:
        return [
            leaf
            for value in values
            for leaf in (
                flatten(value) if isinstance(value, (list, tuple)) else [value]
            )
        ]

    leaves = flatten(row)
    exact_key = [
        (
            value is not None,
            type(value).__name__,
            0 if value is None or isinstance(value, float) else value,
        )
        for value in leaves
    ]
    return exact_key, [round(value, 6) for value in leaves if isinstance(value, float)]


def same(actual, expected) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(same, actual, expected))
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    actual, expected = rows(df), sorted(expected, key=_row_sort_key)
    differences = [pair for pair in zip(actual, expected) if not same(*pair)]
    assert (
        not differences
    ), f"{len(differences)} of {len(actual)} rows differ, the first: {differences[0]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(statement: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the Parquet tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, statement: str, folder: str) -> None:
    columns, expected = run_sql(statement, folder)
    assert df.columns == columns, f"{df.columns} instead of {columns}"
    assert_rows(df, expected)


def query_to_pandas(query: str, folder: str, *cte_names: str) -> pd.DataFrame:
    """Return a DuckDB query result as a pandas DataFrame, with the library statements ``cte_names`` as CTEs."""
    ctes = ", ".join(f"{name} AS ({load_statement(name)})" for name in cte_names)
    columns, records = run_sql(f"WITH {ctes} {query}" if cte_names else query, folder)
    return pd.DataFrame(records, columns=columns)


def read_csv_output(folder: Path, **options) -> pd.DataFrame:
    """Read all CSV part files under ``folder`` into one pandas DataFrame."""
    return pd.concat(
        pd.read_csv(part_file, **options) for part_file in folder.rglob("part-*.csv")
    )


def roc_auc(actual: pd.Series, score: pd.Series) -> float:
    positives = (actual == 1).sum()
    negatives = (actual == 0).sum()
    return (score.rank()[actual == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def macro_recall(actual: pd.Series, predicted: pd.Series) -> float:
    return (actual == predicted).groupby(actual).mean().mean()


def fit_ridge_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Fit an L2-regularised logistic regression with damped Newton steps and return the intercept and coefficients."""
    design = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([0] + [1] * features.shape[1])
    beta = np.zeros(design.shape[1])
    for _ in range(80):
        probs = 1 / (1 + np.exp(-design @ beta))
        gradient = design.T @ (weights * (probs - labels)) + penalty @ beta
        beta -= (
            np.linalg.solve(
                (design.T * weights * probs * (1 - probs)) @ design + penalty, gradient
            )
            / 2
        )
    return beta
