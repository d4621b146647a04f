"""Read and write a job's named results in its output directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.sources import files
from seqlytics.sources.workspace import (
    is_write_committed,
    materialize,
    create_scratch_dir,
)

_CORRUPT_RECORD_COLUMN = "_corrupt_line"


class Outputs:
    """Store named results under ``out_dir``, or by default in a scratch directory deleted on application exit."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.root = str(out_dir).rstrip("/") if out_dir else create_scratch_dir(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a previous run has committed this result."""
        return is_write_committed(self.spark, self.path(name))

    def table(
        self,
        name: str,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        replace: bool = False,
    ) -> DataFrame:
        """Write a result as Parquet and return a DataFrame that reads it back."""
        files.write_parquet(
            df, self.path(name), partition_by=partition_by, replace=replace
        )
        return files.read_parquet(self.spark, self.path(name), df.schema).select(
            *df.columns
        )

    def resume(
        self, name: str, schema: files.Schema, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read a Parquet result, first computing and writing it unless a previous run has committed it."""
        if not self.has(name):
            files.write_parquet(compute(), self.path(name), replace=True)
        return files.read_parquet(self.spark, self.path(name), schema)

    def csv(self, name: str, df: DataFrame, **options) -> str:
        """Write a result as CSV part files to the directory ``<name>.csv`` and return its path."""
        path = self.path(f"{name}.csv")
        files.write_csv(df, path, **options)
        return path

    def json(self, name: str, df: DataFrame, **options) -> str:
        """Write a result as JSON Lines to the directory ``<name>.json`` and return its path."""
        path = self.path(f"{name}.json")
        files.write_json(df, path, **options)
        return path

    def read_csv(self, name: str, schema: files.Schema) -> DataFrame:
        """Read a result written by ``csv``. Each part file came from one task, so it need not be splittable."""
        return files.read_csv(
            self.spark,
            self.path(f"{name}.csv"),
            schema,
            multiline=True,
            mode="FAILFAST",
        )

    def resume_csv(
        self, name: str, schema: files.Schema, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read a CSV result, first computing and writing it unless a previous run has committed it."""
        if not self.has(f"{name}.csv"):
            self.csv(name, compute(), replace=True)
        return self.read_csv(name, schema)

    def load_csv(
        self,
        name: str,
        source: str | list[str],
        schema: str,
        columns: Sequence[str] = (),
        **options,
    ) -> DataFrame:
        """Parse and materialize external CSV files, quarantining malformed records in ``corrupt_<name>.txt``.

        If ``columns`` is given, only those are converted and stored. Records must still match the schema's field count.
        """
        options |= {
            "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
            "columnPruning": False,
        }
        records = files.read_csv(
            self.spark, source, f"{schema}, {_CORRUPT_RECORD_COLUMN} string", **options
        )
        parsed = materialize(
            records.select(*columns, _CORRUPT_RECORD_COLUMN) if columns else records
        )
        parsed.select(_CORRUPT_RECORD_COLUMN).dropna().write.text(
            self.path(f"corrupt_{name}.txt")
        )
        return parsed.filter(F.isnull(_CORRUPT_RECORD_COLUMN)).drop(
            _CORRUPT_RECORD_COLUMN
        )

    def export(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize a result, write it as CSV and return the materialized DataFrame."""
        materialized = materialize(df)
        self.csv(name, materialized)
        return materialized

    def publish(self, name: str, df: DataFrame, *, replace: bool = False) -> DataFrame:
        """Write a result as Parquet, export it as CSV and return a DataFrame that reads the Parquet table."""
        persisted = self.table(name, df, replace=replace)
        self.csv(name, persisted, replace=replace)
        return persisted
