"""Readers and writers for CSV, JSON, Parquet, text lines, word lists and word vectors.

Readers take an explicit schema instead of inferring one, so codes keep their leading zeros and no
input is scanned twice. Paths may be files, directories or glob patterns. Writers fail if the path
exists, unless asked to overwrite it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seqlytics.functions.parsing import once

Schema = StructType | str

# RFC 4180 quoting, preserving whitespace and microsecond precision.
CSV_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# A sentinel that never occurs in real data, so an unquoted empty field reads as null and "" as an empty string.
_NULL_MARKER = "\uffff\uffff"


def _save_mode(replace: bool) -> str:
    return "overwrite" if replace else "errorifexists"


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: Schema,
    *,
    header: bool = True,
    multiline: bool = False,
    **options,
) -> DataFrame:
    """Read CSV files. ``multiline`` allows newlines in quoted values, but makes files non-splittable across tasks."""
    options = {
        **CSV_DIALECT,
        "header": header,
        "multiLine": multiline,
        "nullValue": _NULL_MARKER,
        **options,
    }
    return spark.read.schema(schema).options(**options).csv(path)


def write_csv(
    df: DataFrame,
    path: str,
    *,
    header: bool = True,
    partition_by: Sequence[str] = (),
    replace: bool = False,
) -> None:
    """Write a directory of CSV part files that round-trip through ``read_csv``."""
    df.write.mode(_save_mode(replace)).partitionBy(*partition_by).options(
        **CSV_DIALECT, header=header
    ).csv(path)


def read_json(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read one JSON record per line."""
    return spark.read.schema(schema).json(path)


def write_json(df: DataFrame, path: str, *, replace: bool = False) -> None:
    """Write one JSON record per line, preserving nested arrays and structs."""
    df.write.mode(_save_mode(replace)).json(path)


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet table. The schema also applies to partition columns."""
    return spark.read.schema(schema).parquet(path)


def write_parquet(
    df: DataFrame, path: str, *, partition_by: Sequence[str] = (), replace: bool = False
) -> None:
    """Write a Parquet table."""
    df.write.mode(_save_mode(replace)).partitionBy(*partition_by).parquet(path)


def write_shards(df: DataFrame, path: str, partition_col: str) -> None:
    """Write a table partitioned by ``partition_col``, overwriting only the partitions present in ``df``.

    Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
    """
    writer = (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy(partition_col).parquet(path)


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read text files into the column ``line``."""
    return spark.read.text(path, lineSep=line_sep).withColumnRenamed("value", "line")


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a file with one word per line into the column ``word``, dropping blank lines and duplicates."""
    word = F.trim(F.replace("line", F.lit("\ufeff")))
    return (
        read_lines(spark, path)
        .select(word.alias("word"))
        .filter(F.col("word") != "")
        .distinct()
    )


def read_word_vectors(spark: SparkSession, path: str, vector_size: int) -> DataFrame:
    """Parse lines of a word and ``vector_size`` numbers into ``word`` and ``vector``, skipping malformed lines."""
    fields = read_lines(spark, path).select(
        once(F.split(F.trim("line"), r"\s+")).alias("fields")
    )
    values = once(F.slice("fields", 2, vector_size).try_cast("array<double>"))
    vectors = fields.filter(F.size("fields") == vector_size + 1).select(
        F.get("fields", 0).alias("word"), values.alias("vector")
    )
    return vectors.filter(F.size(F.array_compact("vector")) == vector_size)


def write_word_vectors(vectors: DataFrame, path: str) -> None:
    """Write ``word`` and ``vector`` in the text format that ``read_word_vectors`` loads."""
    values = F.col("vector").cast("array<double>").cast("array<string>")
    vectors.select(F.concat_ws(" ", "word", values)).write.text(path)
