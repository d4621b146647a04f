"""Helpers for transferring bounded amounts of data between executors and the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_VALUES_PER_CHUNK = 2048


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows via Arrow, so Spark knows its size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(struct_type.names, r)) for r in rows],
            to_arrow_schema(struct_type),
        ),
        struct_type,
    )


def to_numpy_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length numeric lists to a float64 matrix."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return (
        combined.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(float, copy=False)
        .reshape(len(combined), -1)
    )


def to_arrow_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def sum_over_batches(
    df: DataFrame,
    partial_sum: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-shape arrays that ``partial_sum`` returns per record batch. Only the total is collected."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (partial_sum(batch) for batch in batches if batch.num_rows), np.zeros(shape)
        ).ravel()
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"position": nonzero_indices, "value": sums[nonzero_indices]}
        )

    partials = df.mapInArrow(sum_partition, "position bigint, value double")
    totals = partials.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(shape)
    result.flat[totals["position"].to_numpy()] = totals["value"].to_numpy()
    return result


def sum_in_chunks(
    df: DataFrame,
    partial_sum: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum large dense arrays like ``sum_over_batches``, but shuffle binary chunks instead of one row per value."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (partial_sum(batch) for batch in batches if batch.num_rows), np.zeros(shape)
        ).ravel()
        starts = (
            np.unique(np.flatnonzero(sums) // _VALUES_PER_CHUNK) * _VALUES_PER_CHUNK
        )
        chunks = [sums[start : start + _VALUES_PER_CHUNK].tobytes() for start in starts]
        yield pa.record_batch(
            {"start": starts, "numbers": pa.array(chunks, pa.binary())}
        )

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
            sums[chunk["start"]] = sums.get(chunk["start"], 0) + np.frombuffer(
                chunk["numbers"]
            )
        if sums:
            yield pa.record_batch(
                {
                    "start": list(sums),
                    "numbers": [total.tobytes() for total in sums.values()],
                }
            )

    schema = "start bigint, numbers binary"
    result = np.zeros(shape)
    totals = (
        df.mapInArrow(sum_partition, schema)
        .repartition("start")
        .mapInArrow(sum_chunks, schema)
    )
    for chunk in totals.toArrow().to_pylist():
        result.ravel()[chunk["start"] : chunk["start"] + _VALUES_PER_CHUNK] = (
            np.frombuffer(chunk["numbers"])
        )
    return result
