"""PCA whitening: project embeddings onto their leading principal components, each scaled to unit variance.

The covariance matrix is never formed. The distinct vectors are materialized once as packed blocks, and multiplying
the covariance by a few columns takes one pass over the blocks, each of which is centred before it is multiplied.
Memory use is therefore linear in the number of dimensions, on both the executors and the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.parsing import once
from seqlytics.llm.frames import stored
from seqlytics.llm.jacobi_davidson import SolverSettings, leading_eigenpairs
from seqlytics.operators.bounded import (
    to_arrow_lists,
    to_numpy_matrix,
    create_small_dataframe,
    sum_in_chunks,
)
from seqlytics.sources.files import read_parquet, write_parquet
from seqlytics.sources.workspace import release_materialized

_VALUES_PER_BLOCK = 1 << 16

# Each block is stored in the first of these dtypes that represents it losslessly.
_PACKED_DTYPES = ("<i1", "<i2", "<f4", "<f8")

_MODEL_SCHEMA = """
    count bigint, sums array<double>, components array<double>, variances array<double>, total_variance double,
    identity_error double"""


def is_valid_vector(vector: str) -> Column:
    """Check that a vector is non-empty and contains only finite numbers."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(all_finite & (F.array_size(vector) > 0), F.lit(False))


def quantize_vector(vector: str, resolution: int) -> Column:
    """Quantize each element to ``floor(x * resolution)``, or return null if the vector is invalid.

    After quantization, vectors that differ only by rounding noise count as duplicates, and their sums are exact.
    """
    return F.when(
        is_valid_vector(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * resolution)),
    )


def _pack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["vector"].value_lengths()
        for dim in lengths.unique().to_pylist():
            matrix = to_numpy_matrix(batch["vector"].filter(pc.equal(lengths, dim)))
            for block in np.array_split(
                matrix, min(len(matrix), -(-matrix.size // _VALUES_PER_BLOCK))
            ):
                with np.errstate(invalid="ignore", over="ignore"):
                    dtype = next(
                        dtype
                        for dtype in _PACKED_DTYPES
                        if np.array_equal(block.astype(dtype), block)
                    )
                row = {
                    "size": dim,
                    "rows": len(block),
                    "kind": dtype,
                    "numbers": block.astype(dtype).tobytes(),
                }
                yield pa.RecordBatch.from_pylist([row])


def _sum_over_blocks(
    blocks: DataFrame,
    block_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
        rows = (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch)))
        matrices = (
            np.frombuffer(row["numbers"], row["kind"]).reshape(row["rows"], -1)
            for row in rows
        )
        return sum(block_fn(matrix.astype(float)) for matrix in matrices)

    return sum_in_chunks(blocks, sum_batch, shape)


@dataclass(frozen=True)
class WhiteningModel:
    """A PCA whitening model fitted on ``count`` distinct vectors with per-dimension ``sums``.

    ``variances`` is in descending order. ``components`` has one unit column per variance, signed so that its
    largest-magnitude entry is positive. ``identity_error`` is the maximum absolute difference between the measured
    covariance of the whitened vectors and the identity matrix.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)

    def transform(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.count) @ (
            self.components / np.sqrt(self.variances)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new single-row Parquet table, so new vectors can be projected into the same space."""
        arrays = (
            array.ravel() for array in (self.sums, self.components, self.variances)
        )
        row = self.count, *arrays, self.total_variance, self.identity_error
        write_parquet(create_small_dataframe(spark, [row], _MODEL_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WhiteningModel:
        """Load a model written by ``save``. The round trip is bit-exact."""
        count, sums, flat_components, variances, *metrics = read_parquet(
            spark, path, _MODEL_SCHEMA
        ).first()
        components = np.reshape(flat_components, (len(sums), len(variances)))
        return cls(count, np.array(sums), components, np.array(variances), *metrics)


def fit_whitening(
    embeddings: DataFrame,
    num_components: int,
    vector: str = "embedding",
    settings: SolverSettings = SolverSettings(),
) -> WhiteningModel:
    """Fit the leading principal components of the distinct valid vectors to double precision, using Jacobi-Davidson.

    Vectors are deduplicated so that a heavily repeated one does not become a component. Vectors that are null, empty
    or contain null or non-finite elements are excluded, as are those without the most common length (ties go to the
    longer). Zero-variance directions yield no component, so empty input or a single vector yields none at all.
    For components with equal variances, any orthonormal basis may be returned. Other columns are ignored.
    """
    distinct_df = embeddings.select(F.col(vector).alias("vector")).distinct()
    valid_df = distinct_df.withColumn("vector", once(F.col("vector"))).filter(
        is_valid_vector("vector")
    )
    packed = stored(
        valid_df.mapInArrow(
            _pack_vectors, "size bigint, rows bigint, kind string, numbers binary"
        )
    )
    dim_counts = packed.groupBy("size").agg(F.sum("rows").alias("rows"))
    dim, count = dim_counts.orderBy(F.desc("rows"), F.desc("size")).first() or (0, 0)
    if not count:
        return WhiteningModel(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)

    blocks = packed.filter(F.col("size") == dim)
    sums = _sum_over_blocks(blocks, lambda block: block.sum(axis=0), (dim,))
    mean = sums / count

    def multiply_by_covariance(columns: np.ndarray) -> np.ndarray:
        def multiply_block(block: np.ndarray) -> np.ndarray:
            block -= mean
            return block.T @ (block @ columns)

        return _sum_over_blocks(blocks, multiply_block, columns.shape) / count

    variances, components, _ = leading_eigenpairs(
        multiply_by_covariance, dim, num_components, settings
    )
    components = components * np.sign(
        np.take_along_axis(components, np.abs(components).argmax(axis=0)[None], axis=0)
    )

    def compute_second_moments(block: np.ndarray) -> np.ndarray:
        block -= mean
        whitened = block @ (components / np.sqrt(variances))
        return np.append(whitened.T @ whitened, np.vdot(block, block))

    *covariance, total_variance = (
        _sum_over_blocks(blocks, compute_second_moments, (len(variances) ** 2 + 1,))
        / count
    )
    release_materialized(packed)
    identity_error = np.abs(covariance - np.eye(len(variances)).ravel()).max(initial=0)
    return WhiteningModel(
        count, sums, components, variances, float(total_variance), float(identity_error)
    )


def whiten(
    embeddings: DataFrame, model: WhiteningModel, vector: str = "embedding"
) -> DataFrame:
    """Add or overwrite ``whitened``, an array of each vector's scaled principal components.

    It is null for invalid vectors and those whose length does not match the model. All rows, including duplicates,
    and all other columns are preserved.
    """

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        if vectors.null_count == len(vectors):
            return pa.nulls(len(vectors), pa.list_(pa.float64()))
        not_null = vectors.is_valid().to_numpy(zero_copy_only=False)
        whitened = to_arrow_lists(model.transform(to_numpy_matrix(vectors.drop_null())))
        return whitened.take(pa.array(np.cumsum(not_null) - 1, mask=~not_null))

    is_compatible = is_valid_vector(vector) & (F.array_size(vector) == len(model.sums))
    return embeddings.withColumn(
        "whitened", project.asNondeterministic()(F.when(is_compatible, F.col(vector)))
    )
