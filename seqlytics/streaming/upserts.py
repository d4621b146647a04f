"""A keyed table on plain Parquet that supports micro-batch upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from seqlytics.operators.bounded import create_small_dataframe
from seqlytics.operators.ranking import first_per_group
from seqlytics.sources.workspace import exists, make_dir, glob_paths

DELETED_COLUMN = "deleted"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: each batch appends its changed rows, and reads return the latest row per key.

    Writes are idempotent, as a replayed batch overwrites the same partitions, and readers see only committed batches.
    If the schema has a ``deleted`` column, a row where it is true is a tombstone for its key. ``period`` is a SQL
    expression over the key columns that partitions the table so that ``since`` can prune partitions.

    Compaction is tiered: every ``fan_in`` batches are merged into one segment of their latest rows, as are every
    ``fan_in`` such segments, and so on. A read opens fewer than ``fan_in`` segments per tier, and a row is rewritten
    once per tier (by default, four times in a million batches). Old files are kept, so in-flight reads are unaffected.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    period: str = "0"
    fan_in: int = 16

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError("fan_in must be at least 2")

    @property
    def _compacted(self) -> str:
        return f"{self.path}/compacted"

    def _span(self, batch_id: int) -> int:
        """Return the number of batches covered by the compaction that ends at ``batch_id``, or 1 if none is due."""
        span = 1
        while (batch_id + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        return span

    def _is_compacted(self, batch_id: int) -> bool:
        return self._span(batch_id) > 1 and exists(
            self.spark, f"{self._compacted}/_finished/batch={batch_id}"
        )

    def _write(self, changes: DataFrame, base_path: str, batch_id: int) -> None:
        output_df = changes.selectExpr(
            *self.schema.names, f"{self.period} AS period", f"{batch_id} AS batch"
        )
        writer = output_df.hint("rebalance", "period").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").partitionBy("period", "batch").parquet(base_path)
        make_dir(self.spark, f"{base_path}/_finished/batch={batch_id}")

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        self._write(changes, self.path, batch_id)
        first_batch = batch_id + 1 - self._span(batch_id)
        if first_batch < batch_id and not self._is_compacted(batch_id):
            latest_df = self._newest(float("-inf"), first_batch, batch_id)
            # A tombstone must be retained as long as an earlier segment may contain its key.
            can_drop_tombstones = (
                first_batch == 0 and DELETED_COLUMN in self.schema.names
            )
            self._write(
                (
                    latest_df.filter(~F.col(DELETED_COLUMN))
                    if can_drop_tombstones
                    else latest_df
                ),
                self._compacted,
                batch_id,
            )

    def follow(self, aggregates: DataFrame) -> DataStreamWriter:
        """Return a writer that keeps the table in sync with a streaming aggregation grouped by the table's keys."""
        return aggregates.writeStream.outputMode("update").foreachBatch(self.upsert)

    def _numbered(self, prefix: str) -> dict[int, str]:
        return {
            int(path.rsplit("=", 1)[1]): path
            for path in glob_paths(self.spark, f"{prefix}=*")
        }

    def _parts(self, first_batch: int, last_batch: int) -> dict[str, list[int]]:
        """Return the batch IDs of the fewest committed segments covering the batch range, grouped by base path."""
        segments = {}
        while last_batch >= first_batch:
            is_compacted = self._is_compacted(last_batch)
            segments.setdefault(
                self._compacted if is_compacted else self.path, []
            ).append(last_batch)
            last_batch -= self._span(last_batch) if is_compacted else 1
        return segments

    def _newest(
        self, first_period: float, first_batch: int, last_batch: int
    ) -> DataFrame:
        """Return the latest row per key in the batch range, including tombstones."""
        schema = f"{self.schema.toNullable().toDDL()}, period bigint, batch bigint"
        scans = []
        for base_path, batch_ids in self._parts(first_batch, last_batch).items():
            period_paths = (
                path
                for period, path in self._numbered(f"{base_path}/period").items()
                if period >= first_period
            )
            batch_glob = f"batch={{{','.join(map(str, batch_ids))}}}"
            if batch_paths := [
                batch_path
                for path in period_paths
                for batch_path in glob_paths(self.spark, f"{path}/{batch_glob}")
            ]:
                scans.append(
                    self.spark.read.schema(schema)
                    .option("basePath", base_path)
                    .parquet(*batch_paths)
                )
        versions = reduce(
            DataFrame.union, scans or [create_small_dataframe(self.spark, [], schema)]
        )
        return first_per_group(versions, self.keys, [F.desc("batch")]).select(
            *self.schema.names
        )

    def since(self, first_period: float, before_batch: int) -> DataFrame:
        """Return a snapshot of the table just before ``before_batch``, pruning partitions before ``first_period``."""
        latest_df = self._newest(first_period, 0, before_batch - 1)
        return (
            latest_df.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)
            if DELETED_COLUMN in self.schema.names
            else latest_df
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.since(
            float("-inf"),
            max(self._numbered(f"{self.path}/_finished/batch"), default=-1) + 1,
        )
