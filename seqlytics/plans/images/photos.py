"""Decode product photos and resize them to square tensors."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.urls import url_path
from seqlytics.operators.bounded import (
    to_arrow_lists,
    to_numpy_matrix,
    create_small_dataframe,
)
from seqlytics.sources.files import read_parquet
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.png import decode_png

IMAGE_SIZE = 100

# Number of tensors per resize batch and per Parquet row group, which also bounds the batch size of later reads.
_PHOTO_BATCH_SIZE = 64


def _parse_photo_path(path_col: str) -> list[Column]:
    file_name, parent_dir = (
        F.element_at(F.split(url_path(path_col), "/"), i) for i in (-1, -2)
    )
    photo_id = F.coalesce(
        F.regexp_extract(file_name, r"^(-?\d+)[-_.]", 1).try_cast("bigint"),
        F.xxhash64(parent_dir, file_name),
    )
    return [
        photo_id.alias("photo_id"),
        file_name.alias("file_name"),
        parent_dir.try_cast("int").alias("category"),
    ]


def read_photos(spark: SparkSession, photo_dir: str) -> DataFrame:
    """Read photos from one directory per category ID into the ``product_photos`` schema.

    Photos in other directories are unlabelled. The photo ID is the numeric prefix of the file name, falling back to
    a hash of the directory and file name. Spark's scan skips empty files, so they are added from the file listing
    with null content.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(photo_dir)
    )
    scanned_df = files.select(*_parse_photo_path("_metadata.file_path"), "content")
    listed_df = create_small_dataframe(
        spark, [(path,) for path in files.inputFiles()], "path string"
    ).select(*_parse_photo_path("path"))
    return scanned_df.unionByName(
        listed_df.subtract(scanned_df.drop("content")), allowMissingColumns=True
    )


def compute_area_weights(
    start: float, end: float, length: int, side: int
) -> np.ndarray:
    """Return area-interpolation weights that resample an axis from ``start`` to ``end`` into ``side`` pixels.

    Entry (i, j) is the fraction of output pixel i covered by input pixel j.
    """
    edges = np.linspace(start, end, side + 1)
    return (
        np.diff(np.clip(edges[:, None] - np.arange(length), 0, 1), axis=0)
        * side
        / (end - start)
    )


def _resize_batches(
    side: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batch_size = _PHOTO_BATCH_SIZE
    for photos in (
        batch.slice(start, batch_size)
        for batch in batches
        for start in range(0, len(batch), batch_size)
    ):
        sizes = np.zeros((2, len(photos)), np.int32)
        tensors = np.zeros((len(photos), side * side * 3))
        for i, content in enumerate(photos["content"]):
            if (pixels := decode_png(content.as_py())) is not None:
                sizes[:, i] = pixels.shape[:2]
                row_weights, col_weights = (
                    compute_area_weights(0, length, length, side)
                    for length in pixels.shape[:2]
                )
                bgr_planes = [
                    row_weights @ pixels[..., channel] @ col_weights.T
                    for channel in (2, 1, 0)
                ]
                tensors[i] = np.dstack(bgr_planes).ravel() / 255
        readable_indices = pa.array(np.arange(len(photos)), mask=sizes[0] == 0)
        decoded = pa.record_batch(
            {"height": sizes[0], "width": sizes[1], "pixels": to_arrow_lists(tensors)}
        ).take(readable_indices)
        metadata = photos.drop_columns("content")
        yield pa.record_batch(
            metadata.columns + decoded.columns,
            metadata.column_names + decoded.column_names,
        )


def write_tensors(photos: DataFrame, out: Outputs, side: int = IMAGE_SIZE) -> DataFrame:
    """Write each photo's original size and ``pixels``, partitioned into 'labelled', 'unlabelled' and 'unreadable'.

    Photos are resized to a square by area averaging and flattened in row-major order as BGR values in [0, 1].
    """
    input_df = photos.select("photo_id", "file_name", "category", "content")
    schema = "photo_id bigint, file_name string, category int, height int, width int, pixels array<double>"
    partition_col = (
        F.when(F.isnull("height"), "unreadable")
        .when(F.isnull("category"), "unlabelled")
        .otherwise("labelled")
    )
    tensors = input_df.mapInArrow(partial(_resize_batches, side), schema).withColumn(
        "part", partition_col
    )
    path = out.path(f"photos_{side}x{side}")
    tensors.write.option(
        "parquet.block.row.count.limit", _PHOTO_BATCH_SIZE
    ).partitionBy("part").parquet(path)
    return read_parquet(out.spark, path, tensors.schema)


def to_image_array(pixels: pa.Array) -> np.ndarray:
    """Reshape a non-empty column of flattened tensors to (batch, height, width, channels)."""
    flat = to_numpy_matrix(pixels)
    return flat.reshape(len(flat), math.isqrt(flat.shape[1] // 3), -1, 3)


def describe_tensors(tensors: DataFrame) -> DataFrame:
    """Summarise each photo with its original size and its tensor's row means, column means and diagonal pixels."""
    summary_fields = ("row_means", "column_means", "diagonal")

    def summarise(pixels: pa.Array) -> pa.Array:
        images = to_image_array(pixels)
        summaries = (
            images.mean(axis=2),
            images.mean(axis=1),
            np.einsum("piic->pic", images),
        )
        offsets = np.arange(len(images) + 1, dtype=np.int32) * images.shape[1]
        list_arrays = [
            pa.ListArray.from_arrays(offsets, to_arrow_lists(summary.reshape(-1, 3)))
            for summary in summaries
        ]
        return pa.StructArray.from_arrays(list_arrays, summary_fields)

    photos = tensors.selectExpr(
        "photo_id",
        "category",
        "part != 'unreadable' AS readable",
        "height",
        "width",
        "pixels",
    )
    summary_col = F.arrow_udf(
        summarise, ", ".join(f"{name} array<array<double>>" for name in summary_fields)
    )("pixels")
    summary_df = (
        photos.filter("readable")
        .withColumn("pixels", summary_col)
        .select(*photos.columns[:-1], "pixels.*")
    )
    return summary_df.unionByName(
        photos.filter("NOT readable").drop("pixels"), allowMissingColumns=True
    )


def product_image_tensors(
    spark: SparkSession,
    photo_dir: str,
    out_dir: str | None = None,
    side: int = IMAGE_SIZE,
) -> DataFrame:
    """Write all photos as fixed-size square tensors with their labels for model training, and return a summary."""
    return describe_tensors(
        write_tensors(read_photos(spark, photo_dir), Outputs(spark, out_dir), side)
    )
