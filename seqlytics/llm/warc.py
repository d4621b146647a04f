"""Read and write dictionary-compressed WARC archives (``.warc.zst``) of web pages."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seqlytics.llm import warc_records as records
from seqlytics.llm.frames import bounded_sample, aggregate_per_key, stored
from seqlytics.llm.texts import slice_text_batches
from seqlytics.llm.warc_records import Capture
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.workspace import is_shared_dir, qualify_path

_MANIFEST_SCHEMA = "path string, records bigint, bytes bigint"
_RECORDS_SCHEMA = """
    page_id bigint, url string, record_type string, record_id string, refers_to_id string, payload_digest string,
    payload_bytes bigint, payload binary, path string, offset bigint, length bigint"""

_BATCH_BYTES = 4 << 20


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _mark_duplicate_payloads(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``, the page with the smallest id and the same payload, or null if the row is not a duplicate.

    Only digests are aggregated. Payloads are joined back by page id, so a frequent payload does not cause skew.
    """
    digest = F.unhex(F.sha2("payload", 256))
    eligible = captures.where(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
    )
    digests = stored(eligible.select("page_id", "url", digest.alias("digest")))
    originals = aggregate_per_key(
        digests, "digest", F.min(F.struct("page_id", "url")).alias("original")
    )
    duplicates = digests.join(originals, "digest").where("page_id > original.page_id")
    revisits = stored(
        duplicates.select(
            F.col("page_id").alias("revisit_id"), "digest", "original"
        ).distinct()
    )
    is_revisit = (F.col("page_id") == F.col("revisit_id")) & (digest == F.col("digest"))
    return captures.join(revisits, is_revisit, "left").drop("revisit_id", "digest")


def _train_dictionary_from_sample(
    captures: DataFrame, date: str, sample_size: int, max_bytes: int, level: int
) -> bytes:
    sample = bounded_sample(captures, "page_id", sample_size).collect() or [
        (None, None, b"")
    ]
    sample_records = [
        records.build_record(Capture(page_id, url), bytes(payload), date)
        for page_id, url, payload in sample
    ]
    return records.train_dictionary(sample_records, max_bytes, level)


def _write_archive(
    uri: str, dictionary_frame: bytes, frames: Iterator[bytes], archive_bytes: int
) -> dict:
    """Write frames until the archive is full, via a temporary file so a failed task leaves no partial archive."""
    filesystem, path = _resolve_filesystem(uri)
    directory, filename = path.rsplit("/", 1)
    temp_path = f"{directory}/.{filename}.draft"
    num_records = 0
    filesystem.create_dir(directory)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        bytes_written = stream.write(dictionary_frame)
        for frame in frames:
            bytes_written, num_records = (
                bytes_written + stream.write(frame),
                num_records + 1,
            )
            if bytes_written >= archive_bytes:
                break
    filesystem.move(temp_path, path)
    return {"path": uri, "records": num_records, "bytes": bytes_written}


def write_warc(
    pages: DataFrame,
    out_dir: str | None = None,
    *,
    id_col: str = "page_id",
    url: str = "url",
    html: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    level: int = 6,
    dictionary_bytes: int = 112 << 10,
    sample_size: int = 1000,
    sample_bytes: int = 128 << 10,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per row under ``out_dir`` and return the manifest: ``path``, ``records`` and ``bytes``.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with
    the smallest integer id is written as a response and the others as revisits. A dictionary is trained on at most
    ``sample_size`` pages, each truncated to ``sample_bytes`` as in the Zstandard CLI, and stored in a skippable frame
    at the start of every archive. Each record is a separate frame, which allows random access by offset.

    Tasks stream their rows into archives of about ``archive_bytes``, with unique file names per task attempt. The
    manifest, stored in the same directory, lists only the archives of committed attempts, so use it rather than a
    directory listing. Raises an error if the directory already has a manifest or is not accessible to the executors.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and characters that are invalid in a header
    are percent-encoded. A row without an id is always a response. Duplicate rows produce duplicate records, other
    columns are ignored, and empty input produces no archives.
    """
    output_store = Outputs(pages.sparkSession, out_dir)
    output_uri = qualify_path(pages.sparkSession, output_store.root)
    if out_dir and not is_shared_dir(pages.sparkSession, output_uri):
        raise ValueError(
            "the archives must go to a file system that all executors share"
        )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.select(
        F.col(id_col).cast("bigint").alias("page_id"),
        F.make_valid_utf8(url).alias("url"),
        F.coalesce(F.col(html).cast("binary"), F.lit(b"")).alias("payload"),
    )
    truncated = captures.withColumn("payload", F.substring("payload", 1, sample_bytes))
    dictionary = _train_dictionary_from_sample(
        truncated, date, sample_size, dictionary_bytes, level
    )
    dictionary_frame = records.build_dictionary_frame(dictionary)

    def compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        compressor = records.create_record_compressor(dictionary, level)
        for row in chain.from_iterable(
            batch.to_pylist() for batch in slice_text_batches(batches, "payload")
        ):
            page = Capture(row["page_id"], row["url"])
            original = row["original"] and Capture(**row["original"])
            yield compressor.compress(
                records.build_record(page, row["payload"], date, original)
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = compress_records(batches)
        attempt_id = f"{TaskContext.get().partitionId():05}-{uuid.uuid4().hex[:12]}"
        for file_index, first_frame in enumerate(frames):
            uri = f"{output_uri}/part-{attempt_id}-{file_index:03}.warc.zst"
            yield pa.RecordBatch.from_pylist(
                [
                    _write_archive(
                        uri,
                        dictionary_frame,
                        chain([first_frame], frames),
                        archive_bytes,
                    )
                ]
            )

    return output_store.table(
        "manifest",
        _mark_duplicate_payloads(captures, min_revisit_bytes).mapInArrow(
            write_partition, _MANIFEST_SCHEMA
        ),
    )


def _record_to_row(record: bytes, with_payloads: bool) -> dict:
    fields, payload = records.parse_record(record)
    declared_digest = fields.get("warc-payload-digest", "")
    is_revisit = fields["warc-type"] == "revisit"
    digest = (
        declared_digest.removeprefix("sha1:")
        if is_revisit
        else records.sha1_base32(payload)
    )
    if declared_digest.startswith("sha1:") and declared_digest != f"sha1:{digest}":
        raise ValueError(
            f"the payload of record {fields['warc-record-id']} does not match its digest"
        )
    page_id = fields.get(records.PAGE_ID_FIELD.lower())
    return {
        "page_id": page_id and int(page_id),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_id": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": None if is_revisit else len(payload),
        "payload": payload if with_payloads and not is_revisit else None,
    }


def read_warc(manifest: DataFrame, *, with_payloads: bool = True) -> DataFrame:
    """Read the archives in the ``path`` column into one row per record, including its frame's offset and length.

    Digests are recomputed from the payloads, and a corrupt archive raises an error. Revisit records have no payload;
    use ``resolve_revisits`` to fill it in.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            filesystem, path = _resolve_filesystem(uri)
            with filesystem.open_input_stream(
                path, compression=None, buffer_size=1 << 20
            ) as archive:
                for offset, length, record in records.read_frames(archive):
                    rows.append(
                        _record_to_row(record, with_payloads)
                        | {"path": uri, "offset": offset, "length": length}
                    )
                    buffered_bytes += len(record)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        manifest.select("path")
        .repartitionByRange(max(1, manifest.count()), "path")
        .mapInArrow(read_partition, _RECORDS_SCHEMA)
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Fill in the payload of each revisit in the output of ``read_warc`` from the response it refers to.

    Adds ``refers_to``, that response's page id. It is null for other records and where the response is missing.
    """
    records_df = stored(records_df)
    original = F.first(F.struct("page_id", "payload_bytes", "payload")).alias(
        "original"
    )
    responses = aggregate_per_key(
        records_df.where("record_type = 'response'"), "record_id", original
    ).toDF("refers_to_id", "original")
    revisits = records_df.where("record_type = 'revisit'").join(
        responses, "refers_to_id", "left"
    )
    payload_columns = {
        name: F.col("original")[name] for name in ("payload_bytes", "payload")
    }
    resolved = revisits.withColumns(
        payload_columns | {"refers_to": F.col("original.page_id")}
    ).drop("original")
    return records_df.where("record_type != 'revisit'").unionByName(
        resolved, allowMissingColumns=True
    )
