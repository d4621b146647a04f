"""Tests for WARC archives: byte-level checks using only the zstandard library, and write/read round trips."""

import base64
import hashlib
import io
import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard
from pyspark import TaskContext

from seqlytics.llm.queries import archive_round_trip
from seqlytics.llm.tables import SCHEMAS, read_corpus_table
from seqlytics.llm.warc import read_warc, resolve_revisits, write_warc
from seqlytics.llm.warc_records import read_frames
from seqlytics.operators.bounded import create_small_dataframe
from seqlytics.plans.statements import load_statement
from seqlytics.sources.outputs import Outputs
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import assert_matches_sql, data_dir, rows


def test_each_record_is_one_zstd_frame_and_dictionary_reduces_size(spark, tmp_path):
    pages_df = read_corpus_table(spark, data_dir("sf0.01"), "pages")
    manifest_df = write_warc(
        pages_df,
        str(tmp_path),
        captured_at=datetime(2020, 4, 1, tzinfo=UTC),
        archive_bytes=200_000,
    )
    records = read_warc(manifest_df).collect()
    assert manifest_df.count() > 1
    assert {row.page_id: row.payload.decode() for row in records} == dict(
        rows(pages_df.drop("url"))
    )

    size_without_dictionary = 0
    for row in records:
        assert (
            row.payload_digest
            == base64.b32encode(hashlib.sha1(row.payload).digest()).decode()
        )
        archive = Path(row.path.removeprefix("file:")).read_bytes()
        magic, dictionary_size = struct.unpack_from("<II", archive)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + dictionary_size])
        )
        frame = archive[row.offset : row.offset + row.length]
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(frame).dict_id
            == dictionary.dict_id()
            > 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert record.startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        ) and record.endswith(row.payload + b"\r\n\r\n")
        assert b"\r\nWARC-Date: 2020-04-01T00:00:00Z\r\n" in record
        size_without_dictionary += len(zstandard.compress(record, 6))
    assert sum(row.length for row in records) < 0.8 * size_without_dictionary

    with pytest.raises(ValueError, match="ends inside"):
        list(read_frames(io.BytesIO(archive[:-5])))


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 400_000)
    warc_like_text = "é\r\n\r\nWARC/1.1\r\n\0"
    input_rows = [
        (5, "a b\r\nX: y", warc_like_text),
        (-2, None, warc_like_text),
        (-2, None, warc_like_text),
        (None, "u", warc_like_text),
    ]
    input_rows += [(0, "u", None), (7, "u", ""), (8, "u", long_text)]
    pages_df = add_conflicting_columns(
        create_small_dataframe(spark, input_rows, SCHEMAS["pages"]),
        "payload",
        "original",
    )
    resolved_df = resolve_revisits(read_warc(write_warc(pages_df)))
    assert rows(
        resolved_df, "page_id", "record_type", "refers_to", "url", "payload"
    ) == [
        (None, "response", None, "u", warc_like_text.encode()),
        *[(-2, "response", None, "about:blank", warc_like_text.encode())] * 2,
        (0, "response", None, "u", b""),
        (5, "revisit", -2, "a%20b%0D%0AX:%20y", warc_like_text.encode()),
        (7, "revisit", 0, "u", b""),
        (8, "response", None, "u", long_text.encode()),
    ]
    nonempty_revisits_df = read_warc(write_warc(pages_df, min_revisit_bytes=1)).filter(
        "record_type = 'revisit'"
    )
    assert rows(nonempty_revisits_df, "page_id") == [(5,)]
    assert resolve_revisits(read_warc(write_warc(pages_df.limit(0)))).collect() == []


def test_task_retry_after_write_does_not_duplicate_records(spark, monkeypatch):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failure made up for the test")

    def flaky_table(self, name, manifest, original_table=Outputs.table):
        return original_table(
            self, name, manifest.mapInArrow(fail_first_attempt, manifest.schema)
        )

    monkeypatch.setattr(Outputs, "table", flaky_table)
    pages_df = create_small_dataframe(
        spark,
        [(page_id, "u", generate_text(page_id, 9)) for page_id in range(20)],
        SCHEMAS["pages"],
    )
    assert rows(read_warc(write_warc(pages_df)), "page_id") == [
        (page_id,) for page_id in range(20)
    ]


@pytest.mark.parametrize("name", [None, "archives"])
def test_writes_archives_to_shared_mount_on_cluster(spark, on_a_cluster, name):
    pages_df = create_small_dataframe(
        spark, [(1, "u", "same"), (2, "v", "same")], SCHEMAS["pages"]
    )
    resolved_df = resolve_revisits(
        read_warc(write_warc(pages_df, name and f"{on_a_cluster}/{name}"))
    )
    assert rows(resolved_df, "page_id", "refers_to", "payload") == [
        (1, None, b"same"),
        (2, 1, b"same"),
    ]


def test_rejects_output_directory_not_shared_with_executors(
    spark, without_the_mount, tmp_path
):
    with pytest.raises(ValueError, match="all executors share"):
        write_warc(
            create_small_dataframe(spark, [(1, "u", "")], SCHEMAS["pages"]),
            str(tmp_path),
        )


def test_query_matches_reference_sql(spark):
    tables_dir = data_dir("sf0.01")
    assert_matches_sql(
        archive_round_trip(spark, tables_dir),
        load_statement("archive_round_trip"),
        tables_dir,
    )
