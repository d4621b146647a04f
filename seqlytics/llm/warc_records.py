"""Build and parse WARC 1.1 records, and archives that compress each record separately with a Zstandard dictionary."""

from __future__ import annotations

import base64
import hashlib
import string
import struct
import uuid
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import zstandard

# The magic number and layout of the skippable frame that holds an archive's dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER_FORMAT = "<II"

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
PAGE_ID_FIELD = "Page-ID"

_READ_CHUNK_BYTES = 1 << 15
_HEADER_TERMINATOR = b"\r\n\r\n"


class Capture(NamedTuple):
    """The page id and URL that identify a record. Either may be None."""

    page_id: int | None
    url: str | None

    def uri(self) -> str:
        return quote(self.url, safe=string.punctuation) if self.url else "about:blank"

    def record_id(self, payload_digest: str, date: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.page_id} {self.url} {payload_digest} {date}').urn}>"


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_record(
    page: Capture, payload: bytes, date: str, original: Capture | None = None
) -> bytes:
    """Build a response record or, given an ``original`` with the same payload, a revisit record that omits it."""
    digest = sha1_base32(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": page.uri(),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID_FIELD: page.page_id,
    }
    if original:
        fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = original.record_id(digest, date)
        fields["WARC-Refers-To-Target-URI"] = original.uri()
        fields["WARC-Refers-To-Date"] = date
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join(
        (b"WARC/1.1", header.encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR)
    )


def parse_record(record: bytes) -> tuple[Mapping[str, str], bytes]:
    """Parse a record into its header fields, keyed by lowercase name, and its payload. Raises if it is truncated."""
    header, _, rest = record.partition(_HEADER_TERMINATOR)
    version, *lines = header.decode().split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or rest[int(fields["content-length"]) :] != _HEADER_TERMINATOR
    ):
        raise ValueError("a frame does not hold exactly one WARC record")
    block = rest[: -len(_HEADER_TERMINATOR)]
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, block.partition(_HEADER_TERMINATOR)[2] if is_http else block


def train_dictionary(records: Sequence[bytes], size: int, level: int) -> bytes:
    """Train a dictionary on ``records``, capped at ``size`` bytes and a tenth of their size (the cap is >= 1 KiB)."""
    size = max(1024, min(size, sum(map(len, records)) // 10))
    # The trainer rejects very small sample sets, so repeat the records to get at least 16.
    samples = list(records) * -(-16 // len(records))
    return zstandard.train_dictionary(size, samples, k=512, d=8, level=level).as_bytes()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that starts an archive and holds the compressed dictionary."""
    content = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return (
        struct.pack(_SKIPPABLE_HEADER_FORMAT, DICTIONARY_MAGIC, len(content)) + content
    )


def create_record_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level, dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )


def read_frames(archive: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield (frame offset, frame length, record) for each record, holding only one record in memory at a time."""
    buffer = archive.read(struct.calcsize(_SKIPPABLE_HEADER_FORMAT))
    offset = 0
    dictionary = None
    if int.from_bytes(buffer[:4], "little") == DICTIONARY_MAGIC:
        content = archive.read(struct.unpack(_SKIPPABLE_HEADER_FORMAT, buffer)[1])
        is_compressed = content.startswith(zstandard.FRAME_HEADER)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content) if is_compressed else content
        )
        buffer, offset = b"", len(buffer) + len(content)

    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while buffer := buffer or archive.read(_READ_CHUNK_BYTES):
        frame_decoder = decompressor.decompressobj()
        chunks = [frame_decoder.decompress(buffer)]
        bytes_read = len(buffer)
        while not frame_decoder.eof:
            if not (buffer := archive.read(_READ_CHUNK_BYTES)):
                raise ValueError("the archive ends inside a record")
            chunks.append(frame_decoder.decompress(buffer))
            bytes_read += len(buffer)
        buffer = frame_decoder.unused_data
        yield offset, bytes_read - len(buffer), b"".join(chunks)
        offset += bytes_read - len(buffer)
