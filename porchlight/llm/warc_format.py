"""Streaming serialization and parsing of WARC 1.1 records (ISO 28500) in chunks of bounded size."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Any, BinaryIO

from porchlight.errors import SchemaError

DIGEST_LABEL = "sha256:"

# Maps column names to WARC header fields. Page-ID is an extension specific to this library.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "declared_digest": "WARC-Payload-Digest",
    "refers_to_record": "WARC-Refers-To",
    "page_id": "Page-ID",
}

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 2**24
_GZIP_WBITS = 31


class RecordWriter:
    """Writes ordered chunk rows as WARC records, with one gzip member per record."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file

    def write(self, chunk: Mapping[str, Any]) -> None:
        if chunk["chunk_no"] == 0:
            self._member = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WBITS)
            self._file.write(self._member.compress(_build_record_header(chunk)))
        self._file.write(self._member.compress(chunk["data"]))
        if chunk["is_last"]:
            self._file.write(self._member.compress(_RECORD_END) + self._member.flush())


def read_chunks(file: BinaryIO, chunk_bytes: int) -> Iterator[dict[str, Any]]:
    """Yield each record's payload as chunk rows, with the payload's running length and digest."""
    while line := file.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise SchemaError(f"expected a WARC record, found {line[:40]!r}")
        header = _BoundedReader(file, _MAX_HEADER_BYTES).header()
        if not header.get("content-length", "").isdecimal():
            raise SchemaError(
                f"record {header.get('warc-record-id')} has no valid Content-Length"
            )
        block = _BoundedReader(file, int(header["content-length"]))
        if header.get("content-type", "").startswith("application/http"):
            block.header()
        record = {column: header.get(name.lower()) for column, name in FIELDS.items()}
        digest = hashlib.sha256()
        payload_bytes = block.remaining
        for chunk_no in range(max(1, -(-payload_bytes // chunk_bytes))):
            digest.update(data := block.read(chunk_bytes))
            progress = {
                "bytes_so_far": payload_bytes - block.remaining,
                "digest_so_far": digest.hexdigest(),
            }
            yield {
                **record,
                **progress,
                "chunk_no": chunk_no,
                "is_last": block.remaining == 0,
                "data": data,
            }


@dataclass
class _BoundedReader:
    """Reads up to `remaining` bytes from a file, raising `SchemaError` on unexpected EOF."""

    file: BinaryIO
    remaining: int

    def read(self, size: int) -> bytes:
        size = min(size, self.remaining)
        return self._counted(self.file.read(size), at_least=size)

    def header(self) -> dict[str, str]:
        """Parse `name: value` lines up to the next empty line, lowercasing names and joining continuation lines."""
        fields, name = {"": ""}, ""
        while self.remaining and (line := self._line()):
            if line[0] in " \t":
                fields[name] = f"{fields[name]} {line.strip()}".strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        return fields

    def _line(self) -> str:
        line = self._counted(
            self.file.readline(min(self.remaining, _MAX_HEADER_BYTES)), at_least=1
        )
        return line.decode(errors="replace").rstrip("\r\n")

    def _counted(self, data: bytes, at_least: int) -> bytes:
        if len(data) < at_least:
            raise SchemaError("the archive ends inside a record")
        self.remaining -= len(data)
        return data


def _build_record_header(record: Mapping[str, Any]) -> bytes:
    """Serialize the WARC and HTTP headers. A revisit has the original response's HTTP header but no payload."""
    http_header = _HTTP_HEADER_TEMPLATE.format(record["payload_bytes"])
    is_revisit = record["record_type"] == "revisit"
    fields = {name: record[column] for column, name in FIELDS.items()} | {
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header)
        + (0 if is_revisit else record["payload_bytes"]),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n{http_header}".encode()
