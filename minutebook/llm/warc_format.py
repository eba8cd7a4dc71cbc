"""Parse byte ranges of WARC files (ISO 28500), either uncompressed or with one gzip member per record."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

# Maximum size of a record header in an uncompressed file.
MAX_HEADER_BYTES = 1 << 20

_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_TRAILER = b"\r\n\r\n"
_HEADER_PATTERN = re.compile(
    rb"WARC/1\.[01]\r\n((?:(?:[^\s:]++:|[ \t])[^\r\n]*+\r\n){1,1000}+)\r\n"
)
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})[ \t]*\r$", re.IGNORECASE | re.MULTILINE
)
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_READ_BYTES = 1 << 13


class DamagedArchiveError(ValueError):
    """Raised when a file is truncated or corrupt, so its records do not run contiguously to the end."""


class Record(NamedTuple):
    """A parsed WARC record: header fields keyed by lowercase name, an optional HTTP header, and the payload."""

    fields: dict[str, str]
    http_header: str | None
    payload: bytes


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


class ArchiveRange:
    """Reader for records that start in the byte range ``[start, end)`` of an open file. They may extend past ``end``."""

    def __init__(self, file: pa.NativeFile, start: int, end: int) -> None:
        self._file, self._size = file, file.size()
        self._start, self._end = start, end
        self._compressed = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        self._buffer = file.read_at(end - start + MAX_HEADER_BYTES, start)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start and exclusive end offset of every byte sequence that looks like a complete record.

        Payloads can contain false positives; only candidates reachable from the start of the file are actual records.
        """
        magic = _GZIP_MAGIC if self._compressed else _MAGIC
        position = -1
        limit = self._end - self._start + len(magic) - 1
        while (position := self._buffer.find(magic, position + 1, limit)) >= 0:
            if next_offset := self._successor(self._start + position):
                yield self._start + position, next_offset

    def records(self, offset: int, next_offset: int) -> Iterator[Record]:
        """Yield the record at a candidate offset, or every record if its gzip member contains several."""
        data = self._read(offset, next_offset - offset)
        data = zlib.decompress(data, wbits=31) if self._compressed else data
        position = 0
        while position < len(data):
            header, block_end = _find_record_bounds(data, position, len(data))
            if not header or not data.startswith(_TRAILER, block_end):
                raise DamagedArchiveError(f"malformed record at byte {offset}")
            yield _parse_record(header[1], data[header.end() : block_end])
            position = block_end + len(_TRAILER)

    def _successor(self, offset: int) -> int | None:
        if self._compressed:
            return self._member_end(offset)
        position = offset - self._start
        header, block_end = _find_record_bounds(
            self._buffer, position, position + MAX_HEADER_BYTES
        )
        is_complete = (
            header and self._read(self._start + block_end, len(_TRAILER)) == _TRAILER
        )
        return self._start + block_end + len(_TRAILER) if is_complete else None

    def _member_end(self, offset: int) -> int | None:
        decompressor = zlib.decompressobj(wbits=31)
        prefix = b""
        while (
            not decompressor.eof
            and _MAGIC.startswith(prefix)
            and (data := self._read(offset, _READ_BYTES))
        ):
            try:
                prefix = (prefix + decompressor.decompress(data)[: len(_MAGIC)])[
                    : len(_MAGIC)
                ]
            except zlib.error:
                return None
            offset += len(data)
        return (
            offset - len(decompressor.unused_data)
            if decompressor.eof and prefix == _MAGIC
            else None
        )

    def _read(self, offset: int, size: int) -> bytes:
        position = offset - self._start
        size = min(size, self._size - offset)
        if size <= 0:
            return b""
        if position + size <= len(self._buffer):
            return self._buffer[position : position + size]
        return self._file.read_at(size, offset)


def _find_record_bounds(
    data: bytes, position: int, limit: int
) -> tuple[re.Match | None, int]:
    """Return the header match at ``position`` and its block's end offset, or ``(None, 0)`` if the header is invalid."""
    header = _HEADER_PATTERN.match(data, position, limit)
    length_match = header and _CONTENT_LENGTH_PATTERN.search(header[1])
    return (header, header.end() + int(length_match[1])) if length_match else (None, 0)


def _parse_record(header: bytes, block: bytes) -> Record:
    lines = _HEADER_FOLD_PATTERN.sub(" ", header.decode(errors="replace")).split(
        "\r\n"
    )[:-1]
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not fields.get("content-type", "").lower().startswith("application/http"):
        return Record(fields, None, block)
    http_header, *payload = _BLANK_LINE_PATTERN.split(block, maxsplit=1)
    return Record(fields, http_header.decode("latin-1"), b"".join(payload))
