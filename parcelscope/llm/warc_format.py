"""Serialization and parsing of WARC records (ISO 28500), plain or one gzip member per record."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyarrow import NativeFile, fs

BLANK_LINE = b"\r\n\r\n"
WARC_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FORMAT = 31
PAGE_ID_FIELD = "WARC-Page-ID"

_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_FIELD_LINE = re.compile(rb"([\w-]+):[ \t]*(.*)\r\n|[ \t].*\r\n")
_READ_BYTES = 8 * 1024


@dataclass(frozen=True)
class Record:
    """A WARC record: header fields by lowercase name, content block and next record's offset."""

    fields: Mapping[str, str]
    block: bytes
    successor: int


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting fields whose value is None."""
    headers = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )


def open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


class ArchiveRange:
    """A byte range of an archive, buffered in memory. Records may extend past its end."""

    def __init__(self, file: NativeFile, start: int, end: int) -> None:
        self._file = file
        self._start = start
        self._end = end
        self._size = file.size()
        self._held = file.read_at(min(end + _READ_BYTES, self._size) - start, start)
        self._magic = (
            GZIP_MAGIC if file.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC else WARC_MAGIC
        )

    def candidates(self) -> dict[int, int]:
        """Map each offset in the range that parses as a record to the next record's offset."""
        offsets = (
            self._start + match.start()
            for match in re.finditer(re.escape(self._magic), self._held)
        )
        records = (
            (offset, self.record_at(offset, with_block=False))
            for offset in offsets
            if offset < self._end
        )
        return {offset: record.successor for offset, record in records if record}

    def record_at(self, offset: int, with_block: bool = True) -> Record | None:
        """Return the record at `offset`, or None if no complete record starts there."""
        if self._magic == WARC_MAGIC:
            return _parse_record(self._read, offset, with_block)
        decompressor = zlib.decompressobj(GZIP_FORMAT)
        parts = []
        try:
            while not decompressor.eof and (chunk := self._read(offset, _READ_BYTES)):
                parts.append(decompressor.decompress(chunk))
                offset += len(chunk) - len(decompressor.unused_data)
        except zlib.error:
            return None
        member = b"".join(parts)
        record = _parse_record(
            lambda start, size: member[start : start + size], 0, with_block
        )
        is_complete = decompressor.eof and record and record.successor == len(member)
        return Record(record.fields, record.block, offset) if is_complete else None

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._size - offset)
        if size <= 0:
            return b""
        if offset + size <= self._start + len(self._held):
            return self._held[offset - self._start : offset - self._start + size]
        return self._file.read_at(size, offset)


def _parse_record(
    read: Callable[[int, int], bytes], offset: int, with_block: bool
) -> Record | None:
    header, fields = read(offset, _READ_BYTES), {}
    if not (match := _VERSION_LINE.match(header)):
        return None
    position = match.end()
    while not header.startswith(b"\r\n", position):
        if match := _FIELD_LINE.match(header, position):
            if match[1]:
                fields[match[1].decode().lower()] = (
                    match[2].decode(errors="replace").rstrip()
                )
            position = match.end()
        elif header.find(b"\n", position) < 0 and (
            chunk := read(offset + len(header), len(header))
        ):
            header += chunk
        else:
            return None
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    start = offset + position + 2
    length = int(fields["content-length"])
    if read(start + length, len(BLANK_LINE)) != BLANK_LINE:
        return None
    block = read(start, length) if with_block else b""
    return Record(fields, block, start + length + len(BLANK_LINE))
