"""Encode WARC records as gzip members, and find record boundaries from an arbitrary byte offset in a file."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

# The gzip magic number followed by the deflate method byte, and the zlib ``wbits`` value for the gzip format.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS

# Maximum size of a stored (uncompressed) deflate block.
_MAX_STORED_BLOCK_BYTES = 0xFFFF

_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13
_BLANK_LINE = b"\r\n\r\n"
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")


class WarcRecord(NamedTuple):
    offset: int
    end: int
    headers: dict[str, str]
    payload: bytes


def build_gzip_member(
    headers: Mapping[str, object], block: bytes, level: int = 5
) -> bytes:
    fields = (
        f"{name}: {value}"
        for name, value in {**headers, "Content-Length": len(block)}.items()
    )
    header_bytes = "\r\n".join(["WARC/1.1", *fields]).encode()
    return zlib.compress(
        b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WBITS
    )


class WarcReader:
    """Buffered record reader for an open ``.warc.gz`` file."""

    def __init__(self, file: pa.NativeFile, name: str) -> None:
        self.file = file
        self.name = name
        self.size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, stop: int) -> Iterator[WarcRecord]:
        """Yield the records that start within a byte range; the last one may extend beyond it.

        The boundary after the last record is also validated. If the next split would not accept a record
        there, the file is corrupt, and this raises an error rather than silently dropping records.
        """
        stop = min(stop, self.size)
        offset = (
            next(filter(self._begins_record, self._candidates(start, stop)), None)
            if start
            else 0
        )
        if offset is None:
            return
        while offset < stop and (record := self._record_at(offset)):
            yield record
            offset = record.end
        if not self._begins_record(offset):
            raise OSError(f"{self.name} is damaged at or shortly after byte {offset}")

    def _candidates(self, start: int, stop: int) -> Iterator[int]:
        for chunk_start in range(start, stop, _INFLATE_BYTES):
            chunk = self._read(
                chunk_start,
                min(_INFLATE_BYTES, stop - chunk_start) + len(_GZIP_MAGIC) - 1,
            )
            yield from (
                chunk_start + match.start() for match in re.finditer(_GZIP_MAGIC, chunk)
            )

    def _begins_record(self, offset: int) -> bool:
        """Check whether consecutive valid members run from ``offset`` to EOF, or for longer than a stored block.

        One valid member is not sufficient: it may belong to an archive nested in another record's payload.
        """
        lookahead_end = min(self.size, offset + _MAX_STORED_BLOCK_BYTES + 1)
        while offset < lookahead_end and (record := self._record_at(offset)):
            offset = record.end
        return offset >= lookahead_end

    def _record_at(self, offset: int) -> WarcRecord | None:
        """Parse the gzip member at ``offset``, returning ``None`` if its checksum, header or length is invalid."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        end = offset
        while not decompressor.eof:
            chunk = self._read(end, _INFLATE_BYTES)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not b"WARC/".startswith(content[:5]):
                return None
            end += len(chunk) - len(decompressor.unused_data)

        header_bytes, _, body = bytes(content).partition(_BLANK_LINE)
        fields = (
            line.partition(":")
            for line in _HEADER_FOLD_PATTERN.sub(
                " ", header_bytes.decode(errors="replace")
            ).split("\r\n")[1:]
        )
        headers = {name.strip().lower(): value.strip() for name, _, value in fields}
        content_length = headers.get("content-length", "")
        if (
            not content_length.isdecimal()
            or len(body) < int(content_length)
            or body[int(content_length) :].strip(b"\r\n")
        ):
            return None
        block = body[: int(content_length)]
        is_http = headers.get("content-type", "").startswith("application/http")
        return WarcRecord(
            offset,
            end,
            headers,
            block[_HTTP_HEADER_END_PATTERN.search(block).end() :] if is_http else block,
        )

    def _read(self, offset: int, length: int) -> bytes:
        stop = min(offset + length, self.size)
        if offset < self._buffer_start or stop > self._buffer_start + len(self._buffer):
            self._buffer, self._buffer_start = (
                self.file.read_at(min(_READ_BYTES, self.size - offset), offset),
                offset,
            )
        return self._buffer[offset - self._buffer_start : stop - self._buffer_start]
