"""Encode WARC records as gzip members and locate the members that start in a byte range of a file.

A reader that starts mid-file scans for the gzip magic bytes. A candidate is valid if it decompresses to
a WARC header and then to complete records with a correct checksum. This alone is not sufficient, because
a payload may itself be an archive, which gzip stores verbatim. However, stored blocks are limited to
64 KiB, so a longer contiguous run of members must be top-level. If the run is shorter, the reader
backtracks. Reading a file in splits therefore gives the same result as reading it sequentially.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS
MAX_STORED_BLOCK_BYTES = 65_535

WARC_VERSION = "WARC/1.1"
WARC_VERSION_PREFIX = b"WARC/"
BLANK_LINE = b"\r\n\r\n"

READ_BYTES = 1 << 20
INFLATE_BYTES = 1 << 13

# Members above this decompressed size are validated first, then streamed record by record in a second pass.
MAX_BUFFERED_BYTES = 8 << 20


class WarcRecord(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes


class GzipMember(NamedTuple):
    """The byte range ``[start, end)``. ``records`` can be iterated once and is empty for a corrupt range."""

    start: int
    end: int
    records: Iterable[WarcRecord]


def serialize_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is None."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line, joining folded lines and keeping the last value per name."""
    lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields = (line.partition(":") for line in lines[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Compress one record into a standalone gzip member."""
    record = (
        serialize_header(WARC_VERSION, {**fields, "Content-Length": len(block)})
        + block
        + BLANK_LINE
    )
    return zlib.compress(record, level, GZIP_WBITS)


class _MemberDecompressor:
    """Decompresses the gzip member at ``start`` in a single pass, buffering one record at a time.

    Raises ``zlib.error`` or ``ValueError`` at the first bytes that are not part of a valid record.
    """

    def __init__(self, read: Callable[[int, int], bytes], start: int):
        self.end, self.inflated = start, 0
        self._read = read
        self._inflater = zlib.decompressobj(GZIP_WBITS)
        self._data = bytearray()

    def records(self) -> Iterator[WarcRecord]:
        buffer = self._data
        while self._has(1):
            if not self._has(len(WARC_VERSION_PREFIX)) or not buffer.startswith(
                WARC_VERSION_PREFIX
            ):
                raise ValueError("no WARC header")
            header_end = self._head_end()
            fields = parse_header_fields(buffer[:header_end])
            block_start = header_end + len(BLANK_LINE)
            if (
                "warc-type" not in fields
                or not fields.get("content-length", "").isdecimal()
            ):
                raise ValueError("a header without type or length")
            block_end = block_start + int(fields["content-length"])
            if not self._has(block_end + len(BLANK_LINE)) or not buffer.startswith(
                BLANK_LINE, block_end
            ):
                raise ValueError("a block of another length than declared")
            block = bytes(memoryview(buffer)[block_start:block_end])
            del buffer[: block_end + len(BLANK_LINE)]
            yield WarcRecord(fields, block)

    def _head_end(self) -> int:
        search_start = 0
        while (header_end := self._data.find(BLANK_LINE, search_start)) < 0:
            search_start = len(self._data) - len(BLANK_LINE)
            if not self._has(len(self._data) + 1):
                raise ValueError("a header without an end")
        return header_end

    def _has(self, size: int) -> bool:
        """Decompress until ``size`` bytes are buffered. Return False if the member ends first."""
        while len(self._data) < size and not self._inflater.eof:
            if not (chunk := self._read(self.end, INFLATE_BYTES)):
                raise ValueError("a member that is cut short")
            decompressed = self._inflater.decompress(chunk)
            self._data += decompressed
            self.inflated += len(decompressed)
            self.end += len(chunk) - len(self._inflater.unused_data)
        return len(self._data) >= size


class MemberReader:
    """Reads members at any offset of an open file, buffering a read window plus one small member or record."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size = file, file.size()
        self._window, self._window_start = b"", 0

    def owned(self, start: int, end: int) -> Iterator[GzipMember]:
        """Yield the members that start in ``[start, end)``, along with any corrupt range following each."""
        offset = self._sure_start(start, end)
        report_corruption = start == 0
        while offset < self.size and (offset < end or report_corruption):
            member = self._first_member(offset, self.size if report_corruption else end)
            resume_offset = member.start if member else self.size
            if resume_offset > offset and report_corruption:
                yield GzipMember(offset, resume_offset, [])
            if member is None or member.start >= end:
                return
            if report_corruption := member.start >= start:
                yield member
            offset = member.end

    def _sure_start(self, start: int, end: int) -> int:
        """Find a sync point: an offset not inside any member, at or before the first member in the range."""
        lookback = 0
        while lookback < start:
            member = self._first_member(start - lookback, end)
            if member is None:
                return end
            if self._is_outermost(member):
                return member.start
            lookback = 2 * max(lookback, MAX_STORED_BLOCK_BYTES)
        return 0

    def _is_outermost(self, candidate: GzipMember) -> bool:
        member = candidate
        while (
            member
            and member.end < self.size
            and member.end - candidate.start <= MAX_STORED_BLOCK_BYTES
        ):
            member = self._member_at(member.end)
        return member is not None

    def _first_member(self, offset: int, end: int) -> GzipMember | None:
        while offset < min(end, self.size):
            magic_index = self._read(offset, INFLATE_BYTES).find(GZIP_MAGIC)
            if magic_index < 0:
                offset += INFLATE_BYTES - len(GZIP_MAGIC) + 1
            elif offset + magic_index < end and (
                member := self._member_at(offset + magic_index)
            ):
                return member
            else:
                offset += magic_index + 1
        return None

    def _member_at(self, start: int) -> GzipMember | None:
        decompressor = _MemberDecompressor(self._read, start)
        buffered_records = []
        try:
            for record in decompressor.records():
                if decompressor.inflated <= MAX_BUFFERED_BYTES:
                    buffered_records.append(record)
        except (zlib.error, ValueError):
            return None
        if decompressor.inflated > MAX_BUFFERED_BYTES:
            return GzipMember(
                start,
                decompressor.end,
                _MemberDecompressor(self._read, start).records(),
            )
        return (
            GzipMember(start, decompressor.end, buffered_records)
            if buffered_records
            else None
        )

    def _read(self, start: int, size: int) -> bytes:
        window_end = self._window_start + len(self._window)
        if start < self._window_start or min(start + size, self.size) > window_end:
            self._window = self.file.read_at(min(READ_BYTES, self.size - start), start)
            self._window_start = start
        return self._window[
            start - self._window_start : start - self._window_start + size
        ]
