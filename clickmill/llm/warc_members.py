"""Scan a gzip WARC file for records from any byte offset. Each record is one gzip member."""

import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FORMAT = zlib.MAX_WBITS | 16

_CHUNK_BYTES = 1 << 14
# Deflate stores incompressible data verbatim, in blocks of at most this size.
_STORED_BLOCK_BYTES = 65_535
_HEADER_PATTERN = re.compile(rb"WARC/\d\.\d+\r\n(.*?\r\n)\r\n", re.DOTALL)
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})[ \t]*\r$", re.IGNORECASE | re.MULTILINE
)


class Member(NamedTuple):
    """A record at ``offset`` that spans ``length`` compressed bytes. For corrupt data, only ``offset`` is set."""

    offset: int
    length: int | None = None
    header: str | None = None
    block: bytes | None = None


class MemberScanner:
    """Reads byte ranges of a file so that each record belongs to exactly one split, for any split boundaries."""

    def __init__(self, file: BinaryIO, size: int):
        self.file = file
        self.size = size

    def members(self, start: int, end: int) -> Iterator[Member]:
        """Yield the records starting in ``[start, end)``, plus any following ones the next split cannot verify."""
        offset = self._first_trusted(start, end) if start else 0
        while (
            offset is not None
            and offset < self.size
            and not (offset >= end and self._is_trusted(offset))
        ):
            member = self._decode(offset)
            yield member or Member(offset)
            offset = (
                offset + member.length
                if member
                else self._first_trusted(offset + 1, end)
            )

    def _first_trusted(self, start: int, end: int) -> int | None:
        for chunk_start in range(start, end, _CHUNK_BYTES):
            self.file.seek(chunk_start)
            chunk = self.file.read(
                min(_CHUNK_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1
            )
            for candidate in re.finditer(GZIP_MAGIC, chunk):
                if self._is_trusted(chunk_start + candidate.start()):
                    return chunk_start + candidate.start()
        return None

    def _is_trusted(self, offset: int) -> bool:
        """Check that consecutive records decode from ``offset`` to EOF, or for more than one stored block's length.

        A payload may itself be an archive, whose members are stored verbatim and decode successfully.
        These false positives are rejected because their sequence ends with the enclosing stored block.
        """
        lookahead_end = min(offset + _STORED_BLOCK_BYTES + 1, self.size)
        while offset < lookahead_end and (member := self._decode(offset)):
            offset += member.length
        return offset >= lookahead_end

    def _decode(self, offset: int) -> Member | None:
        """Decode the record at ``offset``. Return None if its gzip data, checksum, WARC header or length is invalid."""
        self.file.seek(offset)
        inflater = zlib.decompressobj(GZIP_FORMAT)
        content = bytearray()
        try:
            while (
                not inflater.eof
                and b"WARC/".startswith(content[:5])
                and (chunk := self.file.read(_CHUNK_BYTES))
            ):
                content += inflater.decompress(chunk)
        except zlib.error:
            return None
        header = _HEADER_PATTERN.match(content) if inflater.eof else None
        length_match = header and _CONTENT_LENGTH_PATTERN.search(header[1])
        block_end = length_match and header.end() + int(length_match[1])
        if not length_match or block_end > len(content) or content[block_end:].strip():
            return None
        length = self.file.tell() - len(inflater.unused_data) - offset
        return Member(
            offset,
            length,
            header[1].decode(errors="replace"),
            bytes(content[header.end() : block_end]),
        )
