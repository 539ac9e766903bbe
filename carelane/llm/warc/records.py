"""Find and parse records in a byte range of an uncompressed or multi-member gzip WARC file."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import takewhile
from typing import NamedTuple

from carelane.llm.warc.files import ByteRange

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = 16 + zlib.MAX_WBITS

_VERSION = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_HEADER = re.compile(rb"WARC/1\.\d\r\n(?:[^\r\n]+\r\n){1,256}\r\n")
_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\r\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
_CHUNK_BYTES = 1 << 13


class Record(NamedTuple):
    """A WARC header and its content block, split into optional ``http_header`` and ``payload``."""

    header: str
    http_header: str | None
    payload: bytes


def plain_candidates(stretch: ByteRange) -> Iterator[tuple[int, int]]:
    """Yield the start and declared end offsets of each candidate record starting in the range.

    Every record ends with a blank line, so a false match cannot extend into a real header.
    """
    data = _read_with_lookahead(stretch, _VERSION)
    if (last_start := data.rfind(_VERSION)) < 0:
        return
    while data.find(_BLANK_LINE, last_start) < 0:
        if not (
            chunk := stretch.between(
                len(data), 2 * len(data) - last_start + _CHUNK_BYTES
            )
        ):
            break
        data += chunk
    for header in _HEADER.finditer(data):
        if header.start() <= last_start and (end := _declared_record_end(header)):
            yield header.start(), end


def gzip_candidates(stretch: ByteRange) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each complete gzip member starting in the range."""
    for magic in re.finditer(GZIP_MAGIC, _read_with_lookahead(stretch, GZIP_MAGIC)):
        decompressor = zlib.decompressobj(GZIP_WINDOW)
        position = magic.start()
        try:
            while not decompressor.eof and (
                chunk := stretch.between(position, position + _CHUNK_BYTES)
            ):
                decompressor.decompress(chunk)
                position += len(chunk)
        except zlib.error:
            continue
        if decompressor.eof:
            yield magic.start(), position - len(decompressor.unused_data)


def iter_content_chunks(
    stretch: ByteRange, begin: int, end: int, is_compressed: bool
) -> Iterator[bytes]:
    """Stream the content in ``[begin, end)`` in bounded chunks, decompressing it if needed."""
    chunks = (
        stretch.between(offset, min(offset + _CHUNK_BYTES, end))
        for offset in range(begin, end, _CHUNK_BYTES)
    )
    chunks = takewhile(bool, chunks)
    return (
        map(zlib.decompressobj(GZIP_WINDOW).decompress, chunks)
        if is_compressed
        else chunks
    )


def parse_records(chunks: Iterable[bytes]) -> Iterator[Record]:
    """Parse records incrementally; raise ValueError on malformed, truncated or trailing data."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        while (header := _HEADER.match(buffer)) and 0 < (
            end := _declared_record_end(header)
        ) <= len(buffer):
            yield _record(header[0], bytes(buffer[header.end() : end]))
            del buffer[:end]
    if buffer:
        raise ValueError("no whole record")


def _record(header: bytes, block: bytes) -> Record:
    if not block.endswith(_BLANK_LINE):
        raise ValueError("the record does not end where its header says")
    http_header = None
    payload = block.removesuffix(_BLANK_LINE)
    if _HTTP_CONTENT_TYPE.search(header):
        raw_http_header, _, payload = payload.partition(_BLANK_LINE)
        http_header = raw_http_header.decode("latin-1")
    return Record(header.decode(errors="replace"), http_header, payload)


def _declared_record_end(header: re.Match) -> int:
    """Return the end offset implied by Content-Length, including the terminator; 0 if missing."""
    length_match = _LENGTH.search(header[0])
    return header.end() + int(length_match[1]) + len(_BLANK_LINE) if length_match else 0


def _read_with_lookahead(stretch: ByteRange, magic: bytes) -> bytes:
    """Read the range with just enough lookahead to match a ``magic`` starting at its last byte."""
    return stretch.between(0, stretch.size + len(magic) - 1)
