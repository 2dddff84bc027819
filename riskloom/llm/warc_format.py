"""Serialize and parse WARC 1.1 (ISO 28500) records."""

import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

_LINE_END = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS_OFFSET = 16
_CONTROL_CHARACTERS = re.compile(r"[\x00-\x20\x7f]")
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_STATUS = re.compile(rb"HTTP/\S+ +(\d{3})")
_CHUNKED = re.compile(rb"\ntransfer-encoding:[^\n]*chunked", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"(?:\A|\r?\n)([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_NON_NULL_BYTE = re.compile(rb"[^\0]")
# Deflate's maximum compression ratio is about 1000:1, so a chunk expands to a few megabytes at most.
_DECOMPRESS_CHUNK_BYTES = 1 << 12


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or contains data that is not a valid WARC record."""


class WarcRecord(NamedTuple):
    """A WARC record: header values keyed by lowercase field name, and the content block."""

    fields: dict[str, list[str]]
    block: bytes

    def field(self, name: str) -> str | None:
        return self.fields.get(name, [None])[0]

    def message(self) -> tuple[bytes, int | None, bytes]:
        """Return the HTTP headers, status code and payload. A non-HTTP block is all payload."""
        if (
            not (self.field("content-type") or "")
            .lower()
            .startswith("application/http")
        ):
            return b"", None, self.block
        headers, *rest = _HEADER_END.split(self.block, maxsplit=1)
        status = _STATUS.match(headers)
        body = b"".join(rest)
        return (
            headers,
            status and int(status[1]),
            _decode_chunked(body) if _CHUNKED.search(headers) else body,
        )


def escape_uri(uri: str) -> str:
    """Percent-encode spaces and control characters, which would break a header line."""
    return _CONTROL_CHARACTERS.sub(lambda match: f"%{ord(match[0]):02X}", uri)


def serialize_fields(fields: Iterable[tuple[str, object]]) -> bytes:
    """Serialize fields as ``name: value`` lines, skipping ``None`` values."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields if value is not None
    ).encode()


def compress_record(
    fields: Iterable[tuple[str, object]], block: bytes, level: int
) -> bytes:
    """Compress a record as a separate gzip member so readers can seek to any record."""
    header = serialize_fields([*fields, ("Content-Length", len(block))])
    record = _LINE_END.join([b"WARC/1.1", header, block, _LINE_END])
    # Initializing zlib's default-sized tables would take longer than compressing a small record.
    window_bits = min(max(len(record).bit_length() + 1, 9), zlib.MAX_WBITS)
    compressor = zlib.compressobj(
        level, wbits=_GZIP_WBITS_OFFSET + window_bits, memLevel=window_bits - 7
    )
    return compressor.compress(record) + compressor.flush()


def parse_archive(content: bytes) -> Iterator[WarcRecord]:
    """Parse records from a plain or gzipped archive, decompressing incrementally."""
    return parse_stream(
        _decompress_members(content) if content.startswith(_GZIP_MAGIC) else [content]
    )


def parse_stream(pieces: Iterable[bytes]) -> Iterator[WarcRecord]:
    """Parse records from an uncompressed archive split into arbitrary byte chunks."""
    stream = io.BufferedReader(_ChunkReader(pieces), 1 << 16)
    for line in filter(None, map(bytes.strip, stream)):
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"A record starts with {line[:40]!r}.")
        fields = parse_fields(stream)
        length = fields.get("content-length", [""])[0]
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise CorruptArchiveError("A record's block is cut short or has no length.")
        yield WarcRecord(fields, block)


def parse_fields(lines: Iterable[bytes]) -> dict[str, list[str]]:
    """Parse ``name: value`` lines until an empty line. Indented lines continue the previous value."""
    fields: dict[str, list[str]] = {}
    values = [""]
    for line in lines:
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t":
            values[-1] += " " + text.strip(" \t")
        else:
            name, _, value = text.partition(":")
            values = fields.setdefault(name.lower(), [])
            values.append(value.strip(" \t"))
    return fields


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding if present. Some crawlers decode it but keep the header."""
    chunks, offset = [], 0
    while match := _CHUNK_SIZE.match(body, offset):
        if not (size := int(match[1], 16)):
            return b"".join(chunks)
        offset = min(match.end() + size, len(body))
        chunks.append(body[match.end() : offset])
    return body


def _decompress_members(content: bytes) -> Iterator[bytes]:
    """Decompress gzip members in order. The ``gzip`` module would copy a large buffer per member."""
    offset = 0
    while match := _NON_NULL_BYTE.search(content, offset):
        offset = match.start()
        decompressor = zlib.decompressobj(_GZIP_WBITS_OFFSET + zlib.MAX_WBITS)
        while not decompressor.eof:
            if not (chunk := content[offset : offset + _DECOMPRESS_CHUNK_BYTES]):
                raise CorruptArchiveError("A gzip member breaks off.")
            try:
                yield decompressor.decompress(chunk)
            except zlib.error as error:
                raise CorruptArchiveError(str(error)) from error
            offset += len(chunk) - len(decompressor.unused_data)


class _ChunkReader(io.RawIOBase):
    """A readable stream backed by an iterable of byte chunks."""

    def __init__(self, pieces: Iterable[bytes]):
        self._pieces = filter(None, pieces)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._rest or memoryview(next(self._pieces, b""))
        size = min(len(chunk), len(buffer))
        buffer[:size], self._rest = chunk[:size], chunk[size:]
        return size
