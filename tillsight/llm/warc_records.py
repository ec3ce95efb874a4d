"""Serialise, parse and validate WARC records (ISO 28500), resynchronising after corrupt data."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

from tillsight.llm.shared_files import BufferedFileView

_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RESYNC_PATTERN = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_HEADER_END = re.compile(_DOUBLE_CRLF)
_HEADER_FIELD = re.compile(r"([\w-]+):[ \t]*(.*)", re.ASCII)
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_MAX_HEADER_BYTES = 1024 * 1024
_DECOMPRESS_CHUNK_BYTES = 16 * 1024
# Search chunks overlap by the length of a version line, the longest pattern, so no match is missed between chunks.
_SEARCHED_AT_ONCE, _VERSION_BYTES = 4 * 1024, 10


class Record(NamedTuple):
    """A validated record and its byte range in the file. Header field names are lowercase."""

    start: int
    stop: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP header, if it has one."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_DOUBLE_CRLF)[2] if is_http else self.block


class Gap(NamedTuple):
    """A byte range that contains no valid record, and the first validation failure within it."""

    start: int
    stop: int
    reason: str


class CorruptRecordError(Exception):
    """Raised when a record fails validation. The message is the reason code."""


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return "sha1:" + base64.b32encode(sha1).decode()


def format_record(fields: dict[str, object], block: bytes, compress: bool) -> bytes:
    """Serialise a record, optionally as one gzip member, adding its length and block digest and omitting None fields."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in all_fields.items()
                if value is not None
            ),
        ]
    )
    record = b"".join([header.encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF])
    return zlib.compress(record, level=1, wbits=_GZIP_WBITS) if compress else record


def scan_records(
    data: bytes | BufferedFileView,
    max_member_bytes: int,
    start: int = 0,
    stop: int | None = None,
) -> Iterator[Record | Gap]:
    """Yield the records and gaps of a plain or gzipped archive in file order.

    After a validation failure, scanning resumes at the next gzip member or version line that passes validation.
    Reading begins at ``start``. Any record or gap that begins before ``stop`` is read in full.
    """
    position = start
    gap = None
    stop = len(data) if stop is None else stop
    while position < (len(data) if gap else stop):
        try:
            if _starts_with_at(data, position, _GZIP_MAGIC):
                items = _read_gzip_member(data, position, max_member_bytes)
            else:
                items = [_read_record(data, position)]
        except CorruptRecordError as error:
            gap = gap or Gap(position, len(data), str(error))
            position = _find(_RESYNC_PATTERN, data, position + 1, len(data))
            continue
        if gap:
            yield gap._replace(stop=position)
        if position < stop:
            yield from items
        position, gap = items[-1].stop, None
    if gap:
        yield gap


def _starts_with_at(
    data: bytes | BufferedFileView, position: int, prefix: bytes
) -> bool:
    return data[position : position + len(prefix)] == prefix


def _find(
    pattern: re.Pattern, data: bytes | BufferedFileView, start: int, stop: int
) -> int:
    """Return the offset of the first match that begins in ``[start, stop)``, or ``stop`` if there is none."""
    for position in range(start, stop, _SEARCHED_AT_ONCE):
        if match := pattern.search(
            data[position : position + _SEARCHED_AT_ONCE + _VERSION_BYTES]
        ):
            return min(position + match.start(), stop)
    return stop


def _read_gzip_member(
    data: bytes | BufferedFileView, start: int, max_bytes: int
) -> list[Record | Gap]:
    """Return the records and gaps in a gzip member, each with the byte range of the whole member."""
    decompressor, content, position = (
        zlib.decompressobj(_GZIP_WBITS),
        bytearray(),
        start,
    )
    while not decompressor.eof:
        if not (compressed := data[position : position + _DECOMPRESS_CHUNK_BYTES]):
            raise CorruptRecordError("truncated_member")
        try:
            content += decompressor.decompress(compressed)
        except zlib.error as error:
            raise CorruptRecordError("corrupt_member") from error
        if len(content) > max_bytes:
            raise CorruptRecordError("oversized_member")
        position += len(compressed)
    stop = position - len(decompressor.unused_data)
    items = [
        item._replace(start=start, stop=stop)
        for item in scan_records(bytes(content), max_member_bytes=0)
    ]
    if not any(isinstance(item, Record) for item in items):
        raise CorruptRecordError(items[0].reason if items else "empty_member")
    return items


def _read_record(data: bytes | BufferedFileView, start: int) -> Record:
    if not _VERSION_LINE.match(data[start : start + _VERSION_BYTES]):
        raise CorruptRecordError("no_version_line")
    limit = min(start + _MAX_HEADER_BYTES, len(data))
    if (header_end := _find(_HEADER_END, data, start, limit)) == limit:
        raise CorruptRecordError("bad_header")
    fields = _parse_header_fields(
        data[start + _VERSION_BYTES : header_end].decode(errors="replace")
    )
    block_start = header_end + len(_DOUBLE_CRLF)
    block_end = block_start + int(fields["content-length"])
    if not _starts_with_at(data, block_end, _DOUBLE_CRLF):
        raise CorruptRecordError("wrong_length")
    block = data[block_start:block_end]
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise CorruptRecordError("wrong_digest")
    return Record(start, block_end + len(_DOUBLE_CRLF), fields, block)


def _parse_header_fields(header: str) -> dict[str, str]:
    """Parse and validate WARC header fields.

    Each required field must appear exactly once. A duplicate means a truncated header ran into the next record's.
    """
    matches = [
        _HEADER_FIELD.fullmatch(line)
        for line in re.sub(r"\r\n[ \t]+", " ", header).split("\r\n")
    ]
    names = [match[1].lower() for match in matches if match]
    if len(names) < len(matches) or any(
        names.count(name) != 1 for name in _REQUIRED_FIELDS
    ):
        raise CorruptRecordError("bad_header")
    fields = {name: match[2].rstrip(" \t") for name, match in zip(names, matches)}
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("bad_header")
    return fields


def _matches_digest(block: bytes, digest_field: str) -> bool:
    """Return whether the block matches a base32 or hex digest. Missing digests and unknown algorithms pass."""
    algorithm, _, expected = digest_field.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
