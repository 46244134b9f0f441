"""Record parsing for ARC (versions 1 and 2), and parsing and serialization for WARC (ISO 28500)."""

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from typing import BinaryIO

# ARC record header patterns by version. They allow the spaces that legacy crawlers left in URLs and content types.
_ARC_FIELDS = r"(?P<url>.+?) (?P<address>\S+) (?P<date>\d{12,17}) (?P<content_type>.+)"
_ARC_V2_FIELDS = r"(?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+) (?P<file_name>\S+)"
_ARC_HEADER_PATTERNS = {
    b"1": re.compile(rf"{_ARC_FIELDS} (?P<length>\d+)", re.ASCII),
    b"2": re.compile(rf"{_ARC_FIELDS} {_ARC_V2_FIELDS} (?P<length>\d+)", re.ASCII),
}

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_MAX_LINE_BYTES = 16 << 20
_READ_BYTES = 16 << 20


class CorruptArchiveError(ValueError):
    """Raised when an archive is malformed or truncated mid-record."""


@dataclass(frozen=True)
class RecordBlock:
    """A record's content block: either an HTTP response or raw content."""

    content: bytes

    @cached_property
    def http_headers(self) -> bytes:
        """The HTTP status line and headers, including the terminating blank line. Empty for non-HTTP content."""
        if not self.content.startswith(b"HTTP/"):
            return b""
        separator = _BLANK_LINE.search(self.content)
        return self.content[: separator.end()] if separator else self.content

    @cached_property
    def payload(self) -> bytes:
        return self.content[len(self.http_headers) :]


@dataclass(frozen=True)
class ArcRecord:
    """A parsed ARC record. ``date`` is in ISO 8601 format, as WARC requires."""

    url: str
    address: str
    date: str
    content_type: str
    block: RecordBlock


def sha256_label(content: bytes) -> str:
    """Return the SHA-256 digest in the ``algorithm:value`` format used by WARC headers."""
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield the records of an ARC file, starting with the ``filedesc`` record that declares the header version.

    Record boundaries come only from declared lengths, so content that resembles a header line is parsed correctly.
    """
    header_pattern = None
    while line := _next_line(stream):
        content = _read_exactly(stream, line.rpartition(" ")[2])
        if line.startswith("filedesc:"):
            header_pattern = _ARC_HEADER_PATTERNS.get(
                content.partition(b" ")[0], header_pattern
            )
        fields = header_pattern and header_pattern.fullmatch(line)
        if not fields:
            raise CorruptArchiveError(
                f"Not an ARC header line of a declared version: {line[:200]!r}"
            )
        url = re.sub(
            r"[\x00-\x20\x7F]", lambda match: f"%{ord(match[0]):02X}", fields["url"]
        )
        content_type = " ".join(fields["content_type"].split())
        yield ArcRecord(
            url,
            fields["address"],
            _to_iso_date(fields["date"]),
            content_type,
            RecordBlock(content),
        )


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], RecordBlock]]:
    """Yield ``(headers, block)`` for each record of a WARC file. Header names are lowercased."""
    while line := _next_line(stream):
        if not line.startswith("WARC/"):
            raise CorruptArchiveError(f"Not the start of a WARC record: {line[:200]!r}")
        headers = {}
        while field := stream.readline(_MAX_LINE_BYTES).strip():
            name, _, value = field.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip(" \t")
        yield headers, RecordBlock(
            _read_exactly(stream, headers.get("content-length", ""))
        )


def serialize_warc_record(headers: Mapping[str, str | None], content: bytes) -> bytes:
    """Serialize a WARC 1.1 record, omitting empty headers and adding the block digest and content length."""
    fields = {
        **headers,
        "WARC-Block-Digest": sha256_label(content),
        "Content-Length": str(len(content)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), content)


def _next_line(stream: BinaryIO) -> str:
    """Return the next non-blank line, or an empty string at EOF."""
    while (line := stream.readline(_MAX_LINE_BYTES)).isspace():
        continue
    return line.strip().decode(errors="replace")


def _read_exactly(stream: BinaryIO, declared_length: str) -> bytes:
    if not re.fullmatch(r"[0-9]{1,18}", declared_length):
        raise CorruptArchiveError(f"Not a length: {declared_length[:200]!r}")
    # Read in chunks so that a corrupt length can't trigger an allocation far larger than the file.
    chunks, remaining = [], int(declared_length)
    while remaining and (chunk := stream.read(min(remaining, _READ_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise CorruptArchiveError(
            f"A record of {declared_length} bytes lacks its last {remaining}"
        )
    return b"".join(chunks)


def _to_iso_date(digits: str) -> str:
    try:
        return f"{datetime.fromisoformat(f'{digits[:8]}T{digits[8:14]}').isoformat()}Z"
    except ValueError as error:
        raise CorruptArchiveError(f"Not a date: {digits}") from error
