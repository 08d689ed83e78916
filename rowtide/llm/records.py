"""Record I/O for two web archive formats: ARC (versions 1 and 2) and its successor WARC (ISO 28500).

Both are streamed one record at a time, using each record's declared length.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from typing import BinaryIO, NamedTuple

from rowtide.llm import files

# ARC record header fields, keyed by format version.
ARC_FIELDS = {
    1: "URL IP-address Archive-date Content-type Archive-length".split(),
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length".split(),
}

# Old crawlers wrote spaces into URLs and content types, so parsing anchors on the fields that can't contain spaces.
_ARC_PREFIX_PATTERN = (
    r"(?P<url>\S.*?) (?P<ip>[0-9a-fA-F.:-]+) (?P<date>\d{8,14}) (?P<type>.*?)"
)
_ARC_HEADER_PATTERNS = {
    1: re.compile(rf"{_ARC_PREFIX_PATTERN} (?P<length>\d+)"),
    2: re.compile(
        rf"{_ARC_PREFIX_PATTERN} (?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+ (?P<length>\d+)"
    ),
}

_MAX_LINE_BYTES = 2**20
_READ_BYTES = 2**24
_HTTP_HEAD = re.compile(rb"HTTP/\d.*?\r?\n\r?\n", re.DOTALL)


class ArchiveError(ValueError):
    """Raised when an archive is corrupt. Reported offsets refer to the uncompressed bytes."""


class ArcRecord(NamedTuple):
    """A captured resource, or the file header record at offset 0."""

    offset: int
    version: int
    line: bytes
    fields: Mapping[str, str]
    date: datetime
    content: bytes


class WarcRecord(NamedTuple):
    """A WARC record's header fields, with lowercase names, and its content block."""

    offset: int
    fields: Mapping[str, str]
    block: bytes


class _Reader:
    """Reads lines and fixed-length blocks from a stream, tracking the current offset."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.offset = 0

    def line(self) -> bytes:
        line = self._stream.readline(_MAX_LINE_BYTES)
        self.offset += len(line)
        return line

    def next_start(self) -> tuple[int, bytes]:
        """Skip blank lines and return the next record's offset and first line, which is empty at EOF."""
        while (line := self.line()) in (b"\n", b"\r\n"):
            pass
        return self.offset - len(line), line

    def exactly(self, size: int) -> bytes:
        """Read exactly ``size`` bytes, in chunks so a corrupt length can't allocate more than the file contains."""
        chunks = []
        while size and (chunk := self._stream.read(min(size, _READ_BYTES))):
            chunks.append(chunk)
            self.offset += len(chunk)
            size -= len(chunk)
        if size:
            raise ArchiveError(
                f"the file ends at {self.offset}, {size} bytes short of a record's declared length"
            )
        return b"".join(chunks)


@contextmanager
def _open_archive(location: str) -> Iterator[_Reader]:
    """Open an archive, decompressing ``.gz`` files. Storage errors propagate unchanged so that Spark retries."""
    with files.open_file(location) as stream:
        is_gzipped = location.endswith(".gz")
        reader = _Reader(
            gzip.GzipFile(fileobj=stream, mode="rb")
            if is_gzipped
            else io.BufferedReader(stream)
        )
        try:
            yield reader
        except (EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ArchiveError(
                f"broken compression after {reader.offset}: {error}"
            ) from None


def read_arc(location: str) -> Iterator[ArcRecord]:
    """Read an ARC file, parsing all header lines according to the version declared in the first record's content."""
    version = None
    with _open_archive(location) as reader:
        while True:
            offset, line = reader.next_start()
            if not line:
                return
            header = line.rstrip(b"\r\n").decode("utf-8", "surrogateescape")
            length_field = line.split()[-1:]
            if (
                not length_field
                or not length_field[0].isdigit()
                or not (version or header.startswith("filedesc://"))
            ):
                raise ArchiveError(f"no ARC header line at {offset}")
            content = reader.exactly(int(length_field[0]))
            version = version or {b"1 ": 1, b"2 ": 2}.get(content[:2])
            if not version or not (
                parsed := _ARC_HEADER_PATTERNS[version].fullmatch(header)
            ):
                raise ArchiveError(f"no header line of a known ARC version at {offset}")
            yield ArcRecord(
                offset,
                version,
                line,
                parsed.groupdict(),
                _parse_arc_date(parsed["date"], offset),
                content,
            )


def _parse_arc_date(digits: str, offset: int) -> datetime:
    """Parse an ARC timestamp, zero-padding it because some files omit the seconds or the entire time."""
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:]:0<6}")
    except ValueError:
        raise ArchiveError(f"no valid date at {offset}") from None


def read_warc(location: str) -> Iterator[WarcRecord]:
    """Read a WARC file, verifying each block that has a base32 SHA-1 digest."""
    with _open_archive(location) as reader:
        while True:
            offset, line = reader.next_start()
            if not line:
                return
            if not line.startswith(b"WARC/1."):
                raise ArchiveError(f"no WARC record at {offset}")
            fields = parse_header_fields(
                b"".join(iter(lambda: reader.line() or b"\r\n", b"\r\n"))
            )
            if not fields.get("content-length", "").isdecimal():
                raise ArchiveError(f"no Content-Length at {offset}")
            block = reader.exactly(int(fields["content-length"]))
            expected_digest = fields.get("warc-block-digest", "")
            if re.fullmatch(
                "sha1:[A-Z2-7]{32}", expected_digest
            ) and expected_digest != digest(block):
                raise ArchiveError(f"the block at {offset} doesn't match its digest")
            yield WarcRecord(offset, fields, block)


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the ``name: value`` lines of a WARC or HTTP header, lowercasing names and joining folded lines."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode("utf-8", "replace")).split("\n")
    return {
        name.lower(): value.strip()
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    }


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its header and payload. A non-HTTP block is returned entirely as payload."""
    header_match = _HTTP_HEAD.match(block)
    return (
        (header_match[0], block[header_match.end() :]) if header_match else (b"", block)
    )


def digest(content: bytes) -> str:
    """Return the digest of ``content`` in the ``sha1:<base32>`` format used by WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_warc_member(
    fields: Mapping[str, str | None], block: bytes, level: int
) -> bytes:
    """Encode a record as a separate gzip member so that readers can seek to it. Empty fields are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    lines = [
        "WARC/1.1",
        *[f"{name}: {value}" for name, value in fields.items() if value],
        "",
        "",
    ]
    return gzip.compress(
        b"".join(["\r\n".join(lines).encode("utf-8", "replace"), block, b"\r\n\r\n"]),
        level,
        mtime=0,
    )
