"""Serialisation, parsing and file I/O for WARC/1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs

RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BUFFER_BYTES = 1 << 20
_BLANK_LINE = re.compile(rb"\r?\n\r?\n|\Z")
_FIELD = re.compile(r"^([^:\s]+):[ \t]*(.*?)\s*$", re.MULTILINE)


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32, following the WARC convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record_header(fields: Mapping[str, object], content_length: int) -> bytes:
    """Serialise a record's version line and header, omitting fields whose value is None."""
    fields = {**fields, "Content-Length": content_length}
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{''.join(lines)}\r\n".encode()


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a header into a dict keyed by lowercase field name."""
    return {
        name.lower(): value
        for name, value in _FIELD.findall(header.decode(errors="replace"))
    }


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its header (including the blank line) and payload."""
    end = _BLANK_LINE.search(block).end()
    return block[:end], block[end:]


def to_revisit_record(header: bytes, block: bytes, refers_to: str) -> bytes:
    """Convert a response record's header and block to a revisit record with no payload."""
    http_header, _ = split_http(block)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": refers_to,
    }
    excluded_fields = (b"warc-type:", b"content-length:", b"warc-block-digest:")
    retained_lines = [
        line
        for line in header.splitlines(True)[1:]
        if not line.lower().startswith(excluded_fields)
    ]
    header_prefix = format_record_header(revisit_fields, len(http_header)).removesuffix(
        b"\r\n"
    )
    return b"".join([header_prefix, *retained_lines, http_header])


def read_records(
    stream: BinaryIO,
) -> Iterator[tuple[bytes, dict[str, str], Iterator[bytes]]]:
    """Yield the header, fields and block chunks of each record in an uncompressed stream.

    Each block must be fully consumed before advancing to the next record.
    """
    while line := stream.readline(_BUFFER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a record, found {line[:40]!r}")
        lines = [line]
        while lines[-1].strip():
            lines.append(stream.readline())
        fields = parse_header_fields(header := b"".join(lines))
        if not fields.get("content-length", "").isdigit():
            raise ValueError("A record has no Content-Length")
        yield header, fields, _read_chunks(stream, int(fields["content-length"]))


def open_archive(path: str) -> BinaryIO:
    """Open a file for random-access reads on any filesystem that Arrow supports."""
    filesystem, resolved_path = _resolve_filesystem(path)
    return filesystem.open_input_file(resolved_path)


@contextmanager
def create_whole(path: str) -> Iterator[BinaryIO]:
    """Write a file atomically via a temporary file, so that task retries are safe."""
    filesystem, resolved_path = _resolve_filesystem(path)
    temp_path = f"{resolved_path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, resolved_path)


def _read_chunks(stream: BinaryIO, size: int) -> Iterator[bytes]:
    while size:
        if not (chunk := stream.read(min(size, _BUFFER_BYTES))):
            raise ValueError("The last record is cut short")
        size -= len(chunk)
        yield chunk


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-qualified path to an Arrow filesystem and path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
