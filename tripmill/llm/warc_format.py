"""Serialization and parsing of WARC records (ISO 28500) and their HTTP messages (RFC 9112)."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"
# Longer headers are treated as corrupt, e.g. from a file with its line breaks stripped.
MAX_HEADER_BYTES = 32 * 2**20
_READ_BYTES = 2**20

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")


def base32_sha1(payload: bytes) -> str:
    """Return the Base32 SHA-1 digest conventionally used in WARC, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header and its closing blank line, omitting fields set to None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record."""
    return (
        format_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + 2 * CRLF
    )


def _parse_fields(header: bytes) -> dict[str, str]:
    lines = _HEADER_FOLD.sub(" ", header.decode(errors="replace")).split("\n")
    fields = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in fields
        if colon
    }


def parse_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, with lowercased names, and its content block.

    Raises ``ValueError`` if the archive is malformed.
    """
    while line := archive.readline(_READ_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("no record begins here")
        fields = _parse_fields(_read_header(archive))
        length = fields.get("content-length", "")
        if not length.isdecimal():
            raise ValueError("a record has no length")
        yield fields, _read_block(archive, int(length))


def _read_header(archive: BinaryIO) -> bytes:
    header = bytearray()
    while (line := archive.readline(MAX_HEADER_BYTES - len(header))).strip(CRLF):
        header += line
    if not line.endswith(b"\n"):
        raise ValueError("a header does not end")
    return bytes(header)


def _read_block(archive: BinaryIO, length: int) -> bytes:
    """Read a block in chunks, so a corrupt length cannot allocate more than the file contains."""
    chunks = []
    while length and (chunk := archive.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise ValueError("a record is cut short")
    return b"".join(chunks)


def split_http(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split an HTTP response into header fields and body. Other input is returned as the body."""
    if not message.startswith(b"HTTP/"):
        return {}, message
    header, *body = _BLANK_LINE.split(message, maxsplit=1)
    return _parse_fields(header), b"".join(body)


def encode_chunks(payload: bytes, chunk_size: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_size]
        for start in range(0, len(payload), chunk_size)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunks(body: bytes) -> bytes | None:
    """Decode a chunked body, discarding extensions and trailers. Return None if it is malformed."""
    chunks, position = [], 0
    while header := _CHUNK_HEADER.match(body, position):
        chunk_size = int(header[1], 16)
        if chunk_size == 0:
            return b"".join(chunks)
        terminator = _LINE_END.match(body, min(header.end() + chunk_size, len(body)))
        if not terminator:
            break
        chunks.append(body[header.end() : terminator.start()])
        position = terminator.end()
    return None
