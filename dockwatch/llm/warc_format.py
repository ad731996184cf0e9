"""Serialize and parse individual WARC 1.1 records and the HTTP responses they contain."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

CRLF = b"\r\n"
GZIP_MAGIC = b"\x1f\x8b"
SKIP_BYTES = 1 << 20

CONTROL_CHARACTERS = re.compile(r"[\x00-\x1f\x7f]")
END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\n]*)?\r?\n")
LINE_END = re.compile(rb"\r?\n")


class WarcFormatError(ValueError):
    """Raised for malformed WARC or HTTP data. The message is the status to report."""


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest conventionally used in WARC files."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null headers and percent-encoding header control characters."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    lines = [
        CONTROL_CHARACTERS.sub(lambda match: quote(match[0]), line) for line in lines
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), CRLF, CRLF, block, CRLF, CRLF])


def iter_records(
    archive: io.BufferedReader, max_bytes: int
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield `(headers, block)` for each record in a gzipped or uncompressed archive.

    Header names are lowercased. A block larger than `max_bytes` is skipped and yielded as None.
    """
    stream = (
        gzip.GzipFile(fileobj=archive)
        if archive.peek().startswith(GZIP_MAGIC)
        else archive
    )
    try:
        for line in stream:
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError("no record starts here")
            headers = _read_headers(stream)
            length = int(headers["content-length"])
            if length < 0:
                raise ValueError("a block cannot have a negative length")
            if length > max_bytes:
                _skip_bytes(stream, length)
                yield headers, None
            elif len(block := stream.read(length)) == length:
                yield headers, block
            else:
                raise EOFError
    except (
        EOFError,
        KeyError,
        OSError,
        OverflowError,
        ValueError,
        zlib.error,
    ) as error:
        raise WarcFormatError("damaged_archive") from error


def build_http_headers(chunked: bool, length: int) -> bytes:
    framing = "Transfer-Encoding: chunked" if chunked else f"Content-Length: {length}"
    lines = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", framing]
    return "\r\n".join(lines).encode() + CRLF + CRLF


def encode_chunked(payload: bytes, chunk_size: int) -> bytes:
    chunks = [
        payload[start : start + chunk_size]
        for start in range(0, len(payload), chunk_size)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding, ignoring chunk extensions and trailers."""
    chunks, offset = [], 0
    while size_match := CHUNK_SIZE.match(body, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if end > len(body) or not (terminator := LINE_END.match(body, end)):
            break
        chunks.append(body[size_match.end() : end])
        offset = terminator.end()
    raise WarcFormatError("bad_chunks")


def extract_http_payload(message: bytes) -> bytes:
    """Return the HTTP body with chunked transfer encoding removed and content encoding intact."""
    if not (separator := END_OF_HEADERS.search(message)):
        raise WarcFormatError("bad_http")
    body = message[separator.end() :]
    return (
        decode_chunked(body) if CHUNKED.search(message, 0, separator.start()) else body
    )


def _read_headers(stream: io.IOBase) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip()
    return headers


def _skip_bytes(stream: io.IOBase, length: int) -> None:
    while length:
        if not (skipped := stream.read(min(length, SKIP_BYTES))):
            raise EOFError
        length -= len(skipped)
