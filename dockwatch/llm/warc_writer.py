"""Write web pages as WARC archives, deduplicating payloads with revisit records."""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, sha2, struct

from dockwatch.folders import Folder
from dockwatch.llm.frames import broadcast_if_small
from dockwatch.llm.warc_format import (
    encode_chunked,
    build_http_headers,
    payload_digest,
    serialize_record,
)
from dockwatch.llm.workers import map_rows, to_utf8_bytes
from dockwatch.operators.joins import lookup_join

# The WARC profile URI for revisits whose payload is identical to another record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


@dataclass(frozen=True)
class WarcOptions:
    """Options for writing WARC archives.

    Responses larger than `segment_bytes` are split using continuation records. Setting
    `chunk_bytes` enables chunked transfer encoding. Payloads smaller than `min_revisit_bytes` are
    not deduplicated.
    """

    segment_bytes: int = 1 << 20
    chunk_bytes: int | None = None
    min_revisit_bytes: int = 0
    compression_level: int = 3
    captured_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))


class _Capture(NamedTuple):
    page_id: int | None
    url: str
    payload: bytes
    original_id: int | None
    original_url: str | None


def write_warc(pages: DataFrame, path: str, options: WarcOptions | None = None) -> None:
    """Write `page_id`, `url` and `html` to the new directory `path`, one `.warc.gz` per task.

    Among pages with identical payloads, the one with the largest id (then URL) is the response and
    the others are revisits that refer to it. The id is stored in the `WARC-Page-ID` header.

    Null html becomes an empty payload, a null URL becomes `about:blank`, and a null id is omitted
    and sorts lowest. Duplicate rows are all written, with the same record id. Other columns are
    ignored.
    """
    options = options or WarcOptions()
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        coalesce("url", lit("about:blank")).alias("url"),
        to_utf8_bytes("html").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    originals = broadcast_if_small(
        hashed_pages.filter(octet_length("payload") >= options.min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max(struct("page_id", "url")).alias("last"), count("*").alias("holders"))
        .filter("holders > 1")
        .selectExpr("digest", "last.page_id AS original_id", "last.url AS original_url")
    )
    captures = lookup_join(hashed_pages, originals, ["digest"]).select(
        *_Capture._fields
    )

    def to_gzip_members(partition: Iterator[tuple]) -> Iterator[tuple[bytes]]:
        for capture in partition:
            for record in _serialize_capture(_Capture(*capture), options):
                yield (_gzip_without_trailing_zero(record, options.compression_level),)

    # Spark's text writer commits files safely on any file system and passes bytes through. It
    # requires a line separator, so use the trailing zero byte stripped from each gzip member.
    members = map_rows(captures, to_gzip_members, "member binary").select(
        col("member").cast("string")
    )
    members.write.text(path, compression="none", lineSep="\0")
    for part_path in Folder(pages.sparkSession, path).glob("part-*.txt"):
        archive = Folder(
            pages.sparkSession, part_path.removesuffix(".txt") + ".warc.gz"
        )
        Folder(pages.sparkSession, part_path).rename(archive)


def _serialize_capture(capture: _Capture, options: WarcOptions) -> Iterator[bytes]:
    digest = payload_digest(capture.payload)
    record_id = _record_id(capture.page_id, capture.url, digest)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": f"{options.captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": capture.url,
    }
    payload_headers = {
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = build_http_headers(bool(options.chunk_bytes), len(capture.payload))

    original_key = capture.original_id, capture.original_url
    if capture.original_url is not None and original_key != (
        capture.page_id,
        capture.url,
    ):
        revisit_headers = {
            "WARC-Type": "revisit",
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(*original_key, digest),
            "WARC-Refers-To-Target-URI": capture.original_url,
        }
        yield serialize_record(
            headers | payload_headers | revisit_headers, http_headers
        )
        return

    size = options.segment_bytes
    payload = capture.payload
    block = http_headers + (
        encode_chunked(payload, options.chunk_bytes) if options.chunk_bytes else payload
    )
    first_segment_headers = {"WARC-Segment-Number": 1 if len(block) > size else None}
    yield serialize_record(
        headers | payload_headers | first_segment_headers, block[:size]
    )
    for segment_number, start in enumerate(range(size, len(block), size), start=2):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(record_id, segment_number),
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + size >= len(block) else None
            ),
        }
        yield serialize_record(
            headers | continuation_headers, block[start : start + size]
        )


def _record_id(*key_parts: object) -> str:
    """Return a deterministic record id, so task retries and revisits derive the same value."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _gzip_without_trailing_zero(record: bytes, level: int) -> bytes:
    """Gzip a record and strip the trailing zero byte, which the line separator restores.

    A gzip member ends with the most significant byte of its uncompressed size. If that byte is
    nonzero, an empty member is appended first.
    """
    member = gzip.compress(record, level, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
