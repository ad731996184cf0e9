"""Read WARC archives, reassembling segmented records across files."""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import chain, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length, struct

from dockwatch.checkpoints import checkpoint
from dockwatch.llm.file_streams import map_files
from dockwatch.llm.warc_format import (
    WarcFormatError,
    extract_http_payload,
    payload_digest,
    iter_records,
)
from dockwatch.llm.workers import map_rows
from dockwatch.operators.joins import lookup_join

OK = "ok"
SUFFIXES = (".warc", ".warc.gz")

HEADER_SCHEMA = (
    "record_id string, record_type string, url string, date string, page_id long, "
    "refers_to_record string, content_type string, stated_digest string"
)
SEGMENT_SCHEMA = f"origin string, number long, total_length long, block binary, archive string, {HEADER_SCHEMA}"
RECORD_SCHEMA = f"archive string, {HEADER_SCHEMA}, n_segments long, status string, payload binary, digest string"


class RecordHeader(NamedTuple):
    record_id: str | None = None
    record_type: str | None = None
    url: str | None = None
    date: str | None = None
    page_id: int | None = None
    refers_to_record: str | None = None
    content_type: str | None = None
    stated_digest: str | None = None


class Segment(NamedTuple):
    origin: str | None
    number: int | None
    total_length: int | None
    block: bytes | None
    archive: str
    head: RecordHeader


def read_warc(
    spark: SparkSession, path: str, max_record_bytes: int = 256 << 20
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files at `path`, returning one row per logical record.

    A row has the record's main headers, its `archive`, `n_segments`, `status`, the `payload` and
    its `payload_bytes` and base32 SHA-1 `payload_digest`. The payload of an HTTP message is its
    body without chunked encoding; a revisit has none. Files are streamed and can be any size.

    Corrupt data never fails the job. The payload is null, and `status` is not `ok` but one of:

    - `missing_segment`, `conflicting_segments` or `wrong_length`, for a segmented record;
    - `too_large`, for a record larger than `max_record_bytes`;
    - `bad_http` or `bad_chunks`, for a malformed HTTP message;
    - `damaged_archive`, in a separate row, if a file cannot be read to the end.

    Files are parsed twice so that only segments are shuffled, which is cheaper than persisting all
    payloads. Duplicate segments are dropped; unsegmented records are not deduplicated.
    """

    def read_unsegmented(
        archive_name: str, archive: io.BufferedReader
    ) -> Iterator[tuple]:
        try:
            for segment in _iter_segments(archive_name, archive, max_record_bytes):
                if segment.origin is None:
                    yield _assemble_record([segment], max_record_bytes)
        except WarcFormatError as error:
            yield archive_name, *RecordHeader(), 0, str(error), None, None

    def read_segments(archive_name: str, archive: io.BufferedReader) -> Iterator[tuple]:
        with suppress(WarcFormatError):  # Reported by read_unsegmented.
            for segment in _iter_segments(archive_name, archive, max_record_bytes):
                if segment.origin is not None:
                    yield *segment[:-1], *segment.head

    def reassemble_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        sorted_segments = (Segment(*row[:5], RecordHeader(*row[5:])) for row in rows)
        for _, record_segments in groupby(
            sorted_segments, lambda segment: segment.origin
        ):
            yield _assemble_record(record_segments, max_record_bytes)

    segments = map_files(spark, path, SUFFIXES, read_segments, SEGMENT_SCHEMA)
    segments_by_origin = (
        segments.groupBy(*segments.drop("archive").columns)
        .agg(F.min("archive").alias("archive"))
        .select(*segments.columns)
        .repartition("origin")
        .sortWithinPartitions("origin", "number", "archive")
    )
    records = map_files(spark, path, SUFFIXES, read_unsegmented, RECORD_SCHEMA).union(
        map_rows(segments_by_origin, reassemble_partition, RECORD_SCHEMA)
    )
    return records.withColumn(
        "payload_bytes", octet_length("payload").cast("long")
    ).withColumnRenamed("digest", "payload_digest")


def index_captures(records: DataFrame) -> DataFrame:
    """Return the distinct responses and revisits, without payloads.

    A revisit gets the `payload_bytes` and `payload_digest` of the response that it refers to, and
    that response's `page_id` as `refers_to`. All three are null if the response is missing.
    """
    lookup_cols = ["page_id", "payload_bytes", "payload_digest"]
    detail_cols = ["url", "n_segments", "status"]
    captures = checkpoint(
        records.filter(col("record_type").isin("response", "revisit"))
        .select(
            "record_id", "refers_to_record", "record_type", *lookup_cols, *detail_cols
        )
        .distinct()
    )
    responses = (
        captures.filter(col("record_type") == "response")
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(F.max(struct(*lookup_cols)).alias("original"))
    )
    is_revisit = col("record_type") == "revisit"
    resolved = lookup_join(captures.filter(is_revisit), responses, ["refers_to_record"])
    return resolved.unionByName(
        captures.filter(~is_revisit), allowMissingColumns=True
    ).select(
        "page_id",
        *[coalesce(name, f"original.{name}").alias(name) for name in lookup_cols[1:]],
        "record_type",
        col("original.page_id").alias("refers_to"),
        *detail_cols,
    )


def _iter_segments(
    archive_name: str, archive: io.BufferedReader, max_bytes: int
) -> Iterator[Segment]:
    """Yield each physical record as a segment. Unsegmented records have no origin."""
    for headers, block in iter_records(archive, max_bytes):
        record_header = RecordHeader(
            *map(
                headers.get,
                ["warc-record-id", "warc-type", "warc-target-uri", "warc-date"],
            ),
            _parse_long(headers.get("warc-page-id")),
            *map(
                headers.get, ["warc-refers-to", "content-type", "warc-payload-digest"]
            ),
        )
        if "warc-segment-number" in headers:
            origin = headers.get("warc-segment-origin-id", record_header.record_id)
            number = _parse_long(headers["warc-segment-number"])
            total_length = _parse_long(headers.get("warc-segment-total-length"))
            yield Segment(
                origin, number, total_length, block, archive_name, record_header
            )
        else:
            yield Segment(
                None, 1, len(block or b""), block, archive_name, record_header
            )


def _assemble_record(segments: Iterable[Segment], max_bytes: int) -> tuple:
    """Build the output row from one record's segments, which must be sorted by segment number."""
    segments = iter(segments)
    first = next(segments)
    header = first.head._replace(record_id=first.origin or first.head.record_id)
    try:
        blocks = _verified_blocks(first, segments, max_bytes)
        payload = _extract_payload(header, b"".join(blocks))
    except WarcFormatError as error:
        return first.archive, *header, 0, str(error), None, None
    digest = None if payload is None else payload_digest(payload)
    return first.archive, *header, len(blocks), OK, payload, digest


def _verified_blocks(
    first: Segment, rest: Iterator[Segment], max_bytes: int
) -> list[bytes]:
    blocks, size, expected_size = [], 0, None
    for segment in chain([first], rest):
        if segment.block is None:
            raise WarcFormatError("too_large")
        if blocks and segment.number == len(blocks):
            if (segment.block, segment.total_length) != (blocks[-1], expected_size):
                raise WarcFormatError("conflicting_segments")
            continue
        if segment.number != len(blocks) + 1:
            raise WarcFormatError("missing_segment")
        blocks.append(segment.block)
        size = size + len(segment.block)
        expected_size = segment.total_length
        if size > max_bytes:
            raise WarcFormatError("too_large")
    if expected_size != size:
        raise WarcFormatError(
            "missing_segment" if expected_size is None else "wrong_length"
        )
    return blocks


def _extract_payload(header: RecordHeader, block: bytes) -> bytes | None:
    if header.record_type == "revisit":
        return None
    is_http = (header.content_type or "").lower().startswith("application/http")
    return extract_http_payload(block) if is_http else block


def _parse_long(text: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, returning None if it is invalid."""
    number = int(text) if re.fullmatch(r"-?[0-9]{1,19}", text or "") else None
    return number if number is not None and -(1 << 63) <= number < 1 << 63 else None
