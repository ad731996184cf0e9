"""Tests for WARC I/O. All pages are synthetic, and some archives are deliberately corrupted."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib

import pyarrow.parquet as pq
import pytest

from dockwatch.llm.reports import warc_round_trip
from dockwatch.llm.warc_format import WarcFormatError, decode_chunked, serialize_record
from dockwatch.llm.warc_reader import index_captures, read_warc
from dockwatch.llm.warc_writer import WarcOptions, write_warc
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import create_df, sort_rows, rows_of

PAGE_SCHEMA = "page_id long, url string, html string"
INDEX_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]
CHUNKED_BODY = b"3;x=y\r\nabc\r\n2\r\nde\r\n0\r\n\r\n"
CHUNKED_RESPONSE = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n" + CHUNKED_BODY
)


def compute_expected(rows, min_revisit_bytes=0):
    results = []
    for page_id, _, html in set(rows):
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, other_html in rows
            if (other_html or "") == (html or "")
        )
        is_revisit = page_id != canonical_id and len(payload) >= min_revisit_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = ("revisit", canonical_id) if is_revisit else ("response", None)
        results.append((page_id, len(payload), digest, *type_and_ref))
    return sort_rows(results)


def segment(origin_id, number, block, total_length=None):
    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        "Content-Type": "application/http",
    }
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Segment-Origin-ID": origin_id,
    }
    segment_headers = {
        "WARC-Segment-Number": number,
        "WARC-Segment-Total-Length": total_length,
    }
    return serialize_record(
        (continuation_headers if (number or 1) > 1 else response_headers)
        | segment_headers,
        block,
    )


def test_sample_pages_round_trip(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    ]
    assert rows_of(
        warc_round_trip(spark, sample_dir).select(INDEX_COLUMNS)
    ) == compute_expected(rows)


@pytest.mark.parametrize(
    "options",
    [WarcOptions(min_revisit_bytes=2), WarcOptions(segment_bytes=50, chunk_bytes=7)],
)
def test_edge_case_pages_round_trip_exactly(like_a_cluster, tmp_path, options):
    bodies = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n0\r\n\r\n", "é" * 20_000]
    rows = [
        (n - 3, f"http://example.invalid/{n}", html)
        for n, html in enumerate(bodies * 2)
    ]
    rows += [
        (50, None, "x"),
        (None, "", "no id"),
        *[(51, "a\r\nWARC-Type: revisit", "again")] * 2,
    ]
    path = str(tmp_path / "archives")
    write_warc(
        with_conflicting_columns(
            create_df(like_a_cluster, rows, PAGE_SCHEMA), "digest"
        ),
        path,
        options,
    )

    records = read_warc(like_a_cluster, path).cache()
    assert rows_of(index_captures(records)[INDEX_COLUMNS]) == compute_expected(
        rows, options.min_revisit_bytes
    )
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    for record in records.filter("record_type = 'response'").collect():
        assert (record.status, record.payload) == ("ok", payloads[record.page_id])
        assert (record.n_segments > 1) == (options.segment_bytes == 50)


def test_writes_one_gzip_member_per_record_regardless_of_size(spark, tmp_path):
    pages = spark.sql(
        "SELECT id AS page_id, 'u' AS url, repeat('x', id * 17e6) html FROM range(2)"
    )
    write_warc(
        pages.coalesce(1), str(tmp_path / "out"), WarcOptions(segment_bytes=1 << 30)
    )
    [file] = tmp_path.glob("out/*.warc.gz")
    decompressor = zlib.decompressobj(wbits=31)
    first_record = decompressor.decompress(file.read_bytes())
    assert first_record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert first_record.count(b"WARC/1.1") == 1
    assert gzip.decompress(decompressor.unused_data).endswith(b"x\r\n\r\n")


def test_reassembles_segments_across_files_and_reports_each_error_status(
    spark, tmp_path
):
    start = CHUNKED_RESPONSE[:50]
    middle = CHUNKED_RESPONSE[50:60]
    end = CHUNKED_RESPONSE[60:]
    size = len(CHUNKED_RESPONSE)
    segments_a = [segment("whole", 3, end, size), *[segment("whole", 2, middle)] * 2]
    segments_a += [
        segment(name, 1, start) for name in ("gap", "open", "short", "clash", "huge")
    ]
    segments_b = [
        segment("whole", 1, start),
        segment("gap", 3, end, size),
        segment("headless", 2, end),
    ]
    segments_b += [segment("short", 2, end, size)]
    segments_b += [segment("clash", 2, middle), segment("clash", 2, end)]
    segments_b += [
        segment("huge", 2, b"x" * 99, 149),
        segment("single", None, b"x" * 101),
    ]
    segments_b += [
        segment("chunks", None, CHUNKED_RESPONSE[:-5]),
        segment("http", None, b"?"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(segments_a))
    truncated_member = gzip.compress(segment("lost", None, CHUNKED_RESPONSE))[:-30]
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, segments_b)) + truncated_member
    )

    records = read_warc(spark, str(tmp_path), max_record_bytes=100).collect()
    assert {record.record_id: record.status for record in records} == {
        "whole": "ok",
        **dict.fromkeys(["gap", "open", "headless"], "missing_segment"),
        "short": "wrong_length",
        "clash": "conflicting_segments",
        **dict.fromkeys(["huge", "single"], "too_large"),
        "chunks": "bad_chunks",
        "http": "bad_http",
        None: "damaged_archive",
    }
    assert [(r.payload, r.n_segments) for r in records if r.payload is not None] == [
        (b"abcde", 3)
    ]


def test_out_of_range_content_length_marks_archive_as_damaged(spark, tmp_path):
    for length in (-1, 10**12):
        corrupt_record = b"WARC/1.1\r\nContent-Length: %d\r\n\r\nabc" % length
        (tmp_path / f"{length}.warc").write_bytes(
            segment("fine", None, CHUNKED_RESPONSE) + corrupt_record
        )
    actual_df = read_warc(spark, str(tmp_path))["status", "payload"]
    assert (
        rows_of(actual_df) == [("damaged_archive", None)] * 2 + [("ok", b"abcde")] * 2
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_warc(create_df(spark, [], PAGE_SCHEMA), str(tmp_path / "out"))
    assert rows_of(index_captures(read_warc(spark, str(tmp_path / "out")))) == []


@pytest.mark.parametrize(
    "body", [b"", b"3\r\nab", b"2\r\nabc\r\n0\r\n", b"-1\r\n", b"f" * 30 + b"\n"]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(WarcFormatError):
        decode_chunked(body)
