"""Tests for `map_files` on synthetic files. The `.gz` files are deliberately uncompressed."""

from __future__ import annotations

import random

from dockwatch.llm.file_streams import map_files
from tests.support import configured, sort_rows, rows_of

ENDINGS = [
    b"x",
    b"\r",
    b"\n",
    b"\r\n",
    b"\r\r\n\n",
    b"\r\n\r\n",
    b"\r\n\r",
    b"\xff\x00\r\n\xc3",
]


def collect_mapped_files(spark, folder, read_size):
    def read_file(path, stream):
        yield path.rpartition("/")[2], stream.read(read_size)

    return rows_of(
        map_files(
            spark, str(folder), [".a", ".a.gz"], read_file, "name string, data binary"
        )
    )


def test_preserves_bytes_even_when_file_exceeds_partition_size(spark, tmp_path):
    rng = random.Random(0)
    contents = [
        *ENDINGS,
        rng.randbytes(9 << 20),
        bytes(rng.choices(b"\r\nx", k=300_000)),
    ]
    files = {
        f"{n}{suffix}": data
        for n, data in enumerate(contents)
        for suffix in (".a", ".a.gz")
    }
    for name, data in (files | {"empty.a": b"", "other.b": b"x"}).items():
        (tmp_path / name).write_bytes(data)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        assert collect_mapped_files(spark, tmp_path, -1) == sort_rows(files.items())


def test_partial_read_does_not_affect_next_file(spark, tmp_path):
    for n in range(30):
        (tmp_path / f"{n}.a").write_bytes(b"%02d\r\n" % n * 5000)
    assert collect_mapped_files(spark, tmp_path, 2) == sort_rows(
        (f"{n}.a", b"%02d" % n) for n in range(30)
    )
