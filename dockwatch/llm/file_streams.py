"""Stream files of any size to Python from any file system that Spark can read.

Spark's `binaryFile` source loads a file as a single value, which must fit in memory and is limited
to 2 GB. The text source streams and preserves raw bytes, so files are read as "lines" and then
reassembled. Hadoop's pass-through codec keeps each file in one task and skips decompression, so the
caller can report corrupt compressed data without failing the job.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockwatch.llm.workers import map_rows

# CRLF terminates lines in network formats and occurs by chance about every 64 KB in compressed data.
SEPARATOR = b"\r\n"
PASS_THROUGH_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"


def map_files(
    spark: SparkSession,
    path: str,
    suffixes: Sequence[str],
    func: Callable[[str, io.BufferedReader], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call `func` with the path and stream of each file at `path` and return the resulting rows.

    Only non-empty files ending in one of `suffixes` are read. `func` may stop reading early.
    """

    def process_files(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (file_path, size), file_rows in groupby(rows, lambda row: row[:2]):
            stream = _ReassembledStream((chunk for _, _, chunk in file_rows), size)
            yield from func(file_path, io.BufferedReader(stream))

    chunk_dfs = [_read_file_chunks(spark, path, suffix) for suffix in suffixes]
    return map_rows(reduce(DataFrame.union, chunk_dfs), process_files, schema)


def _read_file_chunks(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    # The config key differs in shaded Hadoop builds, so read it from the codec class.
    extension_key = getattr(spark._jvm, PASS_THROUGH_CODEC).OPT_EXTENSION
    codec_options = {"io.compression.codecs": PASS_THROUGH_CODEC, extension_key: suffix}
    lines = spark.read.options(**codec_options).text(
        path, lineSep=SEPARATOR.decode(), pathGlobFilter=f"*{suffix}"
    )
    return lines.select(
        "_metadata.file_path", "_metadata.file_size", col("value").cast("binary")
    )


class _ReassembledStream(io.RawIOBase):
    """Streams chunks with separators restored, using the file size to detect a trailing one."""

    def __init__(self, chunks: Iterator[bytes], size: int) -> None:
        self.pieces = chunks
        self.unread = size
        self.current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (bytes_read := self.current.readinto(buffer)):
            if (chunk := next(self.pieces, None)) is None:
                break
            data = (chunk + SEPARATOR)[: self.unread]
            self.unread, self.current = self.unread - len(data), io.BytesIO(data)
        return bytes_read
