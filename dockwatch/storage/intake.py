"""Track the source files a job has ingested, so later runs can load incrementally."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, isnull, lit, unix_millis

from dockwatch.checkpoints import checkpoint_and_measure
from dockwatch.folders import Folder
from dockwatch.sources.catalog import Sources
from dockwatch.sources.schemas import ALL_SCHEMAS, LONG, TEXT, columns
from dockwatch.storage.tables import StoredTable

FILE_METADATA_SCHEMA = columns(path=TEXT, length=LONG, modified=LONG)
GLOB_CHAR_PATTERN = re.compile(r"[][{}*?\\]")


class FileIngestionTracker:
    """Tracks ingested files, identified by path, size and modification time."""

    def __init__(self, folder: Folder) -> None:
        self._taken = StoredTable(folder, FILE_METADATA_SCHEMA)

    def take(
        self,
        sources: Sources,
        name: str,
        ingest: Callable[[DataFrame], object],
        start_over: Callable[[DataFrame], object] | None = None,
    ) -> None:
        """Pass the rows from the table's new files to `ingest`, regardless of their timestamps.

        If given, `start_over` is called with the whole table instead when a full refresh is needed:
        on the first run, after files are rewritten or deleted, or if the table is not file-based.
        Files are marked as ingested only afterwards, so both callbacks must be idempotent.
        """
        if not sources.has_files(name):
            (start_over or ingest)(sources[name])
            return
        is_new = isnull("taken")
        is_removed = isnull("present")
        current_files = _list_source_files(sources, name).withColumn(
            "present", lit(True)
        )
        ingested_files = self._taken.read().withColumn("taken", lit(True))
        files, counts = checkpoint_and_measure(
            current_files.join(ingested_files, FILE_METADATA_SCHEMA.names, "full"),
            new=count_if(is_new),
            gone=count_if(is_removed),
            same=count_if(~is_new & ~is_removed),
        )
        if not counts["same"] or (start_over and counts["gone"]):
            (start_over or ingest)(sources[name])
        elif counts["new"]:
            ingest(_read_files(files.filter(is_new), name))

        if counts["gone"]:
            self._taken.rewrite(lambda _: files.filter(~is_removed))
        elif counts["new"]:
            self._taken.append(files.filter(is_new))


def _list_source_files(sources: Sources, name: str) -> DataFrame:
    reader = sources.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    modified = unix_millis("modificationTime").alias("modified")
    return reader.load(sources.path(name)).select("path", "length", modified)


def _read_files(files: DataFrame, name: str) -> DataFrame:
    """Read the listed files. Only their paths are collected to the driver, as in any Spark scan."""
    paths = [
        GLOB_CHAR_PATTERN.sub(r"\\\g<0>", path)
        for (path,) in files.select("path").collect()
    ]
    return files.sparkSession.read.schema(ALL_SCHEMAS[name]).parquet(*paths)
