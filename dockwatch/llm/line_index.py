"""LSM-style index of previously seen line hashes, stored as sorted runs in a shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.folders import Folder

LINE_HASH_COLUMNS = ("hash_high", "hash_low")


class IndexRun(NamedTuple):
    """A run of lines first seen in `fan_in ** level` consecutive batches from `first_batch`."""

    level: int
    first_batch: int


class LineIndex:
    """Maps each line hash to the first document that contained it.

    Each batch adds a run at level 0. Once a level has `fan_in` runs, they are compacted into one
    run at the next level, so each batch reads a logarithmic number of runs. A run is a Parquet
    table bucketed and sorted by hash, so a batch shuffles only its own lines and is then
    sort-merge joined with each run, bucket by bucket.

    Runs are immutable and committed by rename, so an interrupted batch can be retried. Compaction
    does not delete its input runs. Choose `buckets` for the eventual size of the index, and do not
    change it or `fan_in` for an existing folder.
    """

    def __init__(self, folder: Folder, buckets: int, fan_in: int = 2) -> None:
        if buckets < 1 or fan_in < 2:
            raise ValueError("an index needs at least one bucket and a fan-in of two")
        self.folder = folder / f"buckets={buckets}" / f"fan_in={fan_in}"
        self.buckets = buckets
        self.fan_in = fan_in

    def add(self, batch_id: int, lines: DataFrame) -> DataFrame:
        """Add batch `batch_id` (0-based) to the index and return its run.

        `lines` has the hash columns and `doc_id`. The run contains each hash not seen in an
        earlier batch, with its minimum `doc_id`.
        """
        batch_run = IndexRun(0, batch_id)
        if not self._folder_of(batch_run).exists():
            new_hashes = lines.groupBy(*LINE_HASH_COLUMNS).agg(
                F.min("doc_id").alias("doc_id")
            )
            new_hashes = new_hashes.repartition(self.buckets, *LINE_HASH_COLUMNS)
            for run in self.runs_before(batch_id):
                self._compact(run)
                new_hashes = new_hashes.join(
                    self._read(run).hint("merge"), list(LINE_HASH_COLUMNS), "left_anti"
                )
            self._write(batch_run, new_hashes)
        return self._read(batch_run)

    def runs_before(self, batch_id: int) -> list[IndexRun]:
        """Return the fewest runs that cover all earlier batches, oldest and largest first."""
        runs, level, end = [], 0, batch_id
        while end:
            while end % self.fan_in ** (level + 1):
                end -= self.fan_in**level
                runs.append(IndexRun(level, end))
            level += 1
        return runs[::-1]

    def _compact(self, run: IndexRun) -> None:
        if self._folder_of(run).exists():
            return
        if run.level == 0:
            raise ValueError(
                f"batch {run.first_batch} has not been added to {self.folder.path}"
            )
        stride = self.fan_in ** (run.level - 1)
        input_runs = [
            IndexRun(run.level - 1, run.first_batch + i * stride)
            for i in range(self.fan_in)
        ]
        for input_run in input_runs:
            self._compact(input_run)
        merged_df = reduce(DataFrame.union, map(self._read, input_runs))
        self._write(run, merged_df.repartition(self.buckets, *LINE_HASH_COLUMNS))

    def _write(self, run: IndexRun, hashes: DataFrame) -> None:
        writer = hashes.write.bucketBy(self.buckets, *LINE_HASH_COLUMNS).sortBy(
            *LINE_HASH_COLUMNS
        )
        with self.folder.staging() as staging_folder:
            with self._table_name() as name:
                writer.saveAsTable(name, format="parquet", path=staging_folder.path)
            staging_folder.rename(self._folder_of(run))

    def _read(self, run: IndexRun) -> DataFrame:
        spark = self.folder.spark
        keys = ", ".join(LINE_HASH_COLUMNS)
        with self._table_name() as name:
            spark.sql(
                f"CREATE TABLE {name} (hash_high BIGINT, hash_low BIGINT, doc_id BIGINT) "
                f"USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) "
                f"INTO {self.buckets} BUCKETS LOCATION {{path}}",
                path=self._folder_of(run).path,
            )
            return spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only supports bucketing through its catalog. Dropping the table keeps its files.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.folder.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _folder_of(self, run: IndexRun) -> Folder:
        return self.folder / f"level-{run.level}-from-{run.first_batch}"
