"""Batch and streaming access to the source tables by name."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from dockwatch.folders import Folder
from dockwatch.functions.times import timestamp_literal
from dockwatch.sources.schemas import ALL_SCHEMAS, EVENT_TIME

# A folder of Parquet tables, or a mapping from source name to qualified table name or DataFrame.
Source = str | Mapping[str, str | DataFrame]


@dataclass(frozen=True)
class Sources:
    """Source tables, read from `<location>/<name>.parquet` (file or folder) or a table mapping.

    `sources["po_lines"]` reads a table with its declared columns. Use `replacing` to override
    individual tables that are stored elsewhere, such as in a JDBC source.
    """

    spark: SparkSession
    location: Source
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return _select_declared_columns(self._with_partition_columns(name), name)

    def __contains__(self, name: str) -> bool:
        if self.has_files(name):
            return Folder(self.spark, self.path(name)).exists()
        return name in self.overrides or name in self.location

    def has_files(self, name: str) -> bool:
        """Return whether the table resolves to a path in the source folder, existing or not."""
        return name not in self.overrides and not isinstance(self.location, Mapping)

    def path(self, name: str) -> str:
        return f"{self.location}/{name}.parquet"

    def stored_bytes(self, name: str) -> float:
        """Return the table's size in bytes, or infinity (unknown) if it is not file-based."""
        return (
            Folder(self.spark, self.path(name)).size()
            if self.has_files(name)
            else math.inf
        )

    def stored_schema(self, name: str) -> StructType:
        """Return the table's actual schema, which may differ from the declared one."""
        if self.has_files(name):
            return self.spark.read.parquet(self.path(name)).schema
        return self._with_partition_columns(name).schema

    def replacing(self, **tables: DataFrame) -> Sources:
        """Return a copy with the named tables overridden by the given DataFrames."""
        unknown_names = sorted(tables.keys() - ALL_SCHEMAS.keys())
        if unknown_names:
            raise KeyError(f"not source tables: {', '.join(unknown_names)}")
        return replace(self, overrides={**self.overrides, **tables})

    def events_between(self, start: datetime, end: datetime | None = None) -> Sources:
        """Return a copy with `tran_log` filtered to event times from `start` to `end` inclusive.

        Also prunes partitions if the log is partitioned by `event_date`, as in landing job output.
        """
        log = self._with_partition_columns("tran_log")
        time_filter = col(EVENT_TIME) >= timestamp_literal(start)
        partition_filter = col("event_date") >= start.date()
        if end is not None:
            time_filter &= col(EVENT_TIME) <= timestamp_literal(end)
            partition_filter &= col("event_date") <= end.date()
        if "event_date" in log.columns:
            log = log.filter(partition_filter)
        return self.replacing(tran_log=log.filter(time_filter))

    def loaded_by(self, as_of: datetime) -> Sources:
        """Return a copy with `tran_log` filtered to rows loaded at or before `as_of`."""
        log = self._with_partition_columns("tran_log")
        return self.replacing(
            tran_log=log.filter(col("loaded_ts") <= timestamp_literal(as_of))
        )

    def stream(self, name: str, files_per_arrival: int | None = None) -> DataFrame:
        """Read the table as a stream, picking up files regardless of their age."""
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_arrival:
            reader = reader.option("maxFilesPerTrigger", files_per_arrival)
        if not self.has_files(name):
            table = self._named(name)
            return _select_declared_columns(
                reader.table(table) if isinstance(table, str) else table, name
            )
        path = self.path(name)
        if Folder(self.spark, path).is_file():
            # The file stream source accepts a single file only as a glob pattern.
            path = f"{self.location}/{{{name}.parquet}}"
        return _select_declared_columns(
            reader.schema(ALL_SCHEMAS[name]).parquet(path), name
        )

    def _named(self, name: str) -> str | DataFrame:
        return self.overrides[name] if name in self.overrides else self.location[name]

    def _with_partition_columns(self, name: str) -> DataFrame:
        if self.has_files(name):
            return self.spark.read.schema(ALL_SCHEMAS[name]).parquet(self.path(name))
        table = self._named(name)
        return self.spark.table(table) if isinstance(table, str) else table


def _select_declared_columns(df: DataFrame, name: str) -> DataFrame:
    declared_cols = ALL_SCHEMAS[name].names
    return (
        df
        if df.columns == declared_cols
        else df.select(*[f"`{c}`" for c in declared_cols])
    )
