"""Test helpers for comparing results with SQL, overriding Spark config and injecting faults."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from dockwatch.definitions import load_sql_definition
from dockwatch.folders import Folder


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def run_duckdb_sql(source_dir: str, statement: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB statement against the Parquet tables in `source_dir`."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection.sql(statement)


def create_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def rows_of(df: DataFrame) -> list[tuple]:
    return sort_rows(tuple(row) for row in df.collect())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan once `df` has been collected."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        rounded = [
            round(value, 4) if isinstance(value, float) else value for value in row
        ]
        return [(value is None, 0 if value is None else value) for value in rounded]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert multiset equality of rows, tolerating float error caused by summation order."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*values)
            for values in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def assert_matches_sql(df: DataFrame, source_dir: str, definition_name: str) -> int:
    """Assert `df` has the columns and rows of the named SQL definition and return the row count."""
    expected = run_duckdb_sql(source_dir, load_sql_definition(definition_name))
    assert sorted(df.columns) == sorted(expected.columns)
    actual = rows_of(df)
    assert_same_rows(actual, expected.select(*df.columns).fetchall())
    return len(actual)


@contextmanager
def configured(spark: SparkSession, config: Mapping[str, str]) -> Iterator[None]:
    original_config = {name: spark.conf.get(name) for name in config}
    try:
        for name, value in config.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_config.items():
            spark.conf.set(name, value)


@contextmanager
def unreadable(*paths: Path) -> Iterator[None]:
    """Temporarily corrupt the Parquet files at `paths` so reads fail, keeping sizes and mtimes."""

    def overwrite(file: Path, content: bytes) -> None:
        original_stat = file.stat()
        file.write_bytes(content)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    files = [
        f for path in paths for f in (path, *path.rglob("*.parquet")) if f.is_file()
    ]
    contents = {file: file.read_bytes() for file in files}
    assert contents
    for file, content in contents.items():
        overwrite(file, bytes(len(content)))
    yield
    for file, content in contents.items():
        overwrite(file, content)


@contextmanager
def stopping_after(writes: int) -> Iterator[None]:
    """Allow `writes` commits, then crash on later ones, leaving their staged files behind."""
    original_rename = Folder.rename
    remaining_writes = iter(range(writes))

    def rename_or_crash(staging: Folder, target: Folder) -> None:
        if next(remaining_writes, None) is None:
            raise SimulatedCrash
        original_rename(staging, target)

    with mock.patch.object(Folder, "rename", rename_or_crash):
        yield


@contextmanager
def stopping_before_commit() -> Iterator[None]:
    """Crash a stream after it processes a micro-batch but before the checkpoint commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(
        writer: DataStreamWriter, process_batch: Callable
    ) -> DataStreamWriter:
        def process_and_crash(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(batch_df, batch_id)
            raise SimulatedCrash

        return original_foreach_batch(writer, process_and_crash)

    with mock.patch.object(DataStreamWriter, "foreachBatch", foreach_batch_with_crash):
        yield


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected
