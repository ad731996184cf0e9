"""Apply Python functions to DataFrame rows in Arrow batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockwatch.llm.expressions import or_empty
from dockwatch.llm.frames import columns_except

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
BATCH_ROWS = 10_000


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to binary so that it reaches Python without being decoded. Null becomes empty."""
    return or_empty(text).cast("binary")


def to_valid_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 with U+FFFD so that Python can decode the text. Null becomes empty."""
    return make_valid_utf8(or_empty(text))


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model of bounded size together with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run `mapInArrow`, setting a small batch size on the session unless one is configured."""
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return df.mapInArrow(func, schema)


def add_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[object], Sequence],
    columns_ddl: str,
    keep: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Add the columns defined in `columns_ddl` by applying `func` to each value of `input_col`.

    `keep` selects the columns to pass through, by default all that the new ones do not replace.
    """
    added_schema = StructType.fromDDL(columns_ddl)
    passthrough_cols = columns_except(df, *added_schema.names) if keep is None else keep
    input_df = df.select(*passthrough_cols, input_col)
    output_names = [*input_df.columns[:-1], *added_schema.names]
    # Use positional names to avoid passing dots and other special characters to Arrow.
    input_df = input_df.toDF(
        *[f"_{position}" for position in range(len(passthrough_cols) + 1)]
    )
    schema = StructType(input_df.schema.fields[:-1] + added_schema.fields)
    arrow_schema = to_arrow_schema(added_schema)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *passthrough_arrays, values = batch.columns
            results = _to_record_batch(
                [func(value) for value in values.to_pylist()], arrow_schema
            )
            yield pa.record_batch(
                [*passthrough_arrays, *results.columns], names=schema.names
            )

    return map_batches(input_df, append_columns, schema).toDF(*output_names)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], columns_ddl: str
) -> DataFrame:
    """Apply `func` to each partition as an iterator of tuples. It may yield any number of rows."""
    schema = to_arrow_schema(StructType.fromDDL(columns_ddl))

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = (
            row
            for batch in batches
            for row in zip(*(c.to_pylist() for c in batch.columns))
        )
        buffer, buffer_size = [], 0
        for row in func(inputs):
            buffer.append(row)
            buffer_size += sum(
                len(value) for value in row if isinstance(value, (bytes, str))
            )
            if buffer_size >= BATCH_BYTES or len(buffer) >= BATCH_ROWS:
                yield _to_record_batch(buffer, schema)
                buffer, buffer_size = [], 0
        yield _to_record_batch(buffer, schema)

    return map_batches(df, transform, columns_ddl)


def _to_record_batch(rows: Sequence[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate(schema.types)
    ]
    return pa.record_batch(arrays, schema=schema)


class _PickleByValue:
    """Wrapper that serializes a value with cloudpickle and unpickles as the value itself.

    Broadcasts use standard pickle, which only serializes classes by reference.
    """

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)
