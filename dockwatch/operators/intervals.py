"""Build validity intervals and sessions from timestamped rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, lag, lead, lit, when

from dockwatch.functions.times import time_bucket
from dockwatch.operators.ordered import SEQUENCE_COLUMN, SLICE_COLUMN, sort_into_slices


def validity_intervals(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive rows with the same `value_col` into one interval.

    `df` must have one row per key and time, and no nulls in `value_col`. The result has the keys,
    `valid_from`, `valid_to` (exclusive, null for the last interval), the value and `previous_value`.

    Intervals are first built within sorted slices of bounded size. Those in the interior of a
    slice have both neighbours available and are final. Only a key's first and last interval from
    each slice are shuffled to one task, where they are merged across slice boundaries.
    """
    sliced = sort_into_slices(df.select(*keys, time_col, value_col), keys, [time_col])
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(SEQUENCE_COLUMN)
    key_window = Window.partitionBy(*keys).orderBy(SEQUENCE_COLUMN)
    value_changed = ~col(value_col).eqNullSafe(col("previous_value"))
    slice_intervals = (
        sliced.withColumn("previous_value", lag(value_col).over(slice_window))
        .filter(value_changed)
        .withColumn("valid_to", lead(time_col).over(slice_window))
    )
    is_boundary = col("previous_value").isNull() | col("valid_to").isNull()
    boundary_intervals = (
        slice_intervals.filter(is_boundary)
        .withColumn(
            "previous_value",
            coalesce("previous_value", lag(value_col).over(key_window)),
        )
        # An interval that continues the previous one propagates its end time back, if known.
        .withColumn(
            "_next_change",
            when(value_changed, col(time_col)).otherwise(col("valid_to")),
        )
        .withColumn(
            "valid_to",
            coalesce(
                "valid_to",
                F.min("_next_change").over(
                    key_window.orderBy(desc(SEQUENCE_COLUMN)).rowsBetween(
                        Window.unboundedPreceding, -1
                    )
                ),
            ),
        )
        .filter(value_changed)
    )
    output_cols = [
        *keys,
        col(time_col).alias("valid_from"),
        "valid_to",
        value_col,
        "previous_value",
    ]
    return (
        slice_intervals.filter(~is_boundary)
        .select(*output_cols)
        .unionByName(boundary_intervals.select(*output_cols))
    )


def merge_sessions(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap: timedelta,
) -> DataFrame:
    """Merge each key's intervals at most `gap` apart into sessions, summing all other columns.

    An event is a zero-length interval and a session is itself an interval, so new events can be
    merged into stored sessions. Intervals that start in the same `gap`-sized time bucket always
    share a session and are pre-aggregated before the shuffle. The window then processes one row
    per time bucket, regardless of how many events a key has.
    """
    measures = [
        name for name in intervals.columns if name not in (*keys, start_col, end_col)
    ]
    aggregations = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *[F.sum(name).alias(name) for name in measures],
    ]
    window = Window.partitionBy(*keys).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*keys, time_bucket(col(start_col), gap).alias("_bucket"))
        .agg(*aggregations)
        .withColumn("_opens", col(start_col) > prev_max_end + lit(gap))
        .withColumn("_session", count_if("_opens").over(window))
        .groupBy(*keys, "_session")
        .agg(*aggregations)
        .select(*intervals.columns)
    )
