"""Row numbers and running aggregates over groups of any size.

A window function sends each group to a single task, or the whole table if it is unpartitioned.
These operators instead range-partition the rows into slices of similar size, so a large group spans
many slices. Each slice is processed independently, then adjusted using a one-row summary of the
preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from dockwatch.checkpoints import checkpoint
from dockwatch.functions.times import MICROSECOND

Order = Sequence[Column | str]

SLICE_COLUMN = "_slice"
SEQUENCE_COLUMN = "_sequence"


def sort_into_slices(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Sort rows into slices, adding a slice id and a sequence number consecutive within each slice.

    The source partition id breaks ties, so even large numbers of identical rows are spread across
    slices. Slice boundaries come from sampling; the checkpoint keeps them stable for downstream
    reads and task retries.
    """
    return checkpoint(
        rows.withColumn(SLICE_COLUMN, spark_partition_id())
        .repartitionByRange(*keys, *order, SLICE_COLUMN)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {
                SLICE_COLUMN: spark_partition_id(),
                SEQUENCE_COLUMN: monotonically_increasing_id(),
            }
        )
    )


def number_rows(
    rows: DataFrame, keys: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Number each group's rows from 1 without gaps. Tied rows get consecutive numbers.

    If `keys` is empty, the output partitions follow the same order, so writing them produces
    sorted files.
    """
    sliced = sort_into_slices(rows, keys, order)
    summaries = sliced.groupBy(*keys, SLICE_COLUMN).agg(
        count("*").alias("_rows"), F.min(SEQUENCE_COLUMN).alias("_first")
    )
    preceding_count = coalesce(
        F.sum("_rows").over(_preceding_slices_window(keys)), lit(0)
    )
    offsets = summaries.select(
        *keys, SLICE_COLUMN, (preceding_count + 1 - col("_first")).alias("_shift")
    )
    if not keys:
        offsets = broadcast(offsets)  # One row per partition.
    return _join_slice_summaries(sliced, offsets, keys).select(
        *rows.columns, (col(SEQUENCE_COLUMN) + col("_shift")).alias(output_col)
    )


def running_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    *,
    totals: bool = False,
    **values: Column,
) -> DataFrame:
    """Add the cumulative sum of each named value within its group, including the current row.

    If `totals` is set, also add the group total as `<name>_total`.
    """
    return _running_aggregate(rows, keys, order, values, F.sum, _add, totals)


def running_max(
    rows: DataFrame, keys: Sequence[str], order: Order, **values: Column
) -> DataFrame:
    """Add the cumulative maximum of each named value within its group, including the current row.

    For a struct whose first field is the timestamp, this forward-fills the latest struct.
    """
    return _running_aggregate(rows, keys, order, values, F.max, greatest)


def trailing_sum(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: timedelta,
    **values: Column,
) -> DataFrame:
    """Compute rolling sums over `lookback` per group and distinct time, with inclusive bounds.

    Each row is added to a running sum at its own time and subtracted just after `lookback` elapses.
    This takes linear time, whereas a sliding window re-aggregates its whole frame for every row.
    The values must have an exact numeric type.
    """
    addition = struct(
        col(time_col).alias(time_col),
        lit(True).alias("_occurs"),
        *[value.alias(name) for name, value in values.items()],
    )
    retraction = struct(
        (col(time_col) + lit(lookback + MICROSECOND)).alias(time_col),
        lit(False).alias("_occurs"),
        *[(-value).alias(name) for name, value in values.items()],
    )
    deltas = (
        rows.select(*keys, inline(array(addition, retraction)))
        .groupBy(*keys, time_col)
        .agg(
            F.max("_occurs").alias("_occurs"),
            *[F.sum(name).alias(f"_{name}") for name in values],
        )
    )
    sums = running_sum(
        deltas, keys, [time_col], **{name: col(f"_{name}") for name in values}
    )
    return sums.filter("_occurs").select(*keys, time_col, *values)


def rank_descending(rows: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Rank rows by descending `value_col`, which must not be null. Ties behave as in SQL `RANK`."""
    value_counts = rows.groupBy(value_col).agg(count("*").alias("_ties"))
    cumulative_counts = running_sum(
        value_counts, [], [desc(value_col)], _through=col("_ties")
    )
    ranks = cumulative_counts.select(
        value_col, (col("_through") - col("_ties") + 1).alias(output_col)
    )
    return rows.join(ranks, value_col).select(*rows.columns, output_col)


def _running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    values: Mapping[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
    totals: bool = False,
) -> DataFrame:
    sliced = sort_into_slices(rows, keys, order)
    group_window = Window.partitionBy(*keys)
    preceding_window = _preceding_slices_window(keys)
    summaries = (
        sliced.groupBy(*keys, SLICE_COLUMN)
        .agg(*[aggregate(value).alias(name) for name, value in values.items()])
        .select(
            *keys,
            SLICE_COLUMN,
            count("*").over(group_window).alias("_slices"),
            *[
                aggregate(name).over(preceding_window).alias(f"_before_{name}")
                for name in values
            ],
            *[
                aggregate(name).over(group_window).alias(f"_whole_{name}")
                for name in values
            ],
        )
        .filter(col("_slices") > 1)
    )
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(SEQUENCE_COLUMN)
    running_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    output_cols = []
    for name, value in values.items():
        output_cols.append(
            combine(aggregate(value).over(running_frame), col(f"_before_{name}")).alias(
                name
            )
        )
        if totals:
            total = coalesce(f"_whole_{name}", aggregate(value).over(full_frame))
            output_cols.append(total.alias(f"{name}_total"))
    # Only a slice's first and last group can span slices, so the broadcast holds at most two rows
    # per partition.
    return _join_slice_summaries(sliced, broadcast(summaries), keys).select(
        *rows.columns, *output_cols
    )


def _add(own: Column, earlier: Column) -> Column:
    return coalesce(own + earlier, own, earlier)


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over a group's preceding slice summaries (at most one per partition)."""
    return (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_slice_summaries(
    rows: DataFrame, summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join rows to the summary for their group and slice, using null-safe equality."""
    key_aliases = {key: f"_summary_{key}" for key in (*keys, SLICE_COLUMN)}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(summaries.withColumnsRenamed(key_aliases), conditions, "left")
