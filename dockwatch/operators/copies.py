"""Deduplication for tables in which most rows are unique."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, xxhash64

ROWS_PER_TASK = 500_000
TRACKED_IDS = 1000


def deduplicate_rows(df: DataFrame, id_column: str) -> DataFrame:
    """Compute `df.distinct()` with each task comparing only about `ROWS_PER_TASK` rows.

    `distinct` pre-aggregates each input split in a hash table, which takes many times the split's
    size on disk and saves nothing if duplicates are rare. This function repartitions first, scaling
    the partition count with the row count. Only hot ids, with enough rows to fill a task, are
    deduplicated before the shuffle. The shuffle itself may still buffer one input split, sized by
    `spark.sql.files.maxPartitionBytes`, and spills it under memory pressure.

    `id_column` is scanned eagerly to count the rows and estimate the hot ids. This only affects
    partitioning: rows are compared on all columns, so an id may be null or non-unique.
    """
    hashed_id = xxhash64(id_column)
    top_k = lit(TRACKED_IDS)
    most_frequent = call_function("approx_top_k", hashed_id, top_k, top_k)
    row_count, id_counts = df.agg(F.count("*"), most_frequent).first()
    is_hot = hashed_id.isin(
        [value for value, count in id_counts if count >= ROWS_PER_TASK]
    )
    num_partitions = max(
        math.ceil(row_count / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    repartitioned = df.filter(~is_hot).repartition(num_partitions, *df.columns)
    return repartitioned.distinct().union(df.filter(is_hot).distinct())
