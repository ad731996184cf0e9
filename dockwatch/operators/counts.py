"""Exact distinct counts per group, optimized for data in which most groups are small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dense_rank,
    lead,
    lit,
    struct,
    xxhash64,
)

from dockwatch.checkpoints import checkpoint_and_measure
from dockwatch.operators.joins import MAX_BROADCAST_HOT_KEYS

BUSY_ROWS = 10_000


def count_distinct(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `df.distinct().groupBy(keys).count()`, partitioned by the first key.

    The naive version takes three shuffles, which barely reduce the data if groups are small. This
    one shuffles once, by the first key. Only hot values of that key, with more than `BUSY_ROWS`
    rows, are pre-aggregated across many tasks to one row per group.

    The first key is scanned eagerly to find hot values, and `df` is scanned twice more if there
    are any. Nulls compare as equal.
    """
    regular_df, hot_df = _split_hot_keys(df, keys[0])
    hot_counts = hot_df.distinct().groupBy(*keys).agg(F.count("*").alias("_counted"))
    combined = regular_df.unionByName(hot_counts, allowMissingColumns=True).repartition(
        keys[0]
    )
    # A group's last dense rank is its distinct count. Sorting uses less memory than a hash table
    # for each step.
    window = Window.partitionBy(*keys).orderBy(struct(*df.drop(*keys).columns))
    count = coalesce("_counted", dense_rank().over(window))
    is_last = lead(lit(True)).over(window).isNull()
    ranked = combined.select(*keys, count.alias("count"), is_last.alias("_is_last"))
    return ranked.filter("_is_last").drop("_is_last")


def _split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into regular and hot-key rows.

    If there are too many hot keys to broadcast, all rows are treated as hot.
    """
    key_hash = xxhash64(key)
    hot_counts = df.groupBy(key).count().filter(col("count") > BUSY_ROWS)
    hot_keys, metrics = checkpoint_and_measure(
        hot_counts.select(key_hash.alias("_busy")), keys=F.count("*")
    )
    if not metrics["keys"]:
        return df, df.limit(0)
    if metrics["keys"] > MAX_BROADCAST_HOT_KEYS:
        return df.limit(0), df
    hot_keys = broadcast(hot_keys)
    is_hot = key_hash == col("_busy")
    return df.join(hot_keys, is_hot, "left_anti"), df.join(
        hot_keys, is_hot, "left_semi"
    )
