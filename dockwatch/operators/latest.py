"""Select the latest rows for each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rank

from dockwatch.functions.predicates import all_not_null


def latest_per_key(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the distinct rows with the latest `time_col` for each key, including ties.

    Rows with a null key or time are ignored. Partial aggregation removes duplicates before the
    first shuffle, and Spark applies the rank filter within each partition before the second, so
    only a few candidate rows are shuffled together even for a key with a long history.
    """
    other_cols = [name for name in df.columns if name != time_col]
    window = Window.partitionBy(*keys).orderBy(desc(time_col))
    return (
        df.filter(all_not_null(*keys, time_col))
        .groupBy(*other_cols)
        .agg(F.max(time_col).alias(time_col))
        .withColumn("_rank", rank().over(window))
        .filter(col("_rank") == 1)
        .select(*df.columns)
    )
