"""Helpers for reading corpus tables and joining per-document results back to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length, xxhash64

from dockwatch.checkpoints import checkpoint_and_measure

MAX_BROADCAST_BYTES = 64 << 20
BROADCAST_ROW_BYTES = 64


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow, flat DataFrame and add a broadcast hint if it is small enough.

    Broadcasting avoids shuffling the texts joined to it. Above `MAX_BROADCAST_BYTES`, the join
    falls back to a shuffle with the same result.
    """
    column_sizes = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    df, metrics = checkpoint_and_measure(
        df, bytes=F.sum(sum(column_sizes, lit(BROADCAST_ROW_BYTES)))
    )
    return broadcast(df) if (metrics["bytes"] or 0) <= MAX_BROADCAST_BYTES else df


def text_key(text: Column | str = "text") -> Column:
    """Hash the text to distinguish rows with a duplicate or null `doc_id`."""
    return xxhash64(text).alias("text_key")


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `docs` to `results`, which must be unique on `doc_id` and `text_key`.

    Column names may be ambiguous after the join, so reference them through the input DataFrames.
    """
    same_id = docs["doc_id"].eqNullSafe(results["doc_id"])
    return docs.join(
        results, same_id & (xxhash64(docs["text"]) == results["text_key"]), how
    )


def columns_except(df: DataFrame, *excluded: str) -> list[Column]:
    """Return the columns of `df` whose lowercased names are not in `excluded`."""
    remaining_names = [name for name in df.columns if name.lower() not in excluded]
    return [df["`" + name.replace("`", "``") + "`"] for name in remaining_names]
