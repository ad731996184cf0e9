"""Deduplicate lines across documents, using built-in functions only.

Texts are split on `\\n`. A line's dedup key is the line with ASCII whitespace trimmed and ASCII
letters lowercased. Lines with keys shorter than `min_chars` code points are always kept. Other
lines are kept only in the first document that contains them, including any repeats within that
document. Keys are compared by a 128-bit hash.

Both operators return every input row and column, with duplicate lines removed from `text`. They
add `n_lines` (before deduplication) and `n_dropped`, replacing any columns with those names.

- A null or empty text counts as one empty line and is returned unchanged.
- Rows that share a `doc_id` form one document and are not deduplicated against each other.
- Rows with a null `doc_id` cannot be ordered, so they keep all lines and do not affect other rows.
- Processing time is linear in text length. Empty input produces empty output.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from dockwatch.checkpoints import checkpoint
from dockwatch.folders import get_state_folder
from dockwatch.llm.expressions import ascii_lower, let, or_empty
from dockwatch.llm.frames import columns_except, join_document_results, text_key
from dockwatch.llm.line_index import LINE_HASH_COLUMNS, LineIndex

MIN_CHARS = 10


def dedup_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, batches: int = 4
) -> DataFrame:
    """Deduplicate a whole corpus, keeping each line in the lowest `doc_id` that contains it.

    Lines are hashed in one pass and added to a new index in `batches` ascending id ranges.
    More batches reduce the size of each hash shuffle without changing the result.
    """
    spark = docs.sparkSession
    folder = get_state_folder(spark, None)
    hashed_df = _hashed_lines(docs, min_chars).withColumn(
        "batch", _doc_id_bucket(docs, batches)
    )
    hashed_df.write.partitionBy("batch").parquet((folder / "lines").path)
    lines = spark.read.schema(hashed_df.schema).parquet((folder / "lines").path)

    index = LineIndex(
        folder / "index", int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    first_occurrences = [
        index.add(batch_id, lines.filter(col("batch") == batch_id))
        for batch_id in range(batches)
    ]
    return _keep_first_occurrences(
        docs, lines, reduce(DataFrame.union, first_occurrences)
    )


def dedup_batch(
    docs: DataFrame, index: LineIndex, batch_id: int, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Deduplicate a batch against itself and `index`, then add it to the index.

    Earlier batches take precedence regardless of `doc_id`. Replaying a batch with the same
    `batch_id` is idempotent, so this is safe to use in `foreachBatch`.
    """
    lines = checkpoint(_hashed_lines(docs, min_chars))
    return _keep_first_occurrences(docs, lines, index.add(batch_id, lines))


def _hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    dedup_key = ascii_lower(btrim("line", lit(string.whitespace)))
    hash_cols = [
        xxhash64(lit(seed), "key").alias(name)
        for seed, name in enumerate(LINE_HASH_COLUMNS)
    ]
    return (
        docs.filter(col("doc_id").isNotNull())
        .select(col("doc_id").cast("long"), text_key(), "text")
        .select(
            "doc_id",
            "text_key",
            posexplode(split("text", "\n")).alias("position", "line"),
        )
        .filter(length(btrim("line", lit(string.whitespace))) >= min_chars)
        .withColumn("key", dedup_key)
        .select("doc_id", "text_key", "position", *hash_cols)
    )


def _doc_id_bucket(docs: DataFrame, n_buckets: int) -> Column:
    """Assign each `doc_id` to one of `n_buckets` ranges with roughly equal row counts."""
    if n_buckets < 1:
        raise ValueError("there must be at least one batch")
    probabilities = [i / n_buckets for i in range(1, n_buckets)]
    bounds = docs.approxQuantile("doc_id", probabilities, 0.01) if probabilities else []
    return sum(((col("doc_id") > bound).cast("int") for bound in bounds), lit(0))


def _keep_first_occurrences(
    docs: DataFrame, lines: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    # Including `doc_id` in the join key avoids skew, even if a third of the corpus shares a line.
    duplicates = (
        lines.join(first_occurrences, ["doc_id", *LINE_HASH_COLUMNS], "left_anti")
        .groupBy("doc_id", "text_key")
        .agg(collect_set("position").alias("positions"))
    )
    text = docs["text"]
    duplicate_positions = duplicates["positions"]

    def drop_duplicate_lines(all_lines: Column) -> Column:
        retained_positions = array_except(
            sequence(lit(0), size(all_lines) - 1), duplicate_positions
        )
        return array_join(
            transform(retained_positions, lambda position: all_lines[position]), "\n"
        )

    deduped_text = when(duplicate_positions.isNull(), text).otherwise(
        let(split(text, "\n"), drop_duplicate_lines)
    )
    return join_document_results(docs, duplicates).select(
        *columns_except(docs, "text", "n_lines", "n_dropped"),
        deduped_text.alias("text"),
        size(split(or_empty(text), "\n")).cast("long").alias("n_lines"),
        coalesce(array_size(duplicate_positions), lit(0))
        .cast("long")
        .alias("n_dropped"),
    )
