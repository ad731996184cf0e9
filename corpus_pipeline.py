"""Corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory.
All stages except the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from dockwatch.folders import get_state_folder
from dockwatch.llm import bpe
from dockwatch.llm.decontamination import drop_contaminated
from dockwatch.llm.expressions import or_empty
from dockwatch.llm.frames import read_table
from dockwatch.llm.line_dedup import dedup_lines
from dockwatch.llm.near_dedup import drop_near_duplicates
from dockwatch.llm.quality_classifier import fit_quality_model, is_held_out


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on `labels`. Texts with no words are dropped."""
    labels = read_table(spark, sf_dir, "labels")
    return fit_quality_model(docs, labels.filter(~is_held_out())).accepted(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines also found in a lower `doc_id`, and drop documents that become blank.

    Recomputes `n_chars` if present. Rows with a null id or text pass through unchanged.
    """
    passthrough_cols = struct("*").withField("text", lit(""))
    deduped = dedup_lines(docs.select("doc_id", "text", passthrough_cols.alias("row")))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    should_keep = (col("n_dropped") == 0) | col("text").rlike(r"\S")
    return deduped.filter(should_keep).select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` per near-duplicate cluster (5-word shingle similarity >= 0.8).

    Rows with a null id or no words are kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with any `benchmark` item.

    Each row is checked independently, regardless of its id. Texts with no words are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trips` (whether the ids decode to the original text).

    Token ids are packed as little-endian unsigned 32-bit integers. Null text yields no tokens.
    """
    decoded = bpe.round_trip(docs, bpe.load_tokenizer())
    return decoded.withColumn("round_trips", col("decoded") == or_empty("text")).drop(
        "decoded"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the tokenized corpus.

    Each stage's output is written to `output_dir`, by default a new folder on shared storage.
    Rerunning with the same `output_dir` resumes after the last completed stage.
    """
    state_folder = get_state_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_folder = state_folder / name
        if not output_folder.exists():
            with state_folder.staging() as staging_folder:
                stage(spark, docs, sf_dir).write.parquet(staging_folder.path)
                staging_folder.rename(output_folder)
        docs = spark.read.parquet(output_folder.path)
    return docs
