from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from dockwatch.llm.frames import read_table
from tests.llm.support import documents, with_conflicting_columns
from tests.support import SimulatedCrash, rows_of, stopping_after


def test_stages_drop_expected_documents_and_pipeline_resumes_after_crash(
    spark, sample_dir, tmp_path
):
    docs_df, benchmark_df, labels_df = (
        read_table(spark, sample_dir, name)
        for name in ("documents", "benchmark", "labels")
    )
    high_quality_docs = (
        docs_df.join(labels_df.filter("quality = 1"), "doc_id")
        .filter("lang = 'en'")
        .collect()
    )
    words = " ".join(sorted(doc.text for doc in high_quality_docs)).split()
    rng = random.Random(4)
    text_a, text_b, text_c = (
        " ".join(rng.choices(words, k=300)) + "." for _ in range(3)
    )
    # Synthetic documents: each one except the first and last should be dropped by a specific stage.
    synthetic_docs = {
        -7: text_a,
        -6: text_b.replace(" ", "### "),
        -5: None,
        -4: text_a,
        -3: f"So {text_a}",
        -2: f"{text_b} {benchmark_df.first().text}",
        -1: f"{text_c}\n{text_a}",
    }
    corpus_df = docs_df.unionByName(
        documents(spark, synthetic_docs.items()), allowMissingColumns=True
    )
    corpus_df = with_conflicting_columns(corpus_df, "score", "n_dropped", "row")
    corpus_df.write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("benchmark.parquet", "labels.parquet"):
        (tmp_path / name).symlink_to(f"{sample_dir}/{name}")

    output_dir = str(tmp_path / "out")
    with stopping_after(0), pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
    tokenized_df = corpus_pipeline.run(spark, str(tmp_path), output_dir)

    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == corpus_df.dtypes for df in stage_dfs[:-1])
    retained_ids = [
        sorted(row.doc_id for row in df.filter("doc_id < 0").collect())
        for df in stage_dfs
    ]
    assert retained_ids == [
        [-7, -4, -3, -2, -1],
        [-7, -3, -2, -1],
        [-7, -2, -1],
        [-7, -1],
        [-7, -1],
    ]
    assert tokenized_df.filter("doc_id = -1").select("text", "n_chars").first() == (
        text_c,
        len(text_c),
    )
    assert tokenized_df.filter(~col("round_trips")).isEmpty()
    assert tokenized_df.count() > 0.6 * docs_df.count()
    with stopping_after(0):
        assert (
            corpus_pipeline.run(spark, str(tmp_path), output_dir).count()
            == tokenized_df.count()
        )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases(spark, sample_dir, name):
    docs_df, labels_df = (
        read_table(spark, sample_dir, table) for table in ("documents", "labels")
    )
    high_quality_text = (
        docs_df.join(labels_df, "doc_id")
        .filter("quality = 1 AND n_chars > 1000")
        .first()
        .text
    )
    rows = [
        (-4, high_quality_text),
        (-4, high_quality_text),
        (None, high_quality_text),
        (-3, None),
        (-2, ""),
        (None, None),
    ]
    # Deliberately invalid UTF-8, and a kind of low-quality text absent from the labeled data.
    invalid_utf8_df = spark.sql(
        "SELECT -1L, repeat(CAST(X'FF232320' AS STRING), 50000)"
    )
    corpus_df = (
        documents(spark, rows)
        .union(invalid_utf8_df)
        .union(docs_df.select("doc_id", "text"))
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(
        spark,
        with_conflicting_columns(corpus_df, "row", "text_key", "n_tokens"),
        sample_dir,
    )
    retained_ids = [
        doc_id
        for (doc_id,) in rows_of(result_df[["doc_id"]])
        if doc_id is None or doc_id < 0
    ]
    edge_case_ids = [-4, -4, -3, -2, -1, None, None]
    assert retained_ids == (
        [-4, -4, None] if name == "quality_classifier" else edge_case_ids
    )


def test_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents.parquet", "benchmark.parquet", "labels.parquet"):
        spark.read.parquet(f"{sample_dir}/{name}").limit(0).write.parquet(
            str(tmp_path / name)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
