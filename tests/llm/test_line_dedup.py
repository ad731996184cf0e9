from __future__ import annotations

import random
import string
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dockwatch.folders import Folder
from dockwatch.llm.line_dedup import dedup_batch, dedup_lines
from dockwatch.llm.line_index import LINE_HASH_COLUMNS, LineIndex, IndexRun
from dockwatch.llm.reports import line_dedup
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_no_python_udfs_or_cross_joins,
    documents,
    with_conflicting_columns,
)
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    sort_rows,
    get_physical_plan,
    rows_of,
    stopping_after,
)

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def compute_expected(rows):
    """Deduplicate lines in plain Python, keeping each in the first document that contains it."""
    first_doc_ids, results = {}, []
    for doc_id, text in rows:
        lines, kept_lines = (text or "").split("\n"), []
        for line in lines:
            key = ascii_lower(line.strip(string.whitespace))
            if (
                doc_id is None
                or len(key) < 10
                or first_doc_ids.setdefault(key, doc_id) == doc_id
            ):
                kept_lines.append(line)
        results.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return sort_rows(results)


def test_report_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(line_dedup(spark, sample_dir), sample_dir, "line_dedup")


def test_handles_edge_cases_and_long_text(like_a_cluster):
    rng = random.Random(1)
    lines = [
        "nine char",
        "ten chars!",
        " \tTEN Chars!\r",
        "É" * 10,
        "é" * 10,
        "\U0001d400" * 9,
    ]
    lines += ["", "\u00a0ten chars!", *[f"line number {n}" for n in range(20)]]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(60)]
    long_text = "\n".join(f"a long text, line {n}" for n in range(60_000))
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *texts, long_text[: len(long_text) // 2], long_text],
            start=-5,
        )
    )
    rows += [(70, "repeated row\nten chars!")] * 2 + [
        (70, "repeated row"),
        (2**62, "repeated row"),
    ]
    rows += [(None, "ten chars!")]
    docs_df = with_conflicting_columns(
        documents(like_a_cluster, rows[::-1]), "positions", "text_key", "n_lines"
    )
    deduped_df = dedup_lines(docs_df, batches=3)
    assert rows_of(deduped_df.select(RESULT_COLUMNS)) == compute_expected(rows)
    assert deduped_df.columns == [
        "doc_id",
        "positions",
        "text_key",
        "odd.`name",
        *RESULT_COLUMNS[1:],
    ]
    assert_no_python_udfs_or_cross_joins(deduped_df)


def test_empty_input(spark):
    assert rows_of(dedup_lines(documents(spark, []), batches=2)) == []


def test_batches_are_compacted_and_idempotent(spark, state_dir):
    texts = [f"in every batch\nline number {n}\nline number {n // 2}" for n in range(4)]
    batches = [[(9 - n, text)] for n, text in enumerate(texts)]
    index = LineIndex(Folder(spark, state_dir), buckets=2)
    actual = []
    for batch_id, rows in enumerate(batches):
        if batch_id == 2:
            with stopping_after(1), pytest.raises(SimulatedCrash):
                dedup_batch(documents(spark, rows), index, batch_id)
        actual += rows_of(dedup_batch(documents(spark, rows), index, batch_id))
    assert sort_rows(actual) == compute_expected(sum(batches, []))
    assert rows_of(dedup_batch(documents(spark, batches[1]), index, 1)) == actual[1:2]

    compacted = [
        pq.read_table(file) for file in Path(state_dir).rglob("level-1-*/*.parquet")
    ]
    assert sum(map(len, compacted)) == 3
    assert all(run == run.sort_by("hash_high") for run in compacted)
    with pytest.raises(ValueError, match="batch 4 has not been added"):
        dedup_batch(documents(spark, []), index, 5)


def test_join_does_not_shuffle_bucketed_index_run(like_a_cluster, state_dir):
    lines_df = like_a_cluster.range(9).selectExpr(
        "id AS hash_high", "id AS hash_low", "id AS doc_id"
    )
    run_df = LineIndex(Folder(like_a_cluster, state_dir), buckets=3).add(0, lines_df)
    plan = get_physical_plan(
        lines_df.repartition(3, *LINE_HASH_COLUMNS).join(
            run_df, list(LINE_HASH_COLUMNS), "left_anti"
        )
    )
    assert "Bucketed: true" in plan and plan.count("hashpartitioning") == 1


def test_compaction_limits_runs_read_per_batch(spark, state_dir):
    index = LineIndex(Folder(spark, state_dir), buckets=1, fan_in=3)
    assert index.runs_before(0) == []
    assert index.runs_before(16) == [
        IndexRun(2, 0),
        IndexRun(1, 9),
        IndexRun(1, 12),
        IndexRun(0, 15),
    ]
