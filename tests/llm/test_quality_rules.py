from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from dockwatch.llm.frames import read_table
from dockwatch.llm.quality_rules import apply_quality_rules, fit_log_ratios
from dockwatch.llm.reports import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs_or_cross_joins,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan, rows_of

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {i + n for i, gram in enumerate(trigrams) if counts[gram] > 1 for n in range(3)}
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    ]


def test_filters_low_quality_sample_documents(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    report = quality_verdicts(spark, sample_dir)
    assert_no_python_udfs_or_cross_joins(report)
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", get_physical_plan(report))
    assert shuffle_inputs and not any(
        re.search(r"\b(text|bucket)#", columns) for columns in shuffle_inputs
    )
    rows = report.join(docs, "doc_id").join(labels, "doc_id", "left").collect()
    assert all(
        [row[name] for name in BASE_COLUMNS] == compute_expected(row.text)
        for row in rows
    )
    assert not any(row.kept for row in rows if row.base_failed)
    labelled_rows = [
        row for row in rows if not row.base_failed and row.quality is not None
    ]
    assert sum(row.kept == row.quality for row in labelled_rows) > 0.98 * len(
        labelled_rows
    )


def test_edge_cases_and_boundaries_without_trusted_documents(spark):
    unique_words = [f"w{n}" for n in range(50)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a",
        "a a a",
        "a a a a",
        "a\n \n \na\na \n<#>\n<#>",
        "A b c a b c",
    ]
    texts += map(
        " ".join,
        (
            unique_words,
            unique_words[1:],
            unique_words + ["x"] * 50,
            unique_words + ["x"] * 51,
        ),
    )
    texts += [generate_text(random.Random(1), 60_000), None]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "n_words", "mean"
    )
    log_ratios = fit_log_ratios(docs, trusted=col("doc_id") > 0, buckets=64)
    rows = apply_quality_rules(docs, log_ratios).collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    assert all(
        [row[name] for name in BASE_COLUMNS] == compute_expected(row.text)
        for row in rows
    )
    assert all(row.log_ratio == 0 and row.kept != row.base_failed for row in rows)


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    texts = ["a b a b, c", "a b!! d", "d d!! d!!"]
    tokens = [re.findall(r"\w+|[,!]+", text) for text in texts]
    ngrams = [[*doc_tokens, *zip(doc_tokens, doc_tokens[1:])] for doc_tokens in tokens]
    raw = Counter(sum(ngrams, []))
    trusted = Counter(ngrams[0])
    scale = trusted.total() / raw.total()
    expected = [
        sum(
            math.log((trusted[gram] + 1) / (scale * raw[gram] + 1))
            for gram in doc_ngrams
        )
        / len(doc_ngrams)
        for doc_ngrams in ngrams
    ]
    docs = documents(spark, enumerate(texts))
    scored_df = apply_quality_rules(
        docs, fit_log_ratios(docs, docs.doc_id == 0, smoothing=1)
    )
    assert [row.log_ratio for row in sorted(scored_df.collect())] == pytest.approx(
        expected, abs=1e-6
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        rows_of(apply_quality_rules(docs, fit_log_ratios(docs, lit(True), buckets=4)))
        == []
    )
