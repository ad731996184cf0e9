from __future__ import annotations

import random
import re
from unittest import mock

import numpy as np
import pytest

from dockwatch.llm.decontamination import drop_contaminated, find_contamination, winnow
from dockwatch.llm.reports import benchmark_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    create_df,
    sort_rows,
    get_physical_plan,
    rows_of,
)

# Synthetic benchmark question.
QUESTION = "Which of the seven lamps in the old tower burns for exactly nine nights?"


def benchmark(spark, rows):
    return create_df(spark, rows, "item_id long, text string")


def compute_expected(docs, items):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))

    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    results = []
    for doc_id, text in set(docs):
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids.update(item_ids)
        results.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_ids - {None}))
        )
    return sort_rows(results)


def test_report_matches_reference_sql(spark, sample_dir):
    report_df = benchmark_contamination(spark, sample_dir)
    assert_matches_sql(report_df, sample_dir, "benchmark_contamination")
    assert report_df.filter("contaminated").count() > 0


@pytest.mark.parametrize("gram_words", [2, 6, 10])
def test_handles_small_vocabulary_and_edge_cases(like_a_cluster, gram_words):
    rng = random.Random(gram_words)

    def generate_words(num_words):
        return "".join(
            rng.choice(["a ", "A, ", "b-", "B\n", "É "]) for _ in range(num_words)
        )

    items = [
        (n % 12, generate_words(length))
        for n, length in enumerate([7, 9, 10, 11, *[60] * 10])
    ]
    items += [
        (20, "End!"),
        (21, None),
        (22, "?!"),
        (None, "x"),
        (23, "a " * 500),
        (24, QUESTION),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_words(rng.randint(5, 300)) for _ in range(40)],
        "a " * 3000,
    ]
    docs = list(
        enumerate([*texts, generate_text(rng, 50_000) + " " + QUESTION.upper()])
    )
    docs += [(None, QUESTION), (None, "clean"), (7, texts[7]), (7, QUESTION)]
    docs_df = with_conflicting_columns(
        documents(like_a_cluster, docs), "span", "text_key", "item_id"
    )
    result_df = find_contamination(
        docs_df, benchmark(like_a_cluster, items), gram_words=gram_words
    )
    assert rows_of(
        result_df["doc_id", "n_words", "n_hit", "item_ids"]
    ) == compute_expected(docs, items)


def test_spans_are_maximal_and_nine_word_overlap_is_ignored(spark):
    words = QUESTION.split()
    rows = [
        (1, " ".join(["so", *words, "and", *words[2:12], "or"])),
        (2, " ".join(words[:9])),
    ]
    docs_df = documents(spark, [*rows, (None, QUESTION)])
    benchmark_df = benchmark(spark, [(5, QUESTION)])
    spans = rows_of(find_contamination(docs_df, benchmark_df).select("doc_id", "spans"))
    assert spans == [(1, [(1, 15), (16, 26)]), (2, []), (None, [(0, 14)])]
    assert rows_of(
        drop_contaminated(with_conflicting_columns(docs_df, "text_key"), benchmark_df)
    ) == [(*rows[1], "mine", "mine")]


def test_empty_tables(spark):
    result_df = find_contamination(
        documents(spark, [(1, QUESTION)]), benchmark(spark, [])
    )
    assert rows_of(result_df.drop("text_key")) == [(1, 14, 0, [], [])]
    assert (
        rows_of(
            drop_contaminated(documents(spark, []), benchmark(spark, [(5, QUESTION)]))
        )
        == []
    )


def test_winnowing_keeps_the_leftmost_minimum_of_every_window():
    assert winnow(np.array([5, 3, 3, 9, 8, 7, 1]), 3).tolist() == [1, 2, 5, 6]
    assert winnow(np.array([5, 3]), 3).tolist() == []


def test_ids_above_size_limit_are_not_broadcast(like_a_cluster):
    docs_df = documents(like_a_cluster, [(1, QUESTION), (2, "clean")])
    with mock.patch("dockwatch.llm.frames.MAX_BROADCAST_BYTES", 10):
        clean_df = drop_contaminated(
            docs_df, benchmark(like_a_cluster, [(5, QUESTION)])
        )
    assert rows_of(clean_df) == [(2, "clean")]
    assert "Broadcast" not in get_physical_plan(clean_df)
