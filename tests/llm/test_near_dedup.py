from __future__ import annotations

import random
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from dockwatch.llm import near_dedup, tiles
from dockwatch.llm.minhash import MinHashScheme
from dockwatch.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from dockwatch.llm.reports import near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, sort_rows, rows_of


def compute_expected(rows, threshold_percent):
    shingle_sets = {}
    for doc_id, text in rows:
        words = split_words(ascii_lower(text or ""))
        starts = range(max(len(words) - 4, 1) if words else 0)
        shingle_sets[doc_id] = {" ".join(words[start : start + 5]) for start in starts}
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(shingle_sets.items(), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            low, high = sorted((components[id_a], components[id_b]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return sort_rows(
        (doc_id, len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in shingle_sets
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.random()}"
    return " ".join(words)


def test_report_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        near_duplicates(spark, sample_dir), sample_dir, "near_duplicates"
    )


@pytest.mark.parametrize("percent", [80, 85])
def test_handles_dense_clusters_chains_and_boilerplate_with_small_tiles(
    like_a_cluster, percent
):
    rng = random.Random(percent)
    base_text = generate_text(rng, 150)
    boilerplate = generate_text(rng, 80)
    chain_words = generate_text(rng, 500).split()
    texts = [apply_random_edits(rng, base_text, rng.randint(1, 3)) for _ in range(150)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(3, 25))}" for _ in range(80)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 7)]
    long_text = generate_text(rng, 30_000)
    texts += [*EDGE_CASE_TEXTS * 2, "Two  words", "two\nWORDS", "É", "é"]
    texts += [long_text, apply_random_edits(rng, long_text, 300)]
    rows = list(
        zip(rng.sample(range(-1000, 1000), len(texts) + 20), texts + texts[:20])
    )
    with mock.patch.object(tiles, "BLOCK_DOCS", 16):
        result_df = near_duplicate_classes(
            documents(like_a_cluster, rows), percent / 100
        )
    assert rows_of(result_df) == compute_expected(rows, percent)


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(spark):
    def build_text(prefix, num_shingles):
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 4))

    expected = [
        (1, build_text("a", 100)),
        (3, build_text("b", 100)),
        (4, build_text("b", 79)),
    ]
    expected += [
        expected[0],
        (None, build_text("a", 100)),
        (5, "one text"),
        (5, "and another"),
    ]
    docs_df = documents(spark, [*expected, *[(2, build_text("a", 80))] * 2])
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(docs_df, "signature", "component_id", "text_key")
    )
    assert rows_of(deduped_df) == sort_rows((*row, *["mine"] * 4) for row in expected)


def test_empty_input(spark):
    assert rows_of(drop_near_duplicates(documents(spark, []))) == []


def test_avoids_all_pairs_comparison_for_near_duplicates_and_boilerplate(spark):
    rng = random.Random(3)
    base_text = generate_text(rng, 150)
    boilerplate = generate_text(rng, 90)
    texts = [base_text, *[apply_random_edits(rng, base_text, 2) for _ in range(600)]]
    texts += [f"{boilerplate} {generate_text(rng, 30)}" for _ in range(600)]
    with mock.patch.object(
        near_dedup, "verified_links", wraps=tiles.verified_links
    ) as verify_spy:
        result_df = near_duplicate_classes(documents(spark, enumerate(texts)), 0.85)
    assert [row[2] for row in rows_of(result_df)] == [0] * 601 + list(range(601, 1201))
    assert verify_spy.call_args.args[0].filter("probe").count() == 0


def test_pruning_keeps_similar_pairs_and_drops_dissimilar_pairs():
    scheme = MinHashScheme(0.85, 1, 1e-6)

    def count_retained_pairs(num_shared, num_unique):
        texts = [
            " ".join(
                f"{pair}-{n if n < num_shared else (n, side)}".replace(" ", "")
                for n in positions
            )
            for pair in range(500)
            for side, positions in enumerate([range(num_shared + num_unique)] * 2)
        ]
        signatures = np.array(
            [list(scheme.sketch(text.encode())[2]) for text in texts], np.uint8
        )
        match_rate = (signatures[::2] == signatures[1::2]).mean()
        assert match_rate == pytest.approx(
            num_shared / (num_shared + 2 * num_unique), abs=0.01
        )
        return len(scheme.plausible_pairs(signatures, np.arange(1000).reshape(-1, 2)))

    assert count_retained_pairs(34, 3) == 500
    assert count_retained_pairs(20, 10) == 0
