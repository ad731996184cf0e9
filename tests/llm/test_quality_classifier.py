from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from dockwatch.llm.document_statistics import compute_statistics
from dockwatch.llm.quality_classifier import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
)
from dockwatch.llm.reports import quality_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, rows_of


def create_labels_df(spark, rows):
    return create_df(spark, rows, "doc_id long, quality int")


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scores_df = quality_scores(spark, sample_dir).cache()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and row.predicted == (row.score >= 0.3)
        for row in scores_df.collect()
    )
    held_out_rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted == row.quality for row in held_out_rows]) > 0.97
    assert np.mean([(row.score - row.quality) ** 2 for row in held_out_rows]) < 0.02

    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert rows_of(quality_scores(spark, str(tmp_path))) == rows_of(scores_df)


def test_distributed_fit_matches_ridge_solution_and_scores_edge_cases(like_a_cluster):
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randint(30, 300)) for _ in range(60)]
    texts[1::2] = [
        text.replace(" ", " # ") for text in texts[1::2]
    ]  # Deliberately corrupted.
    docs_df = documents(
        like_a_cluster, [*enumerate(texts), (60, None), (61, "x"), (None, "y")]
    )
    valid_labels = [(n, 1 - n % 2) for n in range(61)]
    labels_df = create_labels_df(
        like_a_cluster, [*valid_labels, valid_labels[0], (61, None), (None, 1), (99, 0)]
    )
    model = fit_quality_model(
        with_conflicting_columns(docs_df, "quality").repartition(5),
        labels_df,
        n_features=32,
    )

    design_matrix = model.features(
        np.array([compute_statistics(text.encode()) for text in texts])
    )
    residuals = np.array([1, 0] * 30) - design_matrix @ model.weights
    assert design_matrix.T @ residuals == pytest.approx(0.1 * model.weights, abs=1e-9)

    edge_case_rows = [
        (None, text) for text in [*EDGE_CASE_TEXTS, generate_text(rng, 50_000)]
    ]
    scored_rows = model.score(
        with_conflicting_columns(documents(like_a_cluster, edge_case_rows), "score")
    ).collect()
    assert [row.score for row in scored_rows[:4]] == [0] * 4
    assert all(0 <= row.score <= 1 for row in scored_rows)
    duplicated_df = documents(like_a_cluster, list(enumerate(texts[:2])) * 2)
    accepted_df = model.accepted(
        with_conflicting_columns(duplicated_df, "score", "row")
    )
    assert rows_of(accepted_df) == [(0, texts[0], "mine", "mine", "mine")] * 2


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 1), ([(1, 0), (2, 0)], 0)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, labels, score):
    docs_df = documents(spark, [(1, "Some words."), (2, "More words here.")])
    model = fit_quality_model(docs_df, create_labels_df(spark, labels), n_features=8)
    assert rows_of(model.score(docs_df, keep=[])) == [(score,)] * 2
    assert rows_of(model.accepted(docs_df.limit(0))) == []


def test_fourier_features_approximate_gaussian_kernel():
    features = FourierFeatures.draw(
        np.zeros(2), np.array([1.0, 10.0]), 20_000, bandwidth=2.0
    )
    dot_product = features(np.array([0.0, 0.0])) @ features(np.array([1.0, 20.0]))
    assert dot_product == pytest.approx(np.exp(-(1 + 4) / (2 * 4)), abs=0.02)


def test_isotonic_regression_pools_violators_by_weight():
    points = [(4, 1, 1), (1, 1, 0), (2, 1, 1), (3, 3, 1)]
    assert fit_isotonic_curve(points) == ([1, 2, 3, 4], [0, 0.5, 0.5, 1])
