"""Train a classifier on labelled documents to predict the probability that a text is high quality.

The model is kernel ridge regression on document statistics. Random Fourier features approximate
the Gaussian kernel (Rahimi and Recht, 2007), so the normal equations have a fixed size and can be
aggregated from per-partition sums. Isotonic regression then calibrates the ridge scores into
probabilities. It is fitted on leave-one-out scores, which have a closed form for ridge regression,
so every labelled row is used in both steps without making the probabilities overconfident.

The model has no intercept. Out-of-distribution text therefore scores as low quality rather than
average, so types of junk that are missing from the training data are still rejected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, crc32, stddev_pop, struct

from dockwatch.checkpoints import checkpoint
from dockwatch.llm.document_statistics import DocumentStatistics, compute_statistics
from dockwatch.llm.frames import broadcast_if_small
from dockwatch.llm.workers import add_columns, map_batches, to_utf8_bytes

N_STATISTICS = len(DocumentStatistics._fields)

# Floor on the standard deviation, so standardisation does not inflate near-constant statistics.
MIN_STDDEV = 0.05
CALIBRATION_STEPS = 1000

# Favour recall: dropping a good document costs more than keeping a borderline one.
MIN_SCORE = 0.3


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel on standardised statistics."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, mean: np.ndarray, stddev: np.ndarray, n_features: int, bandwidth: float
    ) -> FourierFeatures:
        rng = np.random.default_rng(0)
        frequencies = rng.normal(size=(len(mean), n_features)) / (
            bandwidth * stddev[:, None]
        )
        return cls(mean, frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies + self.phases
        return np.sqrt(2 / len(self.phases)) * np.cos(angles)


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and an isotonic calibration curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: Sequence[float]
    probabilities: Sequence[float]

    def probability(self, text: bytes) -> float:
        statistics = compute_statistics(text)
        if statistics is None:
            return 0.0
        ridge_score = self.features(np.array(statistics)) @ self.weights
        # Round off floating-point differences caused by the order in which partitions were summed.
        return round(
            float(np.interp(ridge_score, self.ridge_scores, self.probabilities)), 6
        )

    def score(self, docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Add `score`, the probability of high quality, computed only from the full `text`.

        A null text or one without words scores 0. All rows are preserved, as are all columns
        unless `keep` selects a subset. An existing `score` column is replaced.
        """
        return add_columns(
            docs,
            to_utf8_bytes("text"),
            lambda text: (self.probability(text),),
            "score double",
            keep,
        )

    def accepted(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return the rows that score at least `min_score`, with only the input columns."""
        scored = self.score(docs.select(struct("*").alias("row"), "text"), keep=["row"])
        return scored.filter(col("score") >= min_score).select("row.*")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the deterministic 20% holdout set used for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 4.0,
    l2_penalty: float = 0.1,
) -> QualityModel:
    """Fit the model on all documents that have words and a `quality` of 0 or 1 in `labels`.

    `bandwidth` is the kernel width in standard deviations. Multiple labels for a `doc_id` are
    averaged, and duplicate document rows each count as an example. With no training examples every
    text scores 0.5; with examples of only one class, the model always predicts that class.
    """
    examples = checkpoint(_build_training_examples(docs, labels))
    stat_columns = [col("statistics")[i] for i in range(N_STATISTICS)]
    n_examples, mean, stddev = examples.agg(
        F.count("*"),
        array(*map(avg, stat_columns)),
        array(*map(stddev_pop, stat_columns)),
    ).first()
    if not n_examples:
        dummy_features = FourierFeatures.draw(
            np.zeros(N_STATISTICS), np.ones(N_STATISTICS), 1, bandwidth
        )
        return QualityModel(dummy_features, np.zeros(1), [0.0], [0.5])

    stddev = np.maximum(stddev, MIN_STDDEV)
    features = FourierFeatures.draw(np.array(mean), stddev, n_features, bandwidth)
    gram, moments = _normal_equations(examples, features)
    # Avoid `inv`: OpenBLAS's threaded LU can deadlock in a process that has forked to start Spark.
    gram_inverse = np.linalg.pinv(
        gram + l2_penalty * np.eye(n_features), hermitian=True
    )
    weights = gram_inverse @ moments
    calibration_bins = _leave_one_out_bins(examples, features, weights, gram_inverse)
    return QualityModel(features, weights, *fit_isotonic_curve(calibration_bins))


def fit_isotonic_curve(
    points: Sequence[tuple[float, float, float]],
) -> tuple[list, list]:
    """Fit an isotonic regression to (x, weight, sum of y) points by pooling adjacent violators."""
    pools = []
    for _, weight, total in sorted(points):
        n_points = 1
        while pools and pools[-1][2] * weight >= total * pools[-1][1]:
            n_points, weight, total = map(
                sum, zip(pools.pop(), (n_points, weight, total))
            )
        pools.append((n_points, weight, total))
    fitted = [
        total / weight for n_points, weight, total in pools for _ in range(n_points)
    ]
    return sorted(x for x, _, _ in points), fitted


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter(col("quality").isin(0, 1))
    mean_labels = broadcast_if_small(
        valid_labels.groupBy("doc_id").agg(avg("quality").alias("quality"))
    )
    labelled = docs.select("doc_id", "text").join(mean_labels, "doc_id")
    examples = add_columns(
        labelled,
        to_utf8_bytes("text"),
        lambda text: (compute_statistics(text),),
        "statistics array<double>",
        keep=["quality"],
    )
    return examples.filter(col("statistics").isNotNull())


def _build_design_matrix(
    batch: pa.RecordBatch, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    statistics = batch["statistics"].flatten().to_numpy().reshape(-1, N_STATISTICS)
    return features(statistics), batch["quality"].to_numpy()


def _normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y by aggregating partial sums, one row per partition and equation."""
    n_features = len(features.phases)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_features, n_features + 1))
        for batch in batches:
            design, quality = _build_design_matrix(batch, features)
            sums += design.T @ np.column_stack([design, quality])
        yield pa.record_batch(
            [np.arange(n_features), list(sums)], ["equation", "terms"]
        )

    def merge_partial_sums(group: pa.Table) -> pa.Table:
        terms = np.sum(group["terms"].to_numpy())
        return pa.table([group["equation"][:1], [terms]], ["equation", "terms"])

    schema = "equation long, terms array<double>"
    partial_sums = map_batches(examples, compute_partial_sums, schema)
    equations = sorted(
        partial_sums.groupBy("equation")
        .applyInArrow(merge_partial_sums, schema)
        .collect()
    )
    sums = np.array([terms for _, terms in equations])
    return sums[:, :-1], sums[:, -1]


def _leave_one_out_bins(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> list[tuple[float, float, float]]:
    """Bin leave-one-out scores on a fixed grid, returning (score, count, positives) per bin."""

    def bin_loo_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design, quality = _build_design_matrix(batch, features)
            leverage = ((design @ gram_inverse) * design).sum(axis=1)
            scores = (design @ weights - leverage * quality) / (1 - leverage)
            bin_ids = np.rint(np.clip(scores, -1, 2) * CALIBRATION_STEPS).astype(
                np.int64
            )
            yield pa.record_batch([bin_ids, quality], ["step", "quality"])

    scored = map_batches(examples, bin_loo_scores, "step long, quality double")
    bins = scored.groupBy("step").agg(F.count("*"), F.sum("quality")).collect()
    return [
        (bin_id / CALIBRATION_STEPS, count, positives)
        for bin_id, count, positives in bins
    ]
