"""Reliable checkpoints on shared storage that survive executor loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation

from dockwatch.folders import get_shared_folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint `rows` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(rows.observe(observation, *metric_cols)), observation.get
