"""Helpers for reading sources as streams and processing them in micro-batches."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame

from dockwatch.folders import Folder
from dockwatch.plans.narrowing import prune_lookup_sources
from dockwatch.plans.qualifying import filter_monitored_transactions
from dockwatch.settings import Settings
from dockwatch.sources.catalog import Sources
from dockwatch.sources.validation import validate_schemas


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch. `label` is stable across replays; `settings.clock` is its processing time."""

    rows: DataFrame
    label: str
    settings: Settings

    def as_log_of(self, sources: Sources) -> Sources:
        """Return `sources` with this batch as `tran_log` and the lookup tables pruned to match."""
        return prune_lookup_sources(
            sources.replacing(tran_log=self.rows), self.settings
        )


def read_source_stream(
    sources: Sources, table_name: str, settings: Settings
) -> DataFrame:
    validate_schemas(sources, [table_name], optional=())
    return sources.stream(table_name, settings.files_per_arrival)


def read_damage_stream(sources: Sources, settings: Settings) -> DataFrame:
    """Stream damage rows for monitored orders. Only filters set here are pushed down to the scan."""
    tran_log = read_source_stream(sources, "tran_log", settings)
    return filter_monitored_transactions(tran_log, settings, settings.damage_type)


def for_each_micro_batch(
    stream: DataFrame,
    handler: Callable[[MicroBatch], object],
    folder: Folder,
    settings: Settings,
) -> None:
    """Call `handler` on each micro-batch of `stream`, resuming from the checkpoint in `folder`.

    Without a poll interval, this processes all available data with a fixed clock and returns.
    With one, it runs until the query is stopped, and the clock advances with wall-clock time.
    Each batch is labelled `<folder name>-<batch id>`.
    """
    start_time = time.monotonic()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        elapsed = timedelta(
            seconds=time.monotonic() - start_time if settings.poll_interval else 0
        )
        batch_settings = replace(settings, clock=settings.clock + elapsed)
        handler(MicroBatch(batch_df, f"{folder.name}-{batch_id}", batch_settings))

    writer = stream.writeStream.option(
        "checkpointLocation", f"{folder.path}/checkpoint"
    )
    if settings.poll_interval:
        writer = writer.trigger(
            processingTime=f"{settings.poll_interval.total_seconds()} seconds"
        )
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
