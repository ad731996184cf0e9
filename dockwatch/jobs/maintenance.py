"""Ledger maintenance jobs: backfill, compaction and export."""

from __future__ import annotations

import zlib
from dataclasses import dataclass, replace
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from dockwatch.folders import get_state_folder
from dockwatch.functions.times import EPOCH
from dockwatch.operators.ordered import number_rows
from dockwatch.plans.alerts import RULE_SOURCES, AlertRule
from dockwatch.settings import DEFAULTS, Settings
from dockwatch.sources.catalog import Source, Sources
from dockwatch.sources.schemas import EVENT_TIME, INCIDENT_KEY, LINE_KEY
from dockwatch.sources.validation import validate_schemas
from dockwatch.storage.ledger import Ledger
from dockwatch.storage.state import AlertState
from dockwatch.storage.tables import StoredTable

ROWS_PER_SPAN = 2_000_000_000


@dataclass
class DateSpan:
    """An inclusive date range and the number of damage rows in it."""

    first_day: date
    last_day: date
    rows: int

    def label(self, settings: Settings) -> str:
        """Return the span's idempotency key, which changes with the row count or rule settings."""
        settings_hash = zlib.crc32(repr(replace(settings, clock=EPOCH)).encode())
        return (
            f"backfill-{self.first_day}-{self.last_day}-{self.rows}-{settings_hash:08x}"
        )


def split_history_into_spans(
    log_df: DataFrame, settings: Settings, rows_per_span: int
) -> list[DateSpan]:
    """Split the damage history into spans of up to `rows_per_span` rows, or one oversized day."""
    daily_counts = (
        log_df.filter(
            (col("tran_type") == settings.damage_type) & col(EVENT_TIME).isNotNull()
        )
        .groupBy(col(EVENT_TIME).cast("date"))
        .count()
        .collect()  # One row per calendar day.
    )
    spans = []
    for day, row_count in sorted(daily_counts):
        if spans and spans[-1].rows + row_count <= rows_per_span:
            spans[-1].last_day = day
            spans[-1].rows += row_count
        else:
            spans.append(DateSpan(day, day, row_count))
    return spans


def backfill(
    sources: Sources,
    ledger: Ledger,
    settings: Settings,
    rows_per_span: int = ROWS_PER_SPAN,
) -> int:
    """Backfill costly incidents from the full history, and return the number inserted.

    Each span is committed separately, so an interruption loses at most one span of work. A restart
    skips completed spans. Even if it splits the history differently, existing incidents are not
    duplicated.
    """
    ledger.create()
    spans = split_history_into_spans(sources["tran_log"], settings, rows_per_span)
    pending_spans = [
        span for span in spans if not ledger.has_write(span.label(settings))
    ]
    rule = AlertRule.of(sources, settings)
    if len(pending_spans) > 1:
        rule = rule.checkpointed()
    inserted_count = 0
    for span in pending_spans:
        start = datetime.combine(span.first_day, time.min)
        end = datetime.combine(span.last_day, time.max)
        alerts_df = rule.alerts(sources.events_between(start, end)["tran_log"])
        inserted_count += ledger.insert_new(
            alerts_df, settings.clock, start, span.label(settings)
        )
    return inserted_count


def ledger_backfill(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Create an empty ledger if none exists, backfill it from the full log and return it."""
    sources = Sources(spark, source)
    state = AlertState(get_state_folder(spark, state_dir))
    with state.history.recording("ledger_backfill", settings.clock) as run:
        validate_schemas(sources, RULE_SOURCES)
        run.inserted_rows = backfill(sources, state.ledger, settings)
    return state.ledger.read()


def ledger_compaction(
    spark: SparkSession, source: Source, state_dir: str | None = None
) -> DataFrame:
    """Compact the ledger to one row per incident; `source_rows` counts the rows merged into it."""
    ledger = AlertState.open(Sources(spark, source), state_dir).ledger
    ledger.compact()
    return ledger.entries().drop("entry_id")


def ledger_export_newest_first(
    spark: SparkSession, source: Source, state_dir: str | None = None
) -> DataFrame:
    """Write the full ledger to `export/`, globally sorted, with a row number for pagination.

    The output files follow the same order. Exports the state's ledger if it exists, and
    otherwise the source table.
    """
    state = AlertState(get_state_folder(spark, state_dir))
    if state.ledger.exists():
        ledger_df = state.ledger.read()
    else:
        ledger_df = Sources(spark, source)["alert_ledger"]
    incidents_df = ledger_df.select(*INCIDENT_KEY, "total_units", "total_damage_cost")
    sort_cols = [desc(EVENT_TIME), *LINE_KEY, "total_damage_cost", "total_units"]
    numbered_df = number_rows(incidents_df, [], sort_cols, "row_position").select(
        "row_position", *incidents_df.columns
    )
    export_table = StoredTable(state.folder / "export", numbered_df.schema)
    export_table.rewrite(lambda _: numbered_df)
    return export_table.read()
