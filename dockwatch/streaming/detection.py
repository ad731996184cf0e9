"""Streaming detection and notification of high-cost damage."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from dockwatch.checkpoints import checkpoint
from dockwatch.folders import Folder, get_state_folder
from dockwatch.functions.times import timestamp_literal
from dockwatch.jobs.alerting import priced, record_alerts
from dockwatch.jobs.costs import CostTable
from dockwatch.jobs.notify import notify_pending
from dockwatch.plans.alerts import RULE_SOURCES, current_alerts
from dockwatch.plans.costs import ORDER_TIME, PART_NUMBER
from dockwatch.plans.digests import row_html
from dockwatch.plans.events import get_damage_findings
from dockwatch.settings import DEFAULTS, Settings
from dockwatch.sources.catalog import Source, Sources
from dockwatch.sources.schemas import (
    EVENT_TIME,
    INCIDENT_KEY,
    TEXT,
    TIME,
    TRAN_LOG_SCHEMA,
    columns,
)
from dockwatch.sources.validation import validate_schemas
from dockwatch.storage.ledger import INITIAL
from dockwatch.storage.state import AlertState
from dockwatch.storage.tables import StateTable, StoredTable
from dockwatch.streaming.arrivals import (
    MicroBatch,
    read_damage_stream,
    for_each_micro_batch,
    read_source_stream,
)

DETECT_JOB = "detect"
LOG_INCIDENT_KEY = ("wh_id", "control_number", "item_number", EVENT_TIME)
INCIDENT_SCHEMA = columns(
    wh_id=TEXT, po_number=TEXT, item_number=TEXT, start_tran_date_time=TIME
)


def stream_detect(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply the alert rule to the log stream, and return the ledger rows this job has inserted.

    Rows within the window are kept as state, because an incident can span several micro-batches.
    Each micro-batch re-evaluates the incidents it affects, using all their rows so far.
    """
    sources = Sources(spark, source)
    validate_schemas(sources, RULE_SOURCES)
    state = AlertState.open(sources, state_dir)

    def process_batch(batch: MicroBatch) -> None:
        window_table = _get_window_state_table(
            state.folder / DETECT_JOB, batch.settings
        )
        window_table.append(batch.rows, batch.label)
        affected_rows = window_table.read_touched_by(batch.label, LOG_INCIDENT_KEY)
        _insert_new_alerts(sources.replacing(tran_log=affected_rows), state, batch)

    for_each_micro_batch(
        _read_window_stream(sources, settings),
        process_batch,
        state.folder / DETECT_JOB,
        settings,
    )
    return state.ledger.written_as(DETECT_JOB)


def stream_alert_job(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the full alert job on every micro-batch instead of on a schedule, and return the ledger.

    Each micro-batch re-evaluates the whole window, so an incident is still recorded if its order
    becomes ready or its item is priced later. The job can resume from `stream_detect`'s state.
    """
    sources = Sources(spark, source)
    state = AlertState.open(sources, state_dir)

    def process_batch(batch: MicroBatch) -> None:
        batch_settings = batch.settings
        with state.running(
            "stream_alert_job", batch_settings.clock, sources, RULE_SOURCES
        ) as run:
            window_table = _get_window_state_table(
                state.folder / DETECT_JOB, batch_settings
            )
            window_table.append(batch.rows, batch.label)
            window_sources = priced(sources, state).replacing(
                tran_log=window_table.read()
            )
            record_alerts(window_sources, state.ledger, batch_settings, run)
            notify_pending(state, settings, run)
        run.raise_if_failed()

    for_each_micro_batch(
        _read_window_stream(sources, settings),
        process_batch,
        state.folder / DETECT_JOB,
        settings,
    )
    return state.ledger.read()


def stream_detect_live_prices(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Detect alerts from the log and purchase line streams; return the rows this job has inserted.

    Each micro-batch ingests all available purchase lines and re-evaluates the whole window, so a
    new price, or an order that has become ready, can turn an earlier incident into an alert. With
    a poll interval the job runs continuously, and the window advances with wall-clock time.
    """
    sources = Sources(spark, source)
    validate_schemas(sources, RULE_SOURCES)
    state = AlertState.open(sources, state_dir)
    folder = state.folder / "live_prices"
    cost_table = CostTable(folder / "costs")

    def process_batch(batch: MicroBatch) -> None:
        rows = checkpoint(batch.rows)
        is_log_row = col("tran_type").isNotNull()
        window_table = _get_window_state_table(folder, batch.settings)
        window_table.append(rows.filter(is_log_row), batch.label)
        cost_table.merge(rows.filter(~is_log_row))
        window_sources = sources.replacing(
            tran_log=window_table.read(), po_lines=cost_table.as_po_lines()
        )
        _insert_new_alerts(window_sources, state, batch)

    # Alerts are never retracted, so ingest all available prices before evaluating damage.
    uncapped_settings = replace(settings, files_per_arrival=None)
    purchases = read_source_stream(sources, "po_lines", uncapped_settings).select(
        PART_NUMBER, ORDER_TIME, "unit_cost"
    )
    combined_stream = _read_window_stream(sources, settings).unionByName(
        purchases, allowMissingColumns=True
    )
    for_each_micro_batch(combined_stream, process_batch, folder, settings)
    return state.ledger.written_as(folder.name)


def stream_notify(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build digests from pending ledger rows as they arrive, and mark those rows as notified.

    Use this when another system writes the ledger. Each micro-batch is copied into the state's
    ledger and notified from there. A failed delivery stops the stream, so a restart replays the
    same micro-batch and builds the same digests. Returns every row included in a digest.
    """
    state = AlertState(get_state_folder(spark, state_dir))
    if state.ledger.has_write(INITIAL):
        raise ValueError(
            f"{state_dir} has another job's ledger; give this stream its own folder"
        )

    def process_batch(batch: MicroBatch) -> None:
        with state.history.recording("stream_notify", batch.settings.clock) as run:
            run.inserted_rows = state.ledger.import_rows(batch.rows, batch.label)
            notify_pending(state, settings, run, scope=batch.label)
        run.raise_if_failed()

    ledger_stream = read_source_stream(Sources(spark, source), "alert_ledger", settings)
    for_each_micro_batch(
        ledger_stream, process_batch, state.folder / "notify", settings
    )
    digest_alerts = state.outbox.listed_alerts()
    return digest_alerts.select(
        "digest_id", *INCIDENT_KEY, row_html().alias("row_html")
    )


def stream_dedup(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Emit each incident in the window once, regardless of cost; return all emitted so far.

    The output table is the only state, and only its rows within the window are checked for
    duplicates. The window advances with the clock rather than with event time, so a future-dated
    row cannot evict other rows.
    """
    sources = Sources(spark, source)
    folder = get_state_folder(spark, state_dir) / "dedup"
    output_table = StoredTable(folder / "announced", INCIDENT_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        findings = get_damage_findings(batch.as_log_of(sources), settings)
        in_window = _is_in_window(batch.settings)
        incidents = findings.filter(in_window).select(*INCIDENT_KEY).distinct()
        output_table.append_unseen(
            incidents, INCIDENT_KEY, among=lambda: output_table.read().filter(in_window)
        )

    for_each_micro_batch(
        _read_window_stream(sources, settings), process_batch, folder, settings
    )
    return output_table.read()


def _insert_new_alerts(sources: Sources, state: AlertState, batch: MicroBatch) -> int:
    settings = batch.settings
    alerts = current_alerts(sources, settings)
    return state.ledger.insert_new(
        alerts, settings.clock, settings.window_start, batch.label
    )


def _get_window_state_table(folder: Folder, settings: Settings) -> StateTable:
    return StateTable(
        folder / "window_rows", TRAN_LOG_SCHEMA, retain=_is_in_window(settings)
    )


def _is_in_window(settings: Settings) -> Column:
    return col(EVENT_TIME) >= timestamp_literal(settings.window_start)


def _read_window_stream(sources: Sources, settings: Settings) -> DataFrame:
    return read_damage_stream(sources, settings).filter(_is_in_window(settings))
