"""Fault-injection drills for the alert job, run on a fresh copy of the real ledger.

Each drill runs the production steps under one failure scenario and returns the persisted result.
Run them to validate a new cluster or file system before using it for the ledger.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockwatch.checkpoints import checkpoint
from dockwatch.folders import get_state_folder
from dockwatch.functions.predicates import is_pending
from dockwatch.functions.times import timestamp_literal
from dockwatch.jobs.alerting import record_alerts, run_alert_job
from dockwatch.jobs.notify import notify_pending
from dockwatch.plans.alerts import RULE_SOURCES
from dockwatch.plans.digests import build_digest_messages
from dockwatch.settings import DEFAULTS, Settings
from dockwatch.sources.catalog import Source, Sources
from dockwatch.storage.state import AlertState


def damage_alert_job_restart(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    downtime: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Stop a run between recording and notifying, and let the next run recover from storage.

    The first run takes place `downtime` before `settings.clock` and reads the log as of that time.
    Returns the ledger rows that the second run marked as notified.
    """
    sources = Sources(spark, source)
    earlier_settings = replace(settings, clock=settings.clock - downtime)
    stopped_state = AlertState.open(sources, None)
    with stopped_state.running(
        "damage_alert_job", earlier_settings.clock, sources, RULE_SOURCES
    ) as run:
        record_alerts(
            sources.loaded_by(earlier_settings.clock),
            stopped_state.ledger,
            earlier_settings,
            run,
        )
        run.status = "stopped"

    resumed_state = AlertState.open(sources, stopped_state.folder.path)
    run_alert_job(sources, resumed_state, settings).raise_if_failed()
    return resumed_state.ledger.marked()


def run_metrics(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, runs: int = 2
) -> DataFrame:
    """Rerun the job with the same clock and return the run history. Reruns should be no-ops."""
    sources = Sources(spark, source)
    state = AlertState.open(sources, None)
    for _ in range(runs):
        run_alert_job(sources, state, settings)
    return state.history.read().select(
        "run_number",
        "status",
        "staged_rows",
        "inserted_rows",
        "pending_rows",
        "pending_cost",
        "duration_seconds",
    )


def delivery_failure_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Simulate a digest sink outage and return the audit records of the unsent alerts."""
    state = AlertState.open(Sources(spark, source), None)
    with state.history.recording("notify_cycle", settings.clock) as run:
        notify_pending(state, settings, run, sink=_failing_sink)
    return state.unsent.read().drop("run_id")


def digest_outbox(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Post the pending digests twice to simulate a retry, and return the deduplicated outbox."""
    pending_df = Sources(spark, source)["alert_ledger"].filter(
        is_pending(settings.threshold)
    )
    messages = checkpoint(build_digest_messages(pending_df, settings))
    outbox = AlertState(get_state_folder(spark, None)).outbox
    outbox.post(messages)
    outbox.post(messages)
    return outbox.read()


def ledger_mark_notified(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    delay: timedelta = timedelta(hours=26),
) -> DataFrame:
    """Acknowledge a digest that was built `delay` ago. Rows inserted since must stay pending.

    Returns the full updated ledger.
    """
    ledger = AlertState.open(Sources(spark, source), None).ledger
    built_at = timestamp_literal(settings.clock - delay)
    ledger.mark_notified(
        ledger.pending(settings.threshold).filter(col("inserted_ts") <= built_at)
    )
    return ledger.read()


def _failing_sink(messages: DataFrame) -> None:
    raise ConnectionError("the digest sink is switched off for this drill")
