"""The end-to-end alert job, in its flag-based and five-minute window variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from dockwatch.checkpoints import checkpoint_and_measure
from dockwatch.folders import get_state_folder
from dockwatch.functions.money import format_currency, sum_or_zero
from dockwatch.jobs.costs import with_stored_costs
from dockwatch.jobs.notify import DigestSink, notify_pending
from dockwatch.plans.alerts import RULE_SOURCES, current_alerts, is_recent
from dockwatch.plans.digests import build_messages, paginate_alerts, with_html_body
from dockwatch.settings import DEFAULTS, Settings
from dockwatch.sources.catalog import Source, Sources
from dockwatch.sources.schemas import ALERT_LEDGER_SCHEMA
from dockwatch.storage.history import Run
from dockwatch.storage.ledger import Ledger
from dockwatch.storage.state import AlertState

STAGED_VIEW = "staged_damage_alerts"


def priced(sources: Sources, state: AlertState) -> Sources:
    """After the first run, use the state's cost table instead of rereading all purchase lines."""
    if not state.history.exists():
        return sources
    return with_stored_costs(sources, state.folder / "prices")


def stage_alerts(sources: Sources, settings: Settings, run: Run) -> DataFrame:
    """Checkpoint the current alerts once per run and register the temp view `STAGED_VIEW`."""
    staged_df, metrics = checkpoint_and_measure(
        current_alerts(sources, settings),
        count=count("*"),
        cost=sum_or_zero("total_damage_cost").cast("double"),
    )
    staged_df.createOrReplaceTempView(STAGED_VIEW)
    run.staged_rows, run.staged_cost = metrics["count"], metrics["cost"]
    return staged_df


def record_alerts(
    sources: Sources, ledger: Ledger, settings: Settings, run: Run
) -> None:
    """Stage the current alerts and insert the new ones into the ledger."""
    staged_df = stage_alerts(sources, settings, run)
    run.inserted_rows = ledger.insert_new(
        staged_df, settings.clock, settings.window_start, run.run_id
    )


def run_alert_job(
    sources: Sources,
    state: AlertState,
    settings: Settings,
    sink: DigestSink | None = None,
) -> Run:
    """Detect, record and send alerts once, and return the metrics saved to the run history."""
    with state.running(
        "damage_alert_job", settings.clock, sources, RULE_SOURCES
    ) as run:
        record_alerts(priced(sources, state), state.ledger, settings, run)
        notify_pending(state, settings, run, sink)
    return run


def damage_alert_job(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Detect costly damage, record new incidents, then send pending alerts and mark them notified.

    Returns the ledger after the run. Without `state_dir` the run works on a fresh copy.
    """
    sources = Sources(spark, source)
    state = AlertState(get_state_folder(spark, state_dir))
    run_alert_job(sources, state, settings).raise_if_failed()
    return state.ledger.read()


def ledger_insert_new(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Record the current alerts without sending notifications, and return the inserted rows."""
    sources = Sources(spark, source)
    state = AlertState(get_state_folder(spark, state_dir))
    with state.running(
        "ledger_insert_new", settings.clock, sources, RULE_SOURCES
    ) as run:
        record_alerts(priced(sources, state), state.ledger, settings, run)
    return state.ledger.just_written(run.run_id)


def recent_alert_job(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Record new incidents and post a digest of the ledger rows from the last few minutes.

    Notification flags are ignored. Nothing is written to the ledger or the outbox unless an
    incident falls in that window. Returns the recent ledger rows with the digest's two summary
    metrics: the recent row count and the total cost of all current alerts.
    """
    sources = Sources(spark, source)
    state = AlertState(get_state_folder(spark, state_dir))
    recent_filter = is_recent(settings)
    with state.running(
        "recent_alert_job", settings.clock, sources, RULE_SOURCES
    ) as run:
        staged_df = stage_alerts(priced(sources, state), settings, run)
        recent_df = state.ledger.read().filter(recent_filter)
        # A recent staged alert is either new or already stored, so this can be checked up front.
        if not (staged_df.filter(recent_filter).isEmpty() and recent_df.isEmpty()):
            run.inserted_rows = state.ledger.insert_new(
                staged_df, settings.clock, settings.window_start, run.run_id
            )
            recent_df, metrics = checkpoint_and_measure(
                state.ledger.read().filter(recent_filter), count=count("*")
            )
            run.digested_rows = metrics["count"]
            _post_recent_digest(recent_df, state, settings, run)
    return recent_df.withColumns(
        {
            "recent_rows": lit(run.digested_rows).cast("long"),
            "staged_cost": lit(run.staged_cost),
        }
    )


def _post_recent_digest(
    recent_df: DataFrame, state: AlertState, settings: Settings, run: Run
) -> None:
    """Post the digest. The same rows with different totals count as a new digest, not a retry."""
    dedup_key = f"recent-{run.digested_rows}-{run.staged_cost:.2f}"
    pages_df = paginate_alerts(
        recent_df, settings.page_rows, cells=ALERT_LEDGER_SCHEMA.names
    )
    documents_df = with_html_body(
        pages_df,
        settings,
        lit(run.digested_rows),
        format_currency(lit(run.staged_cost)),
    )
    state.outbox.post(
        build_messages(documents_df, settings.routing, scope=dedup_key),
        occasion=dedup_key,
    )
