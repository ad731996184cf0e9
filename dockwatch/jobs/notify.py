"""Send the ledger's pending alerts: build digests, deliver them, then mark the rows notified."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from dockwatch.checkpoints import checkpoint_and_measure
from dockwatch.folders import get_state_folder
from dockwatch.functions.money import sum_or_zero
from dockwatch.plans.digests import build_digest_messages
from dockwatch.settings import DEFAULTS, Settings
from dockwatch.sources.catalog import Source, Sources
from dockwatch.storage.history import Run
from dockwatch.storage.state import AlertState

logger = logging.getLogger(__name__)

# Receives the addressed digest messages, and raises if it cannot accept all of them.
DigestSink = Callable[[DataFrame], object]

DELIVERY_FAILED = "delivery_failed"


def notify_pending(
    state: AlertState,
    settings: Settings,
    run: Run,
    sink: DigestSink | None = None,
    scope: str = "",
) -> None:
    """Send digests of all pending alerts to `sink` (the outbox by default) and mark them notified.

    Pending rows are checkpointed once, so the totals, digests and flags cover the same rows.
    Flags are written last for at-least-once delivery: an interruption can duplicate a digest but
    never loses an alert. If the sink fails, the alerts stay pending and are recorded as unsent,
    and the error is stored on `run`.
    """
    backlog = state.ledger.backlog(settings.threshold)
    pending_df, metrics = checkpoint_and_measure(
        backlog.entries, count=count("*"), cost=sum_or_zero("total_damage_cost")
    )
    run.pending_rows, run.pending_cost = metrics["count"], metrics["cost"]
    if run.pending_rows:
        messages = build_digest_messages(pending_df, settings, scope)
        deliver = sink or partial(
            state.outbox.post, occasion=f"after-{backlog.since.entries}"
        )
        try:
            deliver(messages)
        except Exception as error:
            logger.exception(
                "%d alerts were not delivered and stay pending", run.pending_rows
            )
            run.fail(DELIVERY_FAILED, error)
            state.unsent.append(pending_df.withColumn("run_id", lit(run.run_id)))
            return
    run.digested_rows = state.ledger.settle(backlog._replace(entries=pending_df))


def delivery_status(state: AlertState) -> DataFrame:
    """Return outbox totals and ledger counts by notification status for each site."""
    outbox_totals_df = (
        state.outbox.listed_alerts()
        .groupBy("wh_id")
        .agg(
            count_distinct("digest_id").alias("digests"),
            count("*").alias("listed_rows"),
            F.sum("total_damage_cost").alias("listed_cost"),
        )
    )
    is_notified = col("email_notified")
    status_counts_df = (
        state.ledger.read()
        .groupBy("wh_id")
        .agg(
            count_if(is_notified).alias("notified_rows"),
            count_if(~is_notified).alias("unnotified_rows"),
            count_if(is_notified.isNull()).alias("unknown_rows"),
        )
    )
    return outbox_totals_df.join(status_counts_df, "wh_id", "right").fillna(0)


def notify_cycle(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Drain the ledger's backlog into the outbox, and report each site's delivery status."""
    state = AlertState(get_state_folder(spark, state_dir))
    with state.running("notify_cycle", settings.clock, Sources(spark, source)) as run:
        notify_pending(state, settings, run)
    run.raise_if_failed()
    return delivery_status(state)
