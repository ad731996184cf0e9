"""The alert job for a warehouse whose tables are in a catalog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from dockwatch.audits.ledger import reconcile
from dockwatch.folders import get_state_folder
from dockwatch.jobs.alerting import run_alert_job
from dockwatch.settings import DEFAULTS, Settings
from dockwatch.sources.catalog import Sources
from dockwatch.storage.state import AlertState


def alert_and_reconcile(
    spark: SparkSession,
    tables: Mapping[str, str],
    ledger_view: str,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the alert job on catalog tables, and reconcile the updated ledger against the log.

    `tables` maps each source to its qualified name. No source table is modified: `alert_ledger` is
    copied into the state on first use, and the live ledger is published as the view `ledger_view`.
    A missing table or column is recorded as a failure and leaves the ledger and outbox unchanged.
    """
    sources = Sources(spark, tables)
    state = AlertState(get_state_folder(spark, state_dir))
    run_alert_job(sources, state, settings).raise_if_failed()
    state.ledger.publish_as(ledger_view)
    return reconcile(spark.table(ledger_view), sources, settings)
