"""Reconcile the alert ledger against the transaction log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnull, lit, struct, when

from dockwatch.functions.money import cast_decimals_to_double
from dockwatch.functions.times import HOUR, ceil_time
from dockwatch.plans.costs import with_damage_cost
from dockwatch.plans.events import get_damage_findings, priced_incidents
from dockwatch.settings import DEFAULTS, Settings
from dockwatch.sources.catalog import Source, Sources
from dockwatch.sources.schemas import EVENT_TIME, INCIDENT_KEY
from dockwatch.storage.state import read_ledger

COST_TOLERANCE = 0.005


def ledger_reconciliation(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    live_state: str | None = None,
) -> DataFrame:
    """Compare each incident's first ledger row with the full log at current prices.

    `status` is 'same' or 'changed' if the incident is in both, 'missing' if it is not in the
    ledger, and 'ledger_only' if the log no longer supports an alert.
    """
    sources = Sources(spark, source)
    return reconcile(read_ledger(sources, live_state), sources, settings).drop(
        "notified"
    )


def reconcile(ledger: DataFrame, sources: Sources, settings: Settings) -> DataFrame:
    """Reconcile each incident, setting `notified` if any of its ledger rows was notified."""
    first_write = F.min(struct("inserted_ts", "total_damage_cost", "total_units"))
    recorded_alerts = ledger.groupBy(*INCIDENT_KEY).agg(
        first_write["total_units"].alias("ledger_units"),
        first_write["total_damage_cost"].alias("ledger_cost"),
        bool_or("email_notified").alias("notified"),
    )
    current_alerts = (
        priced_incidents(sources, settings)
        .filter(col("damage_cost") > settings.threshold)
        .select(
            *INCIDENT_KEY,
            col("total_units").alias("current_units"),
            col("damage_cost").cast("double").alias("current_cost"),
        )
    )
    same_units = col("ledger_units") == col("current_units")
    same_cost = F.abs(col("ledger_cost") - col("current_cost")) < COST_TOLERANCE
    status = (
        when(isnull("ledger_cost"), "missing")
        .when(isnull("current_cost"), "ledger_only")
        .when(same_units & same_cost, "same")
        .otherwise("changed")
    )
    return recorded_alerts.join(current_alerts, [*INCIDENT_KEY], "full").select(
        *INCIDENT_KEY,
        status.alias("status"),
        *["ledger_units", "ledger_cost", "current_units", "current_cost"],
        coalesce("notified", lit(False)).alias("notified"),
    )


def scheduled_alert_replay(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    every: timedelta = HOUR,
) -> DataFrame:
    """Simulate which alerts a scheduled job (hourly by default) would have recorded, and when.

    The job is not actually run. An incident can first exceed the threshold only when a new row
    arrives, so each row is assigned to the next run by arrival time and added to a running total.
    Each incident's window partition has one row per such run, regardless of its log row count.
    """
    sources = Sources(spark, source)
    cumulative_window = Window.partitionBy(*INCIDENT_KEY).orderBy("recorded_ts")
    totals_by_run = (
        get_damage_findings(sources, settings)
        .withColumn("recorded_ts", ceil_time(col("loaded_ts"), every))
        .filter(col(EVENT_TIME) >= col("recorded_ts") - lit(settings.lookback))
        .groupBy(*INCIDENT_KEY, "recorded_ts")
        .agg(F.sum("tran_qty").alias("new_units"))
        .withColumn("total_units", F.sum("new_units").over(cumulative_window))
    )
    cost = col("damage_cost")
    alert_struct = struct("recorded_ts", "total_units", cost.alias("total_damage_cost"))
    first_alerts = (
        with_damage_cost(totals_by_run, sources["po_lines"], "total_units")
        .filter(cost > settings.threshold)
        .groupBy(*INCIDENT_KEY)
        .agg(F.min(alert_struct).alias("first"))
    )
    return cast_decimals_to_double(first_alerts.select(*INCIDENT_KEY, "first.*"))
