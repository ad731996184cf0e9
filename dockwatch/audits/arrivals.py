"""Audit how late-arriving and duplicate log records affect alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from dockwatch.functions.money import cast_decimals_to_double, sum_or_zero
from dockwatch.functions.times import SECOND, count_time_steps
from dockwatch.operators.ordered import running_sum
from dockwatch.plans.costs import with_damage_cost
from dockwatch.plans.events import get_damage_findings
from dockwatch.settings import DEFAULTS, Settings
from dockwatch.sources.catalog import Source, Sources
from dockwatch.sources.schemas import EVENT_TIME, INCIDENT_KEY


def late_arrival_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the ingestion lag of damage transactions, in seconds, by site and load date.

    Transactions are deduplicated, and future-dated ones have a negative lag. The median and the
    95th percentile are exact observed values, not interpolated.
    """
    lag = col("lag")
    lag_counts = (
        Sources(spark, source)["tran_log"]
        .filter(
            (col("tran_type") == settings.damage_type) & col(EVENT_TIME).isNotNull()
        )
        .select(
            "tran_log_id",
            "wh_id",
            col("loaded_ts").cast("date").alias("load_date"),
            count_time_steps(col(EVENT_TIME), col("loaded_ts"), SECOND).alias("lag"),
        )
        .distinct()
        .groupBy("wh_id", "load_date", "lag")
        .agg(count("*").alias("rows"))
    )
    return (
        running_sum(
            lag_counts,
            ["wh_id", "load_date"],
            ["lag"],
            totals=True,
            counted=col("rows"),
        )
        .groupBy("wh_id", "load_date")
        .agg(
            F.sum("rows").alias("row_count"),
            _count_rows_where(lag < 0).alias("future_rows"),
            _count_rows_where(lag > 5 * 60).alias("over_5_minutes"),
            _count_rows_where(lag > 24 * 60 * 60).alias("over_24_hours"),
            _lag_percentile(50).alias("median_lag"),
            _lag_percentile(95).alias("p95_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


def redelivery_inflation_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find incidents whose alert decision changes because of duplicate log rows.

    The alert rule does not deduplicate log rows. `effect` is 'false_alert' if duplicates push an
    incident above the threshold, and 'hidden_alert' if duplicate reversals push it below.
    """
    sources = Sources(spark, source)
    incidents = (
        get_damage_findings(sources, settings)
        .groupBy("tran_log_id", *INCIDENT_KEY, "tran_qty")
        .count()
        .groupBy(*INCIDENT_KEY)
        .agg(
            F.sum(col("count") - 1).alias("extra_copies"),
            F.sum(col("count") * col("tran_qty")).alias("delivered_units"),
            F.sum("tran_qty").alias("booked_units"),
        )
        .filter(col("extra_copies") > 0)
    )
    delivered_cost = col("damage_cost")
    booked_cost = col("booked_units") * col("unit_cost")
    is_alert = delivered_cost > settings.threshold
    misclassified = (
        with_damage_cost(incidents, sources["po_lines"], "delivered_units")
        .filter(is_alert != (booked_cost > settings.threshold))
        .select(
            *INCIDENT_KEY,
            "extra_copies",
            delivered_cost.alias("delivered_cost"),
            booked_cost.alias("booked_cost"),
            when(is_alert, "false_alert").otherwise("hidden_alert").alias("effect"),
        )
    )
    return cast_decimals_to_double(misclassified)


def _count_rows_where(condition: Column) -> Column:
    return sum_or_zero(when(condition, col("rows")))


def _lag_percentile(percentile: int) -> Column:
    """Return the group's lag at `percentile` (0-100), using the nearest-rank method."""
    reaches_percentile = col("counted") * 100 >= col("counted_total") * percentile
    return F.min(when(reaches_percentile, col("lag")))
