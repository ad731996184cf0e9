"""Audit how the threshold, lookback window and pricing method affect alert coverage."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    when,
)

from dockwatch.functions.money import cast_decimals_to_double, sum_or_zero
from dockwatch.functions.times import timestamp_literal
from dockwatch.operators.joins import as_of_join
from dockwatch.plans.costs import ORDER_TIME, PART_NUMBER
from dockwatch.plans.events import priced_incidents
from dockwatch.settings import DEFAULTS, Settings
from dockwatch.sources.catalog import Source, Sources
from dockwatch.sources.schemas import EVENT_TIME, INCIDENT_KEY


def threshold_sensitivity(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    thresholds: Sequence[int] = (250, 500, 1000, 2500, 5000),
    lookback_hours: Sequence[int] = (1, 24, 168, 720),
) -> DataFrame:
    """Report the alert count and share of damage cost for each threshold and lookback.

    Incidents are pre-aggregated by site, the shortest lookback that includes them and the highest
    threshold they exceed. Only this small aggregate is evaluated against every combination.
    """
    if min(thresholds) < 0:
        raise ValueError("thresholds must not be negative")
    start_times = {
        hours: settings.clock - timedelta(hours=hours)
        for hours in sorted(lookback_hours)
    }
    windowed_sources = Sources(spark, source).events_between(min(start_times.values()))
    cost = col("damage_cost")
    lookback_cases = [
        when(col(EVENT_TIME) >= timestamp_literal(start), hours)
        for hours, start in start_times.items()
    ]
    threshold_cases = [
        when(cost > threshold, threshold)
        for threshold in sorted(thresholds, reverse=True)
    ]
    bucket_totals = (
        priced_incidents(windowed_sources, settings)
        .filter(cost > 0)
        .groupBy(
            "wh_id",
            coalesce(*lookback_cases).alias("age"),
            coalesce(*threshold_cases).alias("passes"),
        )
        .agg(count("*").alias("incidents"), F.sum(cost).alias("damage_cost"))
    )
    # A placeholder row ensures every combination appears even when there are no incidents.
    placeholder_df = spark.range(1, numPartitions=1).select()
    in_window = col("age") <= col("lookback_hours")
    is_alert = in_window & (col("passes") >= col("threshold"))
    alert_cost = sum_or_zero(when(is_alert, cost)).cast("double")
    return (
        bucket_totals.unionByName(placeholder_df, allowMissingColumns=True)
        .withColumn("threshold", explode(lit(sorted(set(thresholds)))))
        .withColumn("lookback_hours", explode(lit(list(start_times))))
        .groupBy("threshold", "lookback_hours")
        .agg(
            sum_or_zero(when(is_alert, col("incidents"))).alias("alerts"),
            count_distinct(when(is_alert, col("wh_id"))).alias("sites"),
            alert_cost.alias("alert_cost"),
            (alert_cost / F.sum(when(in_window, cost)).cast("double")).alias(
                "cost_share"
            ),
        )
    )


def split_damage_orders(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find orders whose total damage at a site exceeds the threshold while no incident does."""
    orders = (
        priced_incidents(Sources(spark, source), settings)
        .filter(col("damage_cost").isNotNull())
        .groupBy("wh_id", "po_number")
        .agg(
            count("*").alias("incidents"),
            count_distinct("item_number").alias("item_count"),
            F.sum("damage_cost").alias("total_damage_cost"),
            F.max("damage_cost").alias("largest_incident_cost"),
            F.min(EVENT_TIME).alias("first_ts"),
            F.max(EVENT_TIME).alias("last_ts"),
        )
        .filter(col("total_damage_cost") > settings.threshold)
        .filter(col("largest_incident_cost") <= settings.threshold)
    )
    return cast_decimals_to_double(orders)


def damage_cost_at_event_time(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each incident's cost as of its event time with its cost at the latest price.

    `decision_differs` flags incidents that exceed the threshold at only one of the two prices.
    """
    sources = Sources(spark, source)
    incidents = priced_incidents(sources, settings).select(
        *INCIDENT_KEY, "total_units", col("damage_cost").alias("latest_cost")
    )
    prices = (
        sources["po_lines"]
        .select(PART_NUMBER, ORDER_TIME, "unit_cost")
        .toDF("item_number", "price_ts", "price")
    )
    is_latest_cost_alert, is_event_time_alert = [
        coalesce(col(cost_col) > settings.threshold, lit(False))
        for cost_col in ("latest_cost", "event_time_cost")
    ]
    repriced = (
        as_of_join(incidents, prices, ["item_number"], EVENT_TIME, "price_ts")
        .withColumn("event_time_cost", col("total_units") * col("price"))
        .withColumn("decision_differs", is_latest_cost_alert != is_event_time_alert)
    )
    return cast_decimals_to_double(repriced.drop("price"))
