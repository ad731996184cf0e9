"""Fact tables for the reports: damage findings, incidents and delivery lines.

A finding is one qualifying damage row in the transaction log. Duplicate log rows are each
counted, but lookups only filter rows and never cause join fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from dockwatch.functions.money import cast_decimals_to_double, sum_or_zero
from dockwatch.functions.predicates import all_not_null
from dockwatch.plans import qualifying
from dockwatch.plans.costs import with_damage_cost
from dockwatch.settings import DEFAULTS, Settings
from dockwatch.sources.catalog import Source, Sources
from dockwatch.sources.schemas import EVENT_TIME, INCIDENT_KEY, LINE_KEY


def get_damage_findings(sources: Sources, settings: Settings) -> DataFrame:
    """Return qualifying damage transactions with their order's `vendor_key`."""
    transactions = _get_qualifying_transactions(
        sources, settings, settings.damage_type
    ).drop("tran_type")
    transactions = qualifying.filter_by_damage_reasons(
        transactions, sources["reasons"], settings
    )
    return qualifying.filter_by_ready_orders(
        transactions, sources["po_headers"], settings
    )


def priced_findings(sources: Sources, settings: Settings) -> DataFrame:
    """Return findings with their exact `unit_cost` and `damage_cost`."""
    return with_damage_cost(
        get_damage_findings(sources, settings), sources["po_lines"], "tran_qty"
    )


def priced_incidents(
    sources: Sources, settings: Settings, group_keys: Sequence[str] = INCIDENT_KEY
) -> DataFrame:
    """Aggregate row count, units and exact cost by `group_keys`, which must include `item_number`."""
    totals = (
        get_damage_findings(sources, settings)
        .groupBy(*group_keys)
        .agg(count("*").alias("damage_rows"), F.sum("tran_qty").alias("total_units"))
    )
    return with_damage_cost(totals, sources["po_lines"], "total_units").drop(
        "unit_cost"
    )


def build_delivery_lines(sources: Sources, settings: Settings) -> DataFrame:
    """Aggregate receipts and damage findings for each delivery line that has a receipt.

    A single scan with conditional aggregation avoids a self-join of the transaction log.
    """
    transactions = _get_qualifying_transactions(
        sources, settings, settings.receipt_type, settings.damage_type
    )
    reasons = qualifying.get_damage_reasons(sources["reasons"], settings)
    transactions = transactions.join(reasons, "routing_code", "left")
    is_receipt = col("tran_type") == settings.receipt_type
    lines = (
        transactions.filter(is_receipt | col("reason_rows").isNotNull())
        .groupBy(*LINE_KEY)
        .agg(
            F.min(when(is_receipt, col(EVENT_TIME))).alias("first_received_ts"),
            F.sum(when(is_receipt, col("tran_qty"))).alias("received_units"),
            count_if(~is_receipt).alias("damage_rows"),
            sum_or_zero(when(~is_receipt, col("tran_qty"))).alias("damaged_units"),
        )
        .filter(col("first_received_ts").isNotNull())
        .withColumn("damaged", col("damage_rows") > 0)
    )
    return qualifying.filter_by_ready_orders(lines, sources["po_headers"], settings)


def build_priced_delivery_lines(sources: Sources, settings: Settings) -> DataFrame:
    """Return delivery lines with their exact `damage_cost`, which is 0 if undamaged or unpriced."""
    lines = build_delivery_lines(sources, settings)
    priced = with_damage_cost(lines, sources["po_lines"], "damaged_units")
    return priced.withColumn("damage_cost", coalesce("damage_cost", lit(0)))


def damage_events(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the priced damage fact table: one row per qualifying log row, regardless of age."""
    return cast_decimals_to_double(
        priced_findings(Sources(spark, source), settings)
    ).select(
        "tran_log_id",
        *LINE_KEY,
        "routing_code",
        "start_tran_date",
        EVENT_TIME,
        "loaded_ts",
        "tran_qty",
        "vendor_key",
        "unit_cost",
        "damage_cost",
    )


def receipt_lines(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return good receipts and damage per site, order and item, the basis for all damage rates."""
    lines = build_priced_delivery_lines(Sources(spark, source), settings)
    return cast_decimals_to_double(lines).select(
        *LINE_KEY,
        "vendor_key",
        "first_received_ts",
        "received_units",
        "damage_rows",
        "damaged_units",
        "damage_cost",
    )


def _get_qualifying_transactions(
    sources: Sources, settings: Settings, *tran_types: str
) -> DataFrame:
    transactions = (
        qualifying.filter_monitored_transactions(
            sources["tran_log"], settings, *tran_types
        )
        .filter(all_not_null("item_number", "tran_qty", EVENT_TIME))
        .withColumnRenamed("control_number", "po_number")
    )
    return qualifying.filter_by_monitored_sites(
        transactions, sources["warehouses"], settings
    )
