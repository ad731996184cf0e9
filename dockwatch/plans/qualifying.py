"""Filters that select qualifying log rows by transaction type, purchase order, site and reason.

Each lookup is aggregated to one row per join key, with a count of its source rows.
Reports only check that a key exists; the alert rule also multiplies by the count.

Sites, reasons and the calendar do not grow with the log. They can be counted in a single task
and use plain joins, which Spark broadcasts automatically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from dockwatch.functions.times import timestamp_literal
from dockwatch.operators.joins import lookup_join
from dockwatch.settings import Settings
from dockwatch.sources.schemas import EVENT_TIME


def is_monitored_order(po_number_col: str, settings: Settings) -> Column:
    return col(po_number_col).like(settings.po_pattern)


def is_ready_header(settings: Settings) -> Column:
    return col("document_ready_to_reconcile_dttm") >= timestamp_literal(
        settings.reconcile_from
    )


def filter_monitored_transactions(
    tran_log: DataFrame, settings: Settings, *tran_types: str
) -> DataFrame:
    """Return transactions of the given types on monitored purchase orders."""
    return tran_log.filter(
        col("tran_type").isin(*tran_types)
        & is_monitored_order("control_number", settings)
    )


def get_monitored_sites(warehouses: DataFrame, settings: Settings) -> DataFrame:
    """Return each fulfilment site's `wh_id` and row count, `site_rows`."""
    return (
        warehouses.filter(col("type") == settings.site_type)
        .coalesce(1)
        .groupBy("wh_id")
        .agg(count("*").alias("site_rows"))
    )


def get_damage_reasons(
    reasons: DataFrame, settings: Settings, *extra_keys: str
) -> DataFrame:
    """Count receipt damage reasons as `reason_rows`, by `routing_code` and any `extra_keys`."""
    return (
        reasons.filter(col("type") == settings.reason_type)
        .coalesce(1)
        .groupBy(col("reason_id").alias("routing_code"), *extra_keys)
        .agg(count("*").alias("reason_rows"))
    )


def get_ready_orders(
    po_headers: DataFrame, vendors: DataFrame | None, settings: Settings
) -> DataFrame:
    """Return `po_number` and `header_rows` for orders that are ready to reconcile.

    If `vendors` is given, each header counts once per matching vendor row, or once if unmatched.
    """
    ready_headers = po_headers.filter(is_ready_header(settings))
    weight = lit(1)
    if vendors is not None:
        ready_headers = lookup_join(
            ready_headers, vendors.groupBy("vendor_key").count(), ["vendor_key"]
        )
        weight = coalesce("count", weight)
    return ready_headers.groupBy(col("document_number").alias("po_number")).agg(
        F.sum(weight).alias("header_rows")
    )


def filter_by_monitored_sites(
    df: DataFrame, warehouses: DataFrame, settings: Settings
) -> DataFrame:
    """Keep rows whose `wh_id` is a fulfilment site, without join fan-out."""
    sites = warehouses.filter(col("type") == settings.site_type).select("wh_id")
    return df.join(sites, "wh_id", "left_semi").select(*df.columns)


def filter_by_damage_reasons(
    df: DataFrame, reasons: DataFrame, settings: Settings
) -> DataFrame:
    """Keep rows whose `routing_code` is a receipt damage reason, without join fan-out."""
    reason_codes = reasons.filter(col("type") == settings.reason_type).select(
        col("reason_id").alias("routing_code")
    )
    return df.join(reason_codes, "routing_code", "left_semi").select(*df.columns)


def filter_by_ready_orders(
    df: DataFrame, po_headers: DataFrame, settings: Settings
) -> DataFrame:
    """Keep rows of monitored orders that are ready to reconcile, without join fan-out.

    Adds the minimum `vendor_key` across all of the order's headers, ready or not.
    """
    orders = (
        po_headers.filter(is_monitored_order("document_number", settings))
        .groupBy(col("document_number").alias("po_number"))
        .agg(
            F.min("vendor_key").alias("vendor_key"),
            F.max(is_ready_header(settings)).alias("ready"),
        )
        .filter("ready")
        .drop("ready")
    )
    return lookup_join(df, orders, ["po_number"], "inner")


def with_fiscal_period(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the event date's fiscal year and period, or nulls if the date is not in the calendar."""
    with_event_date = df.withColumn("common_date_dttm", col(EVENT_TIME).cast("date"))
    return with_event_date.join(calendar, "common_date_dttm", "left").drop(
        "common_date_dttm"
    )
