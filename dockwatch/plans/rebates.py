"""Rebate deals and their vendors. Rebates never affect alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dockwatch.operators.joins import lookup_join, salted_join
from dockwatch.settings import DEFAULTS, Settings
from dockwatch.sources.catalog import Source, Sources

SUPPLIER_COLUMN = "supplier_site_number"


def supplier_number() -> Column:
    """Cast `vendor_key` to the deals join key. Keys compare as strings: 42 does not match '0042'."""
    return col("vendor_key").cast("string")


def filter_accepted_deals(deals: DataFrame, settings: Settings) -> DataFrame:
    return deals.filter(col("dh_deal_status") == settings.deal_status)


def get_active_rebate_suppliers(deals: DataFrame, settings: Settings) -> DataFrame:
    """Return distinct suppliers with an accepted deal that has started and ends after today."""
    started = col("dh_deal_start_date") <= settings.today
    not_ended = col("dh_deal_end_date") > settings.today
    return (
        filter_accepted_deals(deals, settings)
        .filter(started & not_ended)
        .select(SUPPLIER_COLUMN)
        .distinct()
    )


def active_rebate_vendors(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return vendors with an accepted rebate deal that is active today."""
    return get_active_rebate_suppliers(Sources(spark, source)["deals"], settings)


def damage_vendor_lookup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich every damage transaction with vendor and rebate status via its order's headers.

    A transaction appears once per matching header, or once with `header_found` false if unmatched.
    """
    sources = Sources(spark, source)
    rebate_suppliers = get_active_rebate_suppliers(
        sources["deals"], settings
    ).withColumn("rebate_active", lit(True))
    headers = sources["po_headers"].select(
        col("document_number").alias("po_number"),
        lit(True).alias("header_found"),
        "vendor_key",
        supplier_number().alias(SUPPLIER_COLUMN),
    )
    damage = (
        sources["tran_log"]
        .filter(col("tran_type") == settings.damage_type)
        .select("tran_log_id", col("control_number").alias("po_number"))
    )
    vendors = lookup_join(headers, rebate_suppliers, [SUPPLIER_COLUMN]).drop(
        SUPPLIER_COLUMN
    )
    # Salted join plus anti join: a left join could not split an order skewed by duplicate headers.
    matched = salted_join(damage, vendors, ["po_number"])
    unmatched = lookup_join(
        damage, headers.select("po_number").distinct(), ["po_number"], "left_anti"
    )
    enriched = matched.unionByName(unmatched, allowMissingColumns=True)
    return enriched.fillna(False, ["header_found", "rebate_active"])
