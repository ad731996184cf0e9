"""Damage reports by vendor, including claims, rebate coverage and alternative suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    unix_date,
    when,
)

from dockwatch.checkpoints import checkpoint
from dockwatch.functions.money import cast_decimals_to_double, sum_or_zero
from dockwatch.functions.predicates import all_not_null
from dockwatch.operators.graphs import connected_components
from dockwatch.operators.joins import lookup_join
from dockwatch.operators.ordered import rank_descending
from dockwatch.plans.costs import order_lines
from dockwatch.plans.events import (
    get_damage_findings,
    build_priced_delivery_lines,
    priced_findings,
)
from dockwatch.plans.products import filter_enabled_item_vendors
from dockwatch.plans.rebates import (
    SUPPLIER_COLUMN,
    filter_accepted_deals,
    supplier_number,
)
from dockwatch.settings import DEFAULTS, Settings
from dockwatch.sources.catalog import Source, Sources
from dockwatch.sources.schemas import EVENT_TIME


def vendor_damage_scorecard(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all vendors by the cost of their damaged deliveries, with their damage rate."""
    vendor_totals = checkpoint(
        build_priced_delivery_lines(Sources(spark, source), settings)
        .filter(col("vendor_key").isNotNull())
        .groupBy("vendor_key")
        .agg(
            count_distinct("po_number").alias("po_count"),
            count_distinct("wh_id").alias("site_count"),
            count("*").alias("line_count"),
            count_if("damaged").alias("damaged_lines"),
            F.sum("received_units").alias("received_units"),
            F.sum("damaged_units").alias("damaged_units"),
            F.sum("damage_cost").alias("damage_cost"),
        )
        .withColumn("damage_rate", col("damaged_lines") / col("line_count"))
    )
    return cast_decimals_to_double(
        rank_descending(vendor_totals, "damage_cost", "cost_rank")
    )


def vendor_damage_claims(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the claim per order and item as the net damaged units at that order's price.

    Claims must pass vendor review, so they are more conservative than alerts: log rows and order
    lines are deduplicated, claimed units are capped at the ordered quantity, and the order's lowest
    positive price is used. If there is no such price, the claim is null and needs manual review.
    """
    sources = Sources(spark, source)
    join_keys = ["po_number", "item_number"]
    damage = (
        get_damage_findings(sources, settings)
        .select("tran_log_id", "vendor_key", *join_keys, "tran_qty")
        .distinct()
        .groupBy("vendor_key", *join_keys)
        .agg(F.sum("tran_qty").alias("damaged_units"))
        .filter(col("damaged_units") > 0)
    )
    claimed_qty = when(
        col("ordered_units") > 0, least("damaged_units", "ordered_units")
    )
    claims = (
        damage.join(order_lines(sources["po_lines"].distinct()), join_keys, "left")
        .select(
            *damage.columns,
            "ordered_units",
            claimed_qty.alias("claimed_units"),
            "lowest_cost",
        )
        .withColumn("claim_amount", col("claimed_units") * col("lowest_cost"))
    )
    return cast_decimals_to_double(claims)


def rebate_covered_damage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split each vendor's damage by whether an accepted rebate deal was active on the event date.

    Daily damage and deal starts are unioned into one timeline per vendor, with at most two rows per
    day. A day is covered if the running maximum of deal end dates is later than that day, which
    avoids a range join that would fan out on overlapping deals.
    """
    sources = Sources(spark, source)
    deal_starts = (
        filter_accepted_deals(sources["deals"], settings)
        .filter(all_not_null(SUPPLIER_COLUMN, "dh_deal_start_date"))
        .groupBy(SUPPLIER_COLUMN, col("dh_deal_start_date").alias("day"))
        .agg(F.max("dh_deal_end_date").alias("deal_end"))
    )
    max_deal_end = F.max("deal_end").over(
        Window.partitionBy(SUPPLIER_COLUMN).orderBy("day")
    )
    is_covered = col("covered")
    row_count = col("damage_rows")
    cost = col("damage_cost")
    coverage_totals = (
        _aggregate_daily_damage(sources, settings)
        .withColumn(SUPPLIER_COLUMN, supplier_number())
        .unionByName(deal_starts, allowMissingColumns=True)
        .withColumn("covered", coalesce(max_deal_end > col("day"), lit(False)))
        .filter(col("vendor_key").isNotNull())
        .groupBy("vendor_key")
        .agg(
            sum_or_zero(when(is_covered, row_count)).alias("covered_rows"),
            sum_or_zero(when(~is_covered, row_count)).alias("uncovered_rows"),
            sum_or_zero(when(is_covered, cost)).alias("covered_cost"),
            sum_or_zero(when(~is_covered, cost)).alias("uncovered_cost"),
        )
    )
    return cast_decimals_to_double(coverage_totals)


def repeat_damage_streaks(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    min_days: int = 3,
) -> DataFrame:
    """Find streaks of at least `min_days` consecutive days with damage, per vendor and site."""
    # Gaps and islands: the date minus its row number is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy("vendor_key", "wh_id").orderBy("day")
    )
    return (
        _aggregate_daily_damage(Sources(spark, source), settings, "wh_id")
        .withColumn("streak", unix_date("day") - row_number)
        .groupBy("vendor_key", "wh_id", "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("streak_days"),
            F.sum("damage_rows").alias("damage_rows"),
            sum_or_zero("damage_cost").cast("double").alias("damage_cost"),
        )
        .filter(col("streak_days") >= min_days)
        .drop("streak")
    )


def po_receipt_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile ordered, received and damaged units by order and item to find shortage claims."""
    sources = Sources(spark, source)
    keys = ("po_number", "item_number")
    orders = sources["po_lines"].select(
        "document_number", "product_part_number", "ordered_qty"
    )
    deliveries = (
        sources["tran_log"]
        .filter(col("tran_type").isin(settings.receipt_type, settings.damage_type))
        .select("control_number", "item_number", "tran_qty", "tran_type")
    )
    tran_type = col("tran_type")
    units = col("units")
    surplus = col("received_units") + col("damaged_units") - col("ordered_units")
    status = (
        when(~col("is_ordered"), "not_ordered")
        .when(~col("is_delivered"), "not_received")
        .when(surplus < 0, "short")
        .when(surplus == 0, "complete")
        .otherwise("over")
    )
    return (
        orders.toDF(*keys, "units")
        .unionByName(
            deliveries.toDF(*keys, "units", "tran_type"), allowMissingColumns=True
        )
        .filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            sum_or_zero(when(tran_type.isNull(), units)).alias("ordered_units"),
            sum_or_zero(when(tran_type == settings.receipt_type, units)).alias(
                "received_units"
            ),
            sum_or_zero(when(tran_type == settings.damage_type, units)).alias(
                "damaged_units"
            ),
            F.max(tran_type.isNull()).alias("is_ordered"),
            F.max(tran_type.isNotNull()).alias("is_delivered"),
        )
        .withColumn("status", status)
        .drop("is_ordered", "is_delivered")
    )


def shared_supply_groups(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group today's vendors into connected components by shared item, to find alternative vendors.

    Each vendor of an item is linked only to the item's minimum vendor number. This yields the same
    components as linking all pairs, with one edge per vendor-item row.
    """
    supply = (
        filter_enabled_item_vendors(
            Sources(spark, source)["item_location_vendor"], settings
        )
        .select(
            col("vendor_number").alias("node"), col("product_part_number").alias("item")
        )
        .filter(all_not_null("node", "item"))
        .distinct()
    )
    min_vendors = supply.groupBy("item").agg(F.min("node").alias("other"))
    edges = checkpoint(
        lookup_join(supply, min_vendors, ["item"]).groupBy("node", "other").count()
    )
    # Attribute each item only to its minimum vendor, so it is counted once in its group.
    item_count = sum_or_zero(when(col("node") == col("other"), col("count")))
    vendors = checkpoint(
        edges.groupBy("node")
        .agg(item_count.alias("items"))
        .join(connected_components(edges.drop("count")), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    groups = vendors.groupBy("component").agg(
        F.min("node").alias("group_id"),
        count("*").alias("group_vendors"),
        F.sum("items").alias("group_items"),
    )
    return lookup_join(vendors, groups, ["component"]).select(
        col("node").alias("vendor_number"), "group_id", "group_vendors", "group_items"
    )


def _aggregate_daily_damage(
    sources: Sources, settings: Settings, *extra_keys: str
) -> DataFrame:
    """Aggregate damage row count and cost by non-null vendor, event date and `extra_keys`."""
    return (
        priced_findings(sources, settings)
        .filter(col("vendor_key").isNotNull())
        .groupBy("vendor_key", *extra_keys, col(EVENT_TIME).cast("date").alias("day"))
        .agg(count("*").alias("damage_rows"), F.sum("damage_cost").alias("damage_cost"))
    )
