"""Latest purchase costs, used to price damage, and purchase cost history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from dockwatch.functions.money import cast_decimals_to_double
from dockwatch.functions.predicates import all_not_null
from dockwatch.operators.intervals import validity_intervals
from dockwatch.operators.joins import lookup_join
from dockwatch.operators.latest import latest_per_key
from dockwatch.sources.catalog import Source, Sources

PART_NUMBER = "product_part_number"
ORDER_TIME = "document_order_dttm"


def latest_costs(po_lines: DataFrame) -> DataFrame:
    """Return one row per item and distinct cost at the item's latest order time, `max_date`.

    Null costs are preserved and never fall back to an older price.
    """
    costs = po_lines.select(PART_NUMBER, "unit_cost", col(ORDER_TIME).alias("max_date"))
    return latest_per_key(costs, [PART_NUMBER], "max_date")


def latest_price() -> Column:
    """Return an aggregate expression for the highest cost at an item's latest order time."""
    timestamped_cost = when(
        col(ORDER_TIME).isNotNull(), struct(ORDER_TIME, "unit_cost")
    )
    return F.max(timestamped_cost)["unit_cost"]


def item_prices(po_lines: DataFrame) -> DataFrame:
    """Return the latest `unit_cost` per `item_number`, breaking ties by highest cost."""
    return po_lines.groupBy(col(PART_NUMBER).alias("item_number")).agg(
        latest_price().alias("unit_cost")
    )


def with_damage_cost(df: DataFrame, po_lines: DataFrame, units_col: str) -> DataFrame:
    """Add `unit_cost` and the exact `damage_cost` of `units_col`, both null for unpriced items.

    Each item has one price, so callers aggregate units first to reduce the rows being joined.
    """
    priced = lookup_join(df, item_prices(po_lines), ["item_number"])
    return priced.withColumn("damage_cost", col(units_col) * col("unit_cost"))


def order_lines(po_lines: DataFrame) -> DataFrame:
    """Return `ordered_units` and the minimum positive cost, `lowest_cost`, per order and item."""
    group_keys = [
        col("document_number").alias("po_number"),
        col(PART_NUMBER).alias("item_number"),
    ]
    positive_cost = when(col("unit_cost") > 0, col("unit_cost"))
    return po_lines.groupBy(*group_keys).agg(
        F.sum("ordered_qty").alias("ordered_units"),
        F.min(positive_cost).alias("lowest_cost"),
    )


def latest_unit_costs(spark: SparkSession, source: Source) -> DataFrame:
    """Return each item's latest purchase cost across all vendors, keeping distinct costs on ties."""
    return cast_decimals_to_double(latest_costs(Sources(spark, source)["po_lines"]))


def unit_cost_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return contiguous validity intervals for each item's purchase cost (SCD Type 2).

    If several costs share an order time, the highest is used.
    """
    prices = (
        Sources(spark, source)["po_lines"]
        .filter(all_not_null(PART_NUMBER, ORDER_TIME, "unit_cost"))
        .groupBy(PART_NUMBER, ORDER_TIME)
        .agg(F.max("unit_cost").alias("unit_cost"))
    )
    intervals = validity_intervals(prices, [PART_NUMBER], ORDER_TIME, "unit_cost")
    return cast_decimals_to_double(
        intervals.withColumnRenamed("previous_value", "previous_cost")
    )
