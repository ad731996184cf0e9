"""Damage reports by product master attribute, and pack-size change detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    grouping,
    lit,
    when,
)

from dockwatch.checkpoints import checkpoint
from dockwatch.functions.money import cast_decimals_to_double, sum_or_zero
from dockwatch.functions.predicates import all_not_null
from dockwatch.operators.graphs import find_roots
from dockwatch.operators.joins import lookup_join
from dockwatch.plans.events import build_priced_delivery_lines, priced_incidents
from dockwatch.plans.products import normalize_product_master
from dockwatch.settings import DEFAULTS, Settings
from dockwatch.sources.catalog import Source, Sources

SNAPSHOT_KEY = ("item", "location", "supplier")
PACK_LEVELS = ("cs", "la", "pa")


def category_packaging_damage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute damage rates by category and packaging, with subtotals, to identify poor packaging.

    Conflicting master rows resolve to the minimum of each attribute, so the join cannot fan out.
    """
    sources = Sources(spark, source)
    item_attributes = (
        normalize_product_master(sources["product_master"])
        .groupBy("item_number")
        .agg(
            F.min("product_category_level3").alias("category"),
            F.min("packaging").alias("packaging"),
        )
    )
    item_totals = (
        build_priced_delivery_lines(sources, settings)
        .groupBy("item_number")
        .agg(
            count("*").alias("lines"),
            count_if("damaged").alias("damaged"),
            F.sum("damage_cost").alias("cost"),
        )
    )
    by_category = grouping("category") == 0
    by_packaging = grouping("packaging") == 0
    total_level = (
        when(by_category & by_packaging, "both")
        .when(by_category, "category")
        .when(by_packaging, "packaging")
        .otherwise("all")
    )
    totals = (
        item_totals.join(item_attributes, "item_number", "left")
        .cube("category", "packaging")
        .agg(
            total_level.alias("total_level"),
            F.sum("lines").alias("line_count"),
            F.sum("damaged").alias("damaged_lines"),
            (F.sum("damaged") / F.sum("lines")).alias("damage_rate"),
            F.sum("cost").cast("double").alias("damage_cost"),
        )
    )
    return totals.select("total_level", *totals.drop("total_level").columns)


def company_group_damage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up each manufacturer's damage cost to its ultimate parent company.

    If master rows conflict on an item's manufacturer or its parent, the minimum name is used.
    A manufacturer whose ownership chain has a cycle gets a null `top_company` and `group_cost`.
    """
    sources = Sources(spark, source)
    products = (
        normalize_product_master(sources["product_master"])
        .withColumnRenamed("product_manufacturer_name", "manufacturer")
        .filter(col("manufacturer").isNotNull())
    )
    parent = when(col("parent_company") != col("manufacturer"), col("parent_company"))
    edges = products.groupBy(col("manufacturer").alias("node")).agg(
        F.min(parent).alias("parent")
    )
    item_manufacturers = products.groupBy("item_number").agg(
        F.min("manufacturer").alias("node")
    )
    manufacturer_costs = (
        priced_incidents(sources, settings, ["item_number"])
        .join(item_manufacturers, "item_number")
        .groupBy("node")
        .agg(F.sum("damage_cost").alias("cost"))
    )
    companies = checkpoint(
        find_roots(edges)
        .join(manufacturer_costs, "node", "left")
        .select(
            col("node").alias("manufacturer"),
            col("top").alias("top_company"),
            col("depth").cast("int"),
            coalesce("cost", lit(0)).alias("own_cost"),
        )
    )
    group_costs = companies.groupBy("top_company").agg(
        sum_or_zero("own_cost").alias("group_cost")
    )
    return cast_decimals_to_double(lookup_join(companies, group_costs, ["top_company"]))


def pack_size_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rows added, removed or changed between consecutive daily pack-size snapshots.

    Days are compared only if both have a snapshot. Each row is exploded into a new version on its
    snapshot date and an old version on the next day, so a single aggregation aligns the two days.
    """
    day = col("snapshot_dt")
    snapshots = Sources(spark, source)["item_location_snapshot"].filter(
        all_not_null(*SNAPSHOT_KEY, "snapshot_dt")
    )
    is_old = col("is_old")
    exploded = snapshots.withColumn("is_old", explode(lit([True, False]))).withColumn(
        "snapshot_dt", when(is_old, date_add(day, 1)).otherwise(day)
    )
    flag_aggs = [F.max(is_old).alias("has_old"), F.max(~is_old).alias("has_new")]
    comparable_days = (
        exploded.groupBy(day).agg(*flag_aggs).filter("has_old AND has_new").select(day)
    )
    size_aggs = {
        f"{version}_per_{level}": F.max(when(condition, col(f"quantity_per_{level}")))
        for version, condition in (("old", is_old), ("new", ~is_old))
        for level in PACK_LEVELS
    }
    old_sizes, new_sizes = [
        array(*[f"{version}_per_{level}" for level in PACK_LEVELS])
        for version in ("old", "new")
    ]
    change_type = (
        when(~col("has_old"), "added")
        .when(~col("has_new"), "removed")
        .when(old_sizes != new_sizes, "changed")
    )
    changes = (
        exploded.join(
            broadcast(comparable_days), "snapshot_dt"
        )  # Small: one row per day.
        .groupBy(day, *SNAPSHOT_KEY)
        .agg(*flag_aggs, *[expr.alias(name) for name, expr in size_aggs.items()])
        .select(day, *SNAPSHOT_KEY, change_type.alias("change_type"), *size_aggs)
    )
    return cast_decimals_to_double(changes.filter(col("change_type").isNotNull()))
