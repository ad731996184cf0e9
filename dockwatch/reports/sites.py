"""Damage reports by receiving site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    lit,
    rank,
    sqrt,
    unix_date,
    when,
)

from dockwatch.functions.money import cast_decimals_to_double, sum_or_zero
from dockwatch.functions.predicates import is_positive_finite
from dockwatch.operators.joins import lookup_join
from dockwatch.plans.alerts import AlertRule
from dockwatch.plans.events import (
    get_damage_findings,
    build_delivery_lines,
    priced_findings,
)
from dockwatch.plans.products import get_min_pack_sizes
from dockwatch.plans.qualifying import with_fiscal_period
from dockwatch.settings import DEFAULTS, Settings
from dockwatch.sources.catalog import Source, Sources
from dockwatch.sources.schemas import FISCAL_COLUMNS

# Prevents floating-point error from flagging a rate equal to its control limit as a spike.
SPIKE_TOLERANCE = 1e-9


def fiscal_period_damage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate damage by fiscal period and site, with period, year and grand totals."""
    sources = Sources(spark, source)
    year, period = FISCAL_COLUMNS
    total_level = (
        when(grouping(year) == 1, "all")
        .when(grouping(period) == 1, "year")
        .when(grouping("wh_id") == 1, "period")
        .otherwise("site")
    )
    # Pre-aggregate findings by order, because the rollup duplicates each input row per level.
    order_totals = (
        with_fiscal_period(
            priced_findings(sources, settings), sources["fiscal_calendar"]
        )
        .groupBy(year, period, "wh_id", "po_number")
        .agg(
            count("*").alias("rows"),
            F.sum("tran_qty").alias("units"),
            F.sum("damage_cost").alias("cost"),
        )
    )
    totals = order_totals.rollup(year, period, "wh_id").agg(
        total_level.alias("total_level"),
        F.sum("rows").alias("damage_rows"),
        count_distinct("po_number").alias("po_count"),
        F.sum("units").alias("damaged_units"),
        sum_or_zero("cost").cast("double").alias("damage_cost"),
    )
    return totals.select("total_level", *totals.drop("total_level").columns)


def damage_type_mix(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each site's damage by type, with each type's share of lines and rank by cost."""
    sources = Sources(spark, source)
    site_window = Window.partitionBy(
        "wh_id"
    )  # Each partition has one row per damage type.
    type_totals = (
        AlertRule.of(sources, settings)
        .lines(sources["tran_log"])
        .groupBy("wh_id", "damage_type")
        .agg(
            count("*").alias("line_count"),
            sum_or_zero("total_units").alias("total_units"),
            sum_or_zero("damage_cost").alias("damage_cost"),
        )
        .withColumn(
            "line_share", col("line_count") / F.sum("line_count").over(site_window)
        )
        .withColumn("cost_rank", rank().over(site_window.orderBy(desc("damage_cost"))))
    )
    return cast_decimals_to_double(type_totals)


def damaged_pallet_equivalents(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert damaged units by site and item to cases, pallets and pounds for disposal and freight.

    Conflicting source rows resolve to the smallest pack and heaviest unit, giving an upper bound.
    """
    sources = Sources(spark, source)
    units = col("damaged_units")
    unit_weights = (
        sources["item_uom"]
        .filter((col("uom") == "EA") & is_positive_finite(col("uom_weight")))
        .groupBy("wh_id", "item_number")
        .agg(F.max("uom_weight").alias("unit_weight"))
    )
    damage = (
        get_damage_findings(sources, settings)
        .groupBy("wh_id", "item_number")
        .agg(F.sum("tran_qty").alias("damaged_units"))
        .join(unit_weights, ["wh_id", "item_number"], "left")
    )
    return lookup_join(
        damage, get_min_pack_sizes(sources, settings), ["item_number"]
    ).select(
        "wh_id",
        "item_number",
        units,
        (units / col("eaches_per_case")).alias("case_equivalents"),
        (units / col("eaches_per_pallet")).alias("pallet_equivalents"),
        (units * col("unit_weight")).alias("damaged_weight"),
    )


def site_damage_spikes(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    baseline_days: int = 28,
    min_baseline_lines: int = 30,
) -> DataFrame:
    """Build a control chart (p-chart) of each site's daily rate of damaged lines.

    A day is a spike if its rate is more than three standard errors above the rate of the preceding
    `baseline_days` days, and that baseline has at least `min_baseline_lines` lines.
    """
    baseline_window = (
        Window.partitionBy("wh_id")  # Each partition has one row per calendar day.
        .orderBy(unix_date("receipt_date"))
        .rangeBetween(-baseline_days, -1)
    )
    line_count = col("line_count")
    rate = col("baseline_rate")
    baseline_lines = F.sum(line_count).over(baseline_window)
    excess_rate = col("damaged_lines") / line_count - col("upper_limit")
    is_spike = (col("baseline_lines") >= min_baseline_lines) & (
        excess_rate > SPIKE_TOLERANCE
    )
    return (
        build_delivery_lines(Sources(spark, source), settings)
        .groupBy("wh_id", col("first_received_ts").cast("date").alias("receipt_date"))
        .agg(count("*").alias("line_count"), count_if("damaged").alias("damaged_lines"))
        .withColumns(
            {
                "baseline_lines": coalesce(baseline_lines, lit(0)),
                "baseline_rate": F.sum("damaged_lines").over(baseline_window)
                / baseline_lines,
            }
        )
        .withColumn("upper_limit", rate + 3 * sqrt(rate * (1 - rate) / line_count))
        .withColumn("is_spike", coalesce(is_spike, lit(False)))
    )
