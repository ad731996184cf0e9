"""Item-level damage reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, lit, row_number, when

from dockwatch.checkpoints import checkpoint
from dockwatch.functions.money import cast_decimals_to_double
from dockwatch.operators.ordered import running_sum, trailing_sum
from dockwatch.operators.overlap import find_overlapping_pairs
from dockwatch.plans.costs import with_damage_cost
from dockwatch.plans.events import get_damage_findings, priced_incidents
from dockwatch.settings import DEFAULTS, Settings
from dockwatch.sources.catalog import Source, Sources
from dockwatch.sources.schemas import EVENT_TIME

# ABC class thresholds: exclusive upper bounds on the cumulative cost share of higher-ranked items.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def top_damaged_items(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, top: int = 10
) -> DataFrame:
    """Return the `top` priced items by damage cost at each site.

    Spark applies the rank filter within each partition first, so no single task sorts all of a
    site's items.
    """
    sources = Sources(spark, source)
    items = (
        get_damage_findings(sources, settings)
        .groupBy("wh_id", "item_number")
        .agg(
            F.sum("tran_qty").alias("damaged_units"),
            count_distinct("po_number", EVENT_TIME).alias("incidents"),
        )
    )
    rank_window = Window.partitionBy("wh_id").orderBy(
        desc("damage_cost"), "item_number"
    )
    ranked = (
        with_damage_cost(items, sources["po_lines"], "damaged_units")
        .filter(col("damage_cost").isNotNull())
        .withColumn("item_rank", row_number().over(rank_window))
        .filter(col("item_rank") <= top)
        .select(
            "wh_id",
            "item_rank",
            "item_number",
            "damage_cost",
            "damaged_units",
            "incidents",
        )
    )
    return cast_decimals_to_double(ranked)


def item_damage_pareto(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank items with a positive damage cost and assign ABC classes by cumulative cost share."""
    cost = col("damage_cost")
    items = (
        priced_incidents(Sources(spark, source), settings, ["item_number"])
        .filter(cost > 0)
        .select("item_number", cost)
    )
    ranked = running_sum(
        items,
        [],
        [cost.desc(), "item_number"],
        totals=True,
        item_rank=lit(1),
        cumulative=cost,
    )
    cumulative_cost = col("cumulative")
    total_cost = col("cumulative_total")
    preceding_cost = cumulative_cost - cost
    return ranked.select(
        "item_number",
        "item_rank",
        cost.cast("double"),
        (cumulative_cost.cast("double") / total_cost.cast("double")).alias(
            "cumulative_share"
        ),
        when(preceding_cost * 100 < total_cost * CLASS_A_PERCENT, "A")
        .when(preceding_cost * 100 < total_cost * CLASS_B_PERCENT, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def rolling_item_damage(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    span: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Sum each item's damage across all sites over a rolling `span` ending at each finding.

    This reveals a defective batch spread across sites before it is noticeable at any one site.
    """
    sources = Sources(spark, source)
    rolling_totals = trailing_sum(
        get_damage_findings(sources, settings),
        ["item_number"],
        EVENT_TIME,
        span,
        window_rows=lit(1),
        window_units=col("tran_qty").cast("long"),
    )
    return with_damage_cost(rolling_totals, sources["po_lines"], "window_units").select(
        *rolling_totals.columns, col("damage_cost").cast("double").alias("window_cost")
    )


def co_damaged_item_pairs(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    min_shared: int = 3,
) -> DataFrame:
    """Return item pairs damaged together on at least `min_shared` orders.

    These items may be prone to damage when shipped together. `lift` is the ratio of observed
    co-occurrence to that expected if the two were independent.
    """
    item_orders = checkpoint(
        get_damage_findings(Sources(spark, source), settings)
        .select(col("item_number").alias("member"), col("po_number").alias("group"))
        .distinct()
    )
    order_count = item_orders.agg(count_distinct("group").cast("double")).scalar()
    lift = (
        col("shared") * order_count / (col("groups_a").cast("double") * col("groups_b"))
    )
    return find_overlapping_pairs(item_orders, min_shared).select(
        col("member_a").alias("item_a"),
        col("member_b").alias("item_b"),
        col("shared").alias("shared_pos"),
        col("groups_a").alias("pos_a"),
        col("groups_b").alias("pos_b"),
        lift.alias("lift"),
    )
