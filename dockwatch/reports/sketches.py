"""Approximate reports built on mergeable sketches, whose size is independent of the row count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
)

from dockwatch.plans.events import get_damage_findings, priced_incidents
from dockwatch.settings import DEFAULTS, Settings
from dockwatch.sources.catalog import Source, Sources
from dockwatch.sources.schemas import EVENT_TIME

# 2**13 HyperLogLog registers give a standard error of about 1.2%.
DISTINCT_SKETCH_BITS = 13

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_cost": 0.5, "p90_cost": 0.9, "p99_cost": 0.99}

# Number of intermediate groups in the two-stage merge of frequent-item sketches.
MERGE_GROUPS = 256


def approx_damage_reach(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, days: int = 7
) -> DataFrame:
    """Estimate distinct damaged orders and items in the last `days` days, per site and damage day.

    Findings are sketched once per day; only the sketches are replicated across rolling windows.
    """
    # Hash the values first, because the HLL sketch ignores empty strings.
    sketch_aggs = [
        hll_sketch_agg(xxhash64(column), DISTINCT_SKETCH_BITS).alias(name)
        for name, column in (("pos", "po_number"), ("items", "item_number"))
    ]
    daily_sketches = (
        get_damage_findings(Sources(spark, source), settings)
        .groupBy("wh_id", col(EVENT_TIME).cast("date").alias("day"))
        .agg(count("*").alias("rows"), *sketch_aggs)
    )
    return (
        daily_sketches.withColumn("age", explode(lit(list(range(days)))))
        .groupBy("wh_id", date_add("day", "age").alias("event_date"))
        .agg(
            F.sum("rows").alias("damage_rows"),
            hll_sketch_estimate(hll_union_agg("pos")).alias("approx_pos"),
            hll_sketch_estimate(hll_union_agg("items")).alias("approx_items"),
            (F.min("age") == 0).alias("is_damage_day"),
        )
        .filter("is_damage_day")
        .drop("is_damage_day")
    )


def approx_incident_cost_quantiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate incident cost quantiles per site, as a guide for site-specific thresholds."""
    cost = col("damage_cost").cast("double")
    quantiles = percentile_approx(cost, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        priced_incidents(Sources(spark, source), settings)
        .filter(cost.isNotNull())
        .groupBy("wh_id")
        .agg(
            count("*").alias("incidents"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def approx_frequent_damaged_items(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    share: float = 0.002,
) -> DataFrame:
    """Return items that make up at least `share` of raw damage transactions, with estimated counts.

    Frequent-item sketches are built in one scan, so the long tail of rare items is never shuffled.
    They are sized for an error below `share / 4` and the cutoff is `0.75 * share`, so no frequent
    item is missed and none below `share / 2` is reported.
    """
    # A sketch that tracks n items has a count error below 3/n of the total row count.
    capacity = lit(math.ceil(3 / (share / 4)))
    cutoff = 0.75 * share
    sketch = col("sketch")
    return (
        Sources(spark, source)["tran_log"]
        .filter(
            (col("tran_type") == settings.damage_type) & col("item_number").isNotNull()
        )
        .select(
            "item_number", pmod(spark_partition_id(), MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            call_function("approx_top_k_accumulate", "item_number", capacity).alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
        # Group by a constant: without a key, Spark 4.1 fails to combine an empty partition.
        .groupBy(lit("all"))
        .agg(
            call_function("approx_top_k_combine", sketch, capacity).alias("sketch"),
            F.sum("rows").alias("total_rows"),
        )
        .select(
            inline(call_function("approx_top_k_estimate", sketch, capacity)),
            "total_rows",
        )
        .toDF("item_number", "approx_rows", "total_rows")
        .filter(col("approx_rows") >= cutoff * col("total_rows"))
    )
