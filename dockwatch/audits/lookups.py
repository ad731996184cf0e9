"""Audit how missing and duplicate lookup rows affect alerts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    row_number,
    when,
)

from dockwatch.functions.money import cast_decimals_to_double, sum_or_zero
from dockwatch.operators.joins import lookup_join
from dockwatch.plans import qualifying
from dockwatch.plans.alerts import ALERT_KEY, AlertRule, alert_window
from dockwatch.plans.costs import ORDER_TIME, PART_NUMBER, latest_costs, latest_price
from dockwatch.plans.events import get_damage_findings, priced_incidents
from dockwatch.plans.products import normalize_product_master, find_duplicate_products
from dockwatch.settings import DEFAULTS, Settings
from dockwatch.sources.catalog import Source, Sources
from dockwatch.sources.schemas import EVENT_TIME, INCIDENT_KEY


def damage_filter_funnel(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each site's damage transactions by the first alert filter they fail."""
    sources = Sources(spark, source)
    df = sources["tran_log"].filter(col("tran_type") == settings.damage_type)
    sites = sources["warehouses"]
    reasons = sources["reasons"].withColumnRenamed("reason_id", "routing_code")
    headers = sources["po_headers"].withColumnRenamed(
        "document_number", "control_number"
    )
    type_col = col("type")
    is_ready = qualifying.is_ready_header(settings)
    df = _with_lookup_check(
        df, "site_ok", sites, "wh_id", type_col == settings.site_type
    )
    df = _with_lookup_check(
        df, "reason_ok", reasons, "routing_code", type_col == settings.reason_type
    )
    df = _with_lookup_check(df, "header_ok", headers, "control_number", is_ready)
    is_monitored = coalesce(
        qualifying.is_monitored_order("control_number", settings), lit(False)
    )
    outcome = (
        when(~is_monitored, "po_pattern")
        .when(isnull("site_ok"), "site_unknown")
        .when(~col("site_ok"), "site_type")
        .when(isnull("reason_ok"), "reason_unknown")
        .when(~col("reason_ok"), "reason_type")
        .when(isnull("header_ok"), "header_missing")
        .when(~col("header_ok"), "not_ready")
        .otherwise("passed")
    )
    return df.groupBy("wh_id", outcome.alias("outcome")).agg(
        count("*").alias("row_count"), sum_or_zero("tran_qty").alias("total_units")
    )


def lookup_key_conflicts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List duplicate lookup keys that inflate damage via join fan-out, for table owners to fix."""
    sources = Sources(spark, source)
    sites = qualifying.get_monitored_sites(sources["warehouses"], settings)
    reasons = qualifying.get_damage_reasons(sources["reasons"], settings)
    headers = qualifying.get_ready_orders(sources["po_headers"], None, settings)
    costs = latest_costs(sources["po_lines"])
    products = find_duplicate_products(sources, settings, whole_tables=True)
    conflicts = [
        _find_conflicts("warehouses", sites, "wh_id", "site_rows"),
        _find_conflicts("reasons", reasons, "routing_code", "reason_rows"),
        _find_conflicts("po_headers", headers, "po_number", "header_rows"),
        _find_conflicts("latest_unit_costs", _count_ties(costs), PART_NUMBER),
        _find_conflicts(
            "product_dim", products, "item_number", "product_rows", col("wh_id")
        ),
    ]
    return reduce(DataFrame.union, conflicts)


def alert_inflation_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare current alerts inflated by duplicate lookup rows or tied costs with baseline totals.

    `false_alert` flags alerts that would not have exceeded the threshold without the join fan-out.
    """
    windowed_sources = alert_window(Sources(spark, source), settings)
    baseline = priced_incidents(windowed_sources, settings, ALERT_KEY).select(
        *INCIDENT_KEY,
        col("start_tran_date").alias("plain_booking_day"),
        col("total_units").alias("plain_units"),
        col("damage_cost").alias("plain_cost"),
    )
    inflated = (
        AlertRule.of(windowed_sources, settings)
        .alerts(windowed_sources["tran_log"])
        .join(baseline, [*INCIDENT_KEY])
        .filter(col("start_tran_date").eqNullSafe(col("plain_booking_day")))
        .filter(
            (col("total_units") != col("plain_units"))
            | (col("total_damage_cost") != col("plain_cost"))
        )
        .select(
            *ALERT_KEY, "total_units", "total_damage_cost", "plain_units", "plain_cost"
        )
        .withColumn("false_alert", col("plain_cost") <= settings.threshold)
    )
    return cast_decimals_to_double(inflated)


def unpriced_damage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report damaged items that have no purchase cost and so cannot alert, valued at list cost."""
    sources = Sources(spark, source)
    damage = (
        get_damage_findings(sources, settings)
        .groupBy("item_number")
        .agg(
            count("*").alias("damage_rows"),
            F.sum("tran_qty").alias("damaged_units"),
            F.max(EVENT_TIME).alias("last_damage_ts"),
        )
    )
    purchases = (
        sources["po_lines"]
        .groupBy(col(PART_NUMBER).alias("item_number"))
        .agg(count(ORDER_TIME).alias("dated_lines"), latest_price().alias("unit_cost"))
    )
    list_costs = (
        normalize_product_master(sources["product_master"])
        .groupBy("item_number")
        .agg(F.max("product_unit_cost").alias("list_cost"))
    )
    cause = (
        when(isnull("dated_lines"), "never_ordered")
        .when(col("dated_lines") == 0, "undated")
        .otherwise("latest_cost_null")
    )
    unpriced = (
        damage.join(purchases, "item_number", "left")
        .filter(isnull("unit_cost"))
        .join(list_costs, "item_number", "left")
        .select(
            "item_number",
            cause.alias("cause"),
            "damage_rows",
            "damaged_units",
            "last_damage_ts",
            (col("damaged_units") * col("list_cost")).alias("list_value"),
        )
    )
    return cast_decimals_to_double(unpriced)


def _with_lookup_check(
    df: DataFrame, flag_col: str, lookup_df: DataFrame, join_key: str, condition: Column
) -> DataFrame:
    """Flag whether any matching row in `lookup_df` meets `condition`; null for unmatched keys."""
    return lookup_join(
        df,
        lookup_df.groupBy(join_key).agg((count_if(condition) > 0).alias(flag_col)),
        [join_key],
    )


def _count_ties(costs: DataFrame) -> DataFrame:
    """Count tied latest costs per item. Input is sorted, so a window avoids a hash aggregation."""
    item_window = Window.partitionBy(PART_NUMBER).orderBy(PART_NUMBER)
    window_cols = {
        "count": count("*").over(item_window),
        "place": row_number().over(item_window),
    }
    return (
        costs.withColumns(window_cols)
        .filter(col("place") == 1)
        .select(PART_NUMBER, "count")
    )


def _find_conflicts(
    lookup_name: str,
    counts: DataFrame,
    key_col: str,
    count_col: str = "count",
    site: Column | None = None,
) -> DataFrame:
    return counts.filter(col(key_col).isNotNull() & (col(count_col) > 1)).select(
        lit(lookup_name).alias("lookup_name"),
        col(key_col).alias("key_value"),
        (lit("") if site is None else site).alias("key_site"),
        col(count_col).alias("match_count"),
    )
