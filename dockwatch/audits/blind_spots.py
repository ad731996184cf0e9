"""Audit high-cost incidents that could not alert in time, and the inputs that delayed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from dockwatch.functions.money import cast_decimals_to_double
from dockwatch.operators.joins import lookup_join
from dockwatch.operators.ordered import running_sum
from dockwatch.plans.costs import ORDER_TIME, PART_NUMBER, latest_price
from dockwatch.plans.events import get_damage_findings
from dockwatch.plans.qualifying import is_ready_header
from dockwatch.settings import DEFAULTS, Settings
from dockwatch.sources.catalog import Source, Sources
from dockwatch.sources.schemas import EVENT_TIME, INCIDENT_KEY


def alert_blind_spots(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the earliest alert time and cause of delay for each high-cost incident of any age.

    An alert has three prerequisites: enough `log` rows to exceed the threshold, a ready `order`,
    and a `price`. `waited_for` is the last one met; ties go to the first in that list.
    `missed_window` is true if the lookback window had expired by then.
    """
    sources = Sources(spark, source)
    first_priced_ts = F.min(when(col("unit_cost").isNotNull(), col(ORDER_TIME)))
    prices = (
        sources["po_lines"]
        .groupBy(col(PART_NUMBER).alias("item_number"))
        .agg(latest_price().alias("unit_cost"), first_priced_ts.alias("priced_ts"))
    )
    ready_orders = (
        sources["po_headers"]
        .filter(is_ready_header(settings))
        .groupBy(col("document_number").alias("po_number"))
        .agg(F.min("document_ready_to_reconcile_dttm").alias("ready_ts"))
    )
    units_by_load = (
        get_damage_findings(sources, settings)
        .groupBy(*INCIDENT_KEY, "loaded_ts")
        .agg(F.sum("tran_qty").alias("units"))
    )
    cost = col("units") * col("unit_cost")
    priced_loads = lookup_join(units_by_load, prices.dropna(), ["item_number"], "inner")
    over_threshold_ts = when(col("cost_so_far") > settings.threshold, col("loaded_ts"))
    incidents = (
        running_sum(priced_loads, INCIDENT_KEY, ["loaded_ts"], cost_so_far=cost)
        .groupBy(*INCIDENT_KEY, "priced_ts")
        .agg(
            F.sum(cost).alias("total_damage_cost"),
            F.min(over_threshold_ts).alias("logged_ts"),
        )
        .filter(col("total_damage_cost") > settings.threshold)
    )

    prereq_cols = {"log": "logged_ts", "order": "ready_ts", "price": "priced_ts"}
    alertable_ts = greatest(*prereq_cols.values())
    last_prereq = coalesce(
        *[
            when(col(ts_col) == alertable_ts, name)
            for name, ts_col in prereq_cols.items()
        ]
    )
    return cast_decimals_to_double(
        lookup_join(incidents, ready_orders, ["po_number"], "inner")
    ).select(
        *INCIDENT_KEY,
        "total_damage_cost",
        *prereq_cols.values(),
        alertable_ts.alias("alertable_ts"),
        last_prereq.alias("waited_for"),
        (alertable_ts > col(EVENT_TIME) + lit(settings.lookback)).alias(
            "missed_window"
        ),
    )
