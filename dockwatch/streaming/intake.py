"""Streaming ingestion into source-level tables: on-time damage, late damage and current costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from dockwatch.folders import get_state_folder
from dockwatch.functions.money import sum_or_zero
from dockwatch.jobs.costs import CostTable
from dockwatch.plans.costs import ORDER_TIME, PART_NUMBER
from dockwatch.settings import DEFAULTS, Settings
from dockwatch.sources.catalog import Source, Sources
from dockwatch.sources.schemas import EVENT_TIME, TEXT, TRAN_LOG_SCHEMA, extend_schema
from dockwatch.storage.tables import StoredTable
from dockwatch.streaming.arrivals import (
    MicroBatch,
    for_each_micro_batch,
    read_source_stream,
)

ON_TIME = "on_time"
ARRIVAL_LOG_SCHEMA = extend_schema(TRAN_LOG_SCHEMA, arrival=TEXT)


def stream_late_data(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Accept damage rows that arrive within the lookback, and quarantine late or undated rows.

    Lateness is based on each row's own `loaded_ts`, so it does not depend on read order. Returns
    row counts and total units across both tables by warehouse, event date and arrival status.
    """
    folder = get_state_folder(spark, state_dir) / "late_data"
    accepted_table = StoredTable(folder / "accepted", ARRIVAL_LOG_SCHEMA)
    quarantine_table = StoredTable(folder / "set_aside", ARRIVAL_LOG_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        is_on_time = col("arrival") == ON_TIME
        accepted_table.append(batch.rows.filter(is_on_time), batch.label)
        quarantine_table.append(batch.rows.filter(~is_on_time), batch.label)

    arrival_status = (
        when(isnull(EVENT_TIME), "undated")
        .when(col(EVENT_TIME) < col("loaded_ts") - lit(settings.lookback), "late")
        .otherwise(ON_TIME)
    )
    damage_stream = (
        read_source_stream(Sources(spark, source), "tran_log", settings)
        .filter(col("tran_type") == settings.damage_type)
        .withColumn("arrival", arrival_status)
    )
    for_each_micro_batch(damage_stream, process_batch, folder, settings)
    return (
        accepted_table.read()
        .union(quarantine_table.read())
        .groupBy("wh_id", col(EVENT_TIME).cast("date").alias("event_date"), "arrival")
        .agg(
            count("*").alias("row_count"), sum_or_zero("tran_qty").alias("total_units")
        )
    )


def stream_latest_costs(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update the cost table from purchase lines, which may arrive out of order.

    Returns each item's latest order time, its highest cost at that time, and the number of costs
    tied for that time.
    """
    folder = get_state_folder(spark, state_dir) / "latest_costs"
    cost_table = CostTable(folder / "costs")
    purchases = read_source_stream(Sources(spark, source), "po_lines", settings)
    for_each_micro_batch(
        purchases.select(PART_NUMBER, ORDER_TIME, "unit_cost"),
        lambda batch: cost_table.merge(batch.rows),
        folder,
        settings,
    )
    return (
        cost_table.read()
        .groupBy(PART_NUMBER, "max_date")
        .agg(
            F.max("unit_cost").cast("double").alias("unit_cost"),
            count("unit_cost").alias("tied_costs"),
        )
    )
