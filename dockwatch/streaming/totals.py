"""Streaming damage aggregations per sliding window, per session and per order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, window

from dockwatch.folders import get_state_folder
from dockwatch.functions.money import cast_decimals_to_double
from dockwatch.functions.times import HOUR, floor_time
from dockwatch.operators.intervals import merge_sessions
from dockwatch.operators.ordered import running_sum
from dockwatch.plans.events import priced_findings
from dockwatch.settings import DEFAULTS, Settings
from dockwatch.sources.catalog import Source, Sources
from dockwatch.sources.schemas import DECIMAL_SUM, EVENT_TIME, LONG, TEXT, TIME, columns
from dockwatch.storage.tables import UpsertTable, StateTable
from dockwatch.streaming.arrivals import (
    MicroBatch,
    read_damage_stream,
    for_each_micro_batch,
)

ORDER_KEY = ("wh_id", "po_number")
MEASURES = {"damage_rows": LONG, "damaged_units": LONG, "damage_cost": DECIMAL_SUM}

WINDOW_TOTALS_SCHEMA = columns(
    wh_id=TEXT, window_start=TIME, window_end=TIME, **MEASURES
)
SESSION_TOTALS_SCHEMA = columns(
    wh_id=TEXT, po_number=TEXT, session_start=TIME, session_end=TIME, **MEASURES
)
COST_INCREMENT_SCHEMA = columns(
    wh_id=TEXT, po_number=TEXT, loaded_ts=TIME, rows=LONG, cost=DECIMAL_SUM
)
THRESHOLD_CROSSING_SCHEMA = columns(
    wh_id=TEXT,
    po_number=TEXT,
    crossed_ts=TIME,
    cost_at_crossing=DECIMAL_SUM,
    rows_at_crossing=LONG,
    final_cost=DECIMAL_SUM,
)


def stream_sliding_site_damage(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
    window_hours: int = 24,
) -> DataFrame:
    """Aggregate damage per site over windows that slide hourly; late rows update their windows.

    Each micro-batch is pre-aggregated by hour, so only hourly totals are replicated across windows.
    """
    sources = Sources(spark, source)
    state_folder = get_state_folder(spark, state_dir) / "sliding_windows"
    windows_table = UpsertTable(
        state_folder / "windows", WINDOW_TOTALS_SCHEMA, ["wh_id", "window_start"]
    )
    sum_exprs = [F.sum(name).alias(name) for name in MEASURES]

    def process_batch(batch: MicroBatch) -> None:
        increments_df = (
            _get_findings_with_measures(batch.as_log_of(sources), settings)
            .groupBy("wh_id", floor_time(col(EVENT_TIME), HOUR).alias("hour"))
            .agg(*sum_exprs)
            .select(
                "wh_id", window("hour", f"{window_hours} hours", "1 hour"), *MEASURES
            )
            .select("wh_id", "window.*", *MEASURES)
            .toDF(*WINDOW_TOTALS_SCHEMA.names)
        )
        combined_df = windows_table.with_stored_rows(increments_df)
        updated_df = combined_df.groupBy("wh_id", "window_start", "window_end").agg(
            *sum_exprs
        )
        windows_table.append(updated_df, batch.label)

    for_each_micro_batch(
        read_damage_stream(sources, settings), process_batch, state_folder, settings
    )
    return cast_decimals_to_double(windows_table.read())


def stream_damage_sessions(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
    gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Sessionize findings by site and order, so that a damaged load is reported as one event.

    Inactivity longer than `gap` starts a new session, and a late row can merge two sessions. The
    sessions themselves are the only state.
    """
    sources = Sources(spark, source)
    state_folder = get_state_folder(spark, state_dir) / "sessions"
    sessions_table = UpsertTable(
        state_folder / "sessions", SESSION_TOTALS_SCHEMA, ORDER_KEY
    )

    def process_batch(batch: MicroBatch) -> None:
        findings_df = _get_findings_with_measures(batch.as_log_of(sources), settings)
        intervals_df = findings_df.select(
            *ORDER_KEY, EVENT_TIME, EVENT_TIME, *MEASURES
        ).toDF(*SESSION_TOTALS_SCHEMA.names)
        combined_df = sessions_table.with_stored_rows(intervals_df)
        updated_df = merge_sessions(
            combined_df, ORDER_KEY, "session_start", "session_end", gap
        )
        sessions_table.append(updated_df, batch.label)

    for_each_micro_batch(
        read_damage_stream(sources, settings), process_batch, state_folder, settings
    )
    return cast_decimals_to_double(sessions_table.read())


def stream_first_crossing(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find when the cumulative damage cost per site and order first exceeded the threshold.

    Rows are ordered by `loaded_ts`, not by arrival. A late row can shift or even retract a
    crossing, so every order in a micro-batch is recomputed from all of its cost increments.
    """
    sources = Sources(spark, source)
    state_folder = get_state_folder(spark, state_dir) / "first_crossing"
    increments_table = StateTable(state_folder / "steps", COST_INCREMENT_SCHEMA)
    crossings_table = UpsertTable(
        state_folder / "crossings", THRESHOLD_CROSSING_SCHEMA, ORDER_KEY
    )

    def process_batch(batch: MicroBatch) -> None:
        increments_table.append(
            priced_findings(batch.as_log_of(sources), settings)
            .filter(col("damage_cost").isNotNull())
            .groupBy(*ORDER_KEY, "loaded_ts")
            .agg(count("*").alias("rows"), F.sum("damage_cost").alias("cost")),
            batch.label,
        )
        affected_df = increments_table.read_touched_by(batch.label, ORDER_KEY)
        crossings_table.append(
            _find_first_threshold_crossings(affected_df, settings), batch.label
        )

    for_each_micro_batch(
        read_damage_stream(sources, settings), process_batch, state_folder, settings
    )
    return cast_decimals_to_double(
        crossings_table.read().filter(col("crossed_ts").isNotNull())
    )


def _get_findings_with_measures(sources: Sources, settings: Settings) -> DataFrame:
    """Return priced findings with each row's contribution to the three measures."""
    return priced_findings(sources, settings).withColumns(
        {
            "damage_rows": lit(1),
            "damaged_units": col("tran_qty"),
            "damage_cost": coalesce("damage_cost", lit(0)),
        }
    )


def _find_first_threshold_crossings(
    increments_df: DataFrame, settings: Settings
) -> DataFrame:
    """Return each order's first threshold crossing, with null crossing columns if it has none."""
    timestamp_totals_df = increments_df.groupBy(*ORDER_KEY, "loaded_ts").agg(
        F.sum("rows").alias("rows"), F.sum("cost").alias("cost")
    )
    running_totals_df = running_sum(
        timestamp_totals_df,
        ORDER_KEY,
        ["loaded_ts"],
        cost_at_crossing=col("cost"),
        rows_at_crossing=col("rows"),
    )
    crossing = when(
        col("cost_at_crossing") > settings.threshold,
        struct(
            col("loaded_ts").alias("crossed_ts"), "cost_at_crossing", "rows_at_crossing"
        ),
    )
    return (
        running_totals_df.groupBy(*ORDER_KEY)
        .agg(F.min(crossing).alias("first"), F.sum("cost").alias("final_cost"))
        .select(*ORDER_KEY, "first.*", "final_cost")
    )
