"""Ingest the raw log into a table partitioned by event date, quarantining invalid rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, isnull, lit, when

from dockwatch.folders import Folder, get_state_folder
from dockwatch.functions.money import sum_or_zero
from dockwatch.functions.predicates import all_not_null
from dockwatch.operators.copies import deduplicate_rows
from dockwatch.sources.catalog import Source, Sources
from dockwatch.sources.schemas import (
    DATE,
    EVENT_TIME,
    TEXT,
    TRAN_LOG_SCHEMA,
    extend_schema,
)
from dockwatch.sources.validation import validate_schemas
from dockwatch.storage.intake import FileIngestionTracker
from dockwatch.storage.tables import StoredTable

LANDED = "landed"


class LandingZone:
    """The landed log and its quarantine table. `folder` can serve as the log's source folder."""

    def __init__(self, folder: Folder) -> None:
        schema = extend_schema(TRAN_LOG_SCHEMA, event_date=DATE)
        self.log = StoredTable(
            folder / "tran_log.parquet", schema, partition_by=["event_date"]
        )
        self.quarantine = StoredTable(
            folder / "quarantine", extend_schema(schema, outcome=TEXT)
        )

    def load(self, raw_df: DataFrame) -> None:
        """Deduplicate log entries and append them unchanged, skipping any already stored."""
        derived_cols = {
            "event_date": col(EVENT_TIME).cast("date"),
            "outcome": _validation_outcome(),
        }
        deduped_df = deduplicate_rows(raw_df, "tran_log_id").withColumns(derived_cols)
        is_valid = col("outcome") == LANDED
        date_filter = self._on_days_of(raw_df.withColumns(derived_cols))

        def append_new_rows(table: StoredTable, condition: Column) -> None:
            entries_df = deduped_df.filter(condition)
            key_cols = ["tran_log_id"]
            table.append_unseen(
                entries_df, key_cols, among=lambda: table.read().filter(date_filter)
            )

        append_new_rows(self.log, is_valid)
        append_new_rows(self.quarantine, ~is_valid)

    def summary(self) -> DataFrame:
        """Return the stored row count and total units per event date and outcome."""
        return (
            self.log.read()
            .withColumn("outcome", lit(LANDED))
            .unionByName(self.quarantine.read())
            .groupBy("event_date", "outcome")
            .agg(
                count("*").alias("row_count"),
                sum_or_zero("tran_qty").alias("total_units"),
            )
        )

    def _on_days_of(self, df: DataFrame) -> Column:
        """Build a partition filter for the dates in `df`, as duplicates share an event date."""
        if not self.log.exists():
            return lit(True)
        event_dates = df.agg(collect_set("event_date")).first()[0]
        return col("event_date").isin(event_dates) | isnull("event_date")


def tran_log_landing(
    spark: SparkSession, source: Source, state_dir: str | None = None
) -> DataFrame:
    """Ingest the raw log, dropping redelivered duplicates, and summarise the stored data.

    Later runs read only new raw files.
    """
    sources = Sources(spark, source)
    folder = get_state_folder(spark, state_dir)
    validate_schemas(sources, ["tran_log"], optional=())
    landing_zone = LandingZone(folder)
    FileIngestionTracker(folder / "landed_files").take(
        sources, "tran_log", landing_zone.load
    )
    return landing_zone.summary()


def _validation_outcome() -> Column:
    return (
        when(isnull(EVENT_TIME), "no_time")
        .when(
            ~all_not_null("wh_id", "control_number", "item_number", "tran_type"),
            "no_key",
        )
        .when(isnull("tran_qty"), "no_quantity")
        .otherwise(LANDED)
    )
