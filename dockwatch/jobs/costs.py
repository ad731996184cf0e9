"""Incrementally maintain a table of latest costs without rereading the price history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from dockwatch.folders import Folder, get_state_folder
from dockwatch.functions.money import cast_decimals_to_double
from dockwatch.functions.times import timestamp_literal, month_start
from dockwatch.plans.costs import ORDER_TIME, PART_NUMBER, latest_costs
from dockwatch.settings import DEFAULTS, Settings
from dockwatch.sources.catalog import Source, Sources
from dockwatch.sources.schemas import DECIMAL, SOURCE_SCHEMAS, TEXT, TIME, columns
from dockwatch.sources.validation import validate_schemas
from dockwatch.storage.intake import FileIngestionTracker
from dockwatch.storage.tables import UpsertTable

COST_SCHEMA = columns(
    product_part_number=TEXT, unit_cost=DECIMAL, max_date=TIME, change_type=TEXT
)


class CostTable:
    """Latest costs, with one row per item and distinct cost at the item's latest order time.

    `change_type` is 'kept' for an item unchanged since the initial load. Otherwise it is
    'inserted' or 'updated', according to the last merge that changed the item.
    """

    def __init__(self, folder: Folder) -> None:
        self._costs = UpsertTable(folder, COST_SCHEMA, [PART_NUMBER])

    def exists(self) -> bool:
        return self._costs.exists()

    def read(self) -> DataFrame:
        return self._costs.read()

    def as_po_lines(self) -> DataFrame:
        """Return the stored costs as `po_lines` that yield the same prices as the full history."""
        return (
            self.read()
            .withColumnRenamed("max_date", ORDER_TIME)
            .to(SOURCE_SCHEMAS["po_lines"])
        )

    def load(self, history_df: DataFrame) -> None:
        """Overwrite the table with the latest costs from the given purchase lines."""
        latest_df = latest_costs(history_df).withColumn("change_type", lit("kept"))
        self._costs.rewrite(lambda _: latest_df)

    def merge(self, po_lines_df: DataFrame) -> int:
        """Upsert costs from purchase lines of any age, and return the number of rows written.

        Only items that gain a row are written, each with all of its tied rows. Lines that are
        older than the stored cost, or were already merged, have no effect.
        """
        incoming_df = latest_costs(po_lines_df).withColumn(
            "change_type", lit(None).cast("string")
        )
        item_window = Window.partitionBy(
            PART_NUMBER
        )  # Only tied costs, not the full history.
        changed_df = (
            self._costs.with_stored_rows(incoming_df)
            .groupBy(PART_NUMBER, "unit_cost", "max_date")
            .agg((count("change_type") > 0).alias("is_stored"))
            .withColumn("is_known_item", F.max("is_stored").over(item_window))
            .withColumn(
                "is_latest", col("max_date") == F.max("max_date").over(item_window)
            )
            .filter("is_latest")
            .withColumn("is_changed", ~F.min("is_stored").over(item_window))
            .filter("is_changed")
        )
        change_type = when(col("is_known_item"), "updated").otherwise("inserted")
        return self._costs.append(changed_df.withColumn("change_type", change_type))


def with_stored_costs(sources: Sources, folder: Folder) -> Sources:
    """Return `sources` with `po_lines` replaced by a cost table updated from new files only.

    The table is rebuilt if previously ingested files change, so prices always match the full
    history. If `po_lines` is not backed by files in the source folder, it is left unchanged.
    """
    if not sources.has_files("po_lines"):
        return sources
    cost_table = CostTable(folder / "costs")
    FileIngestionTracker(folder / "files").take(
        sources, "po_lines", cost_table.merge, start_over=cost_table.load
    )
    return sources.replacing(po_lines=cost_table.as_po_lines())


def unit_cost_upsert(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
    new_from: datetime | None = None,
) -> DataFrame:
    """Upsert unprocessed purchase lines into the stored cost table, and return the table.

    The first run loads the lines ordered before `new_from`, by default the first of the month, and
    merges the rest. Later runs read only new files, regardless of the age of their lines.
    """
    sources = Sources(spark, source)
    folder = get_state_folder(spark, state_dir)
    validate_schemas(sources, ["po_lines"], optional=())
    cost_table = CostTable(folder / "costs")
    is_new = col(ORDER_TIME) >= timestamp_literal(
        new_from or month_start(settings.clock)
    )

    def merge_batch(batch_df: DataFrame) -> None:
        if not cost_table.exists():
            cost_table.load(batch_df.filter(~is_new))
            batch_df = batch_df.filter(is_new)
        cost_table.merge(batch_df)

    FileIngestionTracker(folder / "cost_files").take(sources, "po_lines", merge_batch)
    return cast_decimals_to_double(cost_table.read())
