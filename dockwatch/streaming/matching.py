"""Match the damage stream to the receipt stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    sequence,
    xxhash64,
)

from dockwatch.checkpoints import checkpoint, checkpoint_and_measure
from dockwatch.folders import get_state_folder
from dockwatch.functions.predicates import all_not_null
from dockwatch.functions.times import time_bucket
from dockwatch.operators.joins import band_join, lookup_join
from dockwatch.plans.narrowing import MAX_BROADCAST_KEYS
from dockwatch.settings import DEFAULTS, Settings
from dockwatch.sources.catalog import Source, Sources
from dockwatch.sources.schemas import (
    DATE,
    EVENT_TIME,
    INT,
    LINE_KEY,
    LONG,
    TEXT,
    TIME,
    columns,
)
from dockwatch.storage.tables import StoredTable
from dockwatch.streaming.arrivals import (
    MicroBatch,
    for_each_micro_batch,
    read_source_stream,
)

LOG_ENTRY_SCHEMA = columns(
    tran_log_id=LONG,
    wh_id=TEXT,
    po_number=TEXT,
    item_number=TEXT,
    tran_type=TEXT,
    start_tran_date_time=TIME,
    tran_qty=INT,
    event_date=DATE,
)
MATCHED_PAIR_SCHEMA = columns(
    damage_id=LONG,
    receipt_id=LONG,
    wh_id=TEXT,
    po_number=TEXT,
    item_number=TEXT,
    damage_ts=TIME,
    receipt_ts=TIME,
    received_units=INT,
)


def stream_receipt_damage_match(
    spark: SparkSession,
    source: Source,
    state_dir: str | None = None,
    settings: Settings = DEFAULTS,
    reach: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Join damage to receipts on the same order line up to `reach` earlier, so stock can be held.

    Either side may arrive first, with no limit on lateness. Each log entry is stored once, and a
    pair is written by the micro-batch in which the second of its two entries arrives.
    """
    folder = get_state_folder(spark, state_dir) / "receipt_matches"
    entries_table = StoredTable(
        folder / "entries", LOG_ENTRY_SCHEMA, partition_by=["event_date"]
    )
    pairs_table = StoredTable(folder / "pairs", MATCHED_PAIR_SCHEMA)

    def join_receipts(damage_side: DataFrame, receipt_side: DataFrame) -> DataFrame:
        damage = damage_side.filter(col("tran_type") == settings.damage_type).select(
            *LINE_KEY,
            col("tran_log_id").alias("damage_id"),
            col(EVENT_TIME).alias("damage_ts"),
        )
        receipts = receipt_side.filter(
            col("tran_type") == settings.receipt_type
        ).select(
            *LINE_KEY,
            col("tran_log_id").alias("receipt_id"),
            col(EVENT_TIME).alias("receipt_ts"),
            col("tran_qty").alias("received_units"),
        )
        return band_join(damage, receipts, LINE_KEY, "damage_ts", "receipt_ts", reach)

    def process_batch(batch: MicroBatch) -> None:
        new_rows = checkpoint(batch.rows.distinct())
        if entries_table.exists():
            stored_rows = checkpoint(
                read_match_candidates(
                    entries_table.read_before(batch.label), new_rows, reach
                )
            )
            new_rows = checkpoint(
                new_rows.join(stored_rows, "tran_log_id", "left_anti")
            )
            matches = join_receipts(new_rows, new_rows.union(stored_rows)).union(
                join_receipts(stored_rows, new_rows)
            )
        else:
            matches = join_receipts(new_rows, new_rows)
        entries_table.append(new_rows, batch.label)
        pairs_table.append(matches, batch.label)

    combined_stream = (
        read_source_stream(Sources(spark, source), "tran_log", settings)
        .withColumnRenamed("control_number", "po_number")
        .filter(col("tran_type").isin(settings.damage_type, settings.receipt_type))
        .filter(all_not_null(*LINE_KEY, EVENT_TIME))
        .withColumn("event_date", col(EVENT_TIME).cast("date"))
        .select(*LOG_ENTRY_SCHEMA.names)
    )
    for_each_micro_batch(combined_stream, process_batch, folder, settings)
    return pairs_table.read()


def read_match_candidates(
    stored_rows: DataFrame, new_rows: DataFrame, reach: timedelta
) -> DataFrame:
    """Return the stored entries that share an order line with `new_rows` and are close in time.

    The result includes stored duplicates of `new_rows`. Only nearby date partitions are read, and
    other lines are filtered out during the scan, unless there are too many keys to broadcast.
    """
    event_time = col(EVENT_TIME)
    bucket = time_bucket(col(EVENT_TIME), reach)
    dates = sequence(
        (event_time - lit(reach)).cast("date"), (event_time + lit(reach)).cast("date")
    )
    key_hashes = array(*[xxhash64(*LINE_KEY, bucket + offset) for offset in (-1, 0, 1)])
    join_keys, metrics = checkpoint_and_measure(
        new_rows.select(
            explode(key_hashes).alias("slot"), dates.alias("days")
        ).distinct(),
        slots=count("*"),
        days=array_distinct(flatten(collect_set("days"))),
    )
    join_keys = join_keys.select("slot")
    if metrics["slots"] <= MAX_BROADCAST_KEYS:
        join_keys = broadcast(join_keys)
    pruned_rows = stored_rows.filter(col("event_date").isin(metrics["days"]))
    keyed_rows = pruned_rows.withColumn("slot", xxhash64(*LINE_KEY, bucket))
    return lookup_join(keyed_rows, join_keys, ["slot"], "left_semi").drop("slot")
