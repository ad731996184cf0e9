"""Prune large lookup tables to the keys referenced by a subset of the transaction log.

A one-day window or streaming micro-batch references only a few items and orders. Without pruning,
every run would still aggregate and shuffle the full price history and all product tables.
"""

from __future__ import annotations

from pyspark.sql.functions import broadcast, col, count_if, xxhash64

from dockwatch.checkpoints import checkpoint_and_measure
from dockwatch.plans.qualifying import filter_monitored_transactions
from dockwatch.settings import Settings
from dockwatch.sources.catalog import Sources

# Below this total lookup size, pruning is not worth the extra scan of the log.
MIN_LOOKUP_BYTES = 64 * 2**20

# Keys are broadcast as 8-byte hashes, so limiting the count bounds the broadcast size.
MAX_BROADCAST_KEYS = 2_000_000

# Maps each join key in the log to {lookup table: join key in that table}.
LOOKUP_KEYS = {
    "item_number": {
        "po_lines": "product_part_number",
        "product_master": "product_part_number",
        "item_uom": "item_number",
        "item_location_snapshot": "item",
        "item_location_vendor": "product_part_number",
    },
    "control_number": {"po_headers": "document_number"},
}


def prune_lookup_sources(
    sources: Sources,
    settings: Settings,
    min_bytes: int = MIN_LOOKUP_BYTES,
    max_keys: int = MAX_BROADCAST_KEYS,
) -> Sources:
    """Return the sources with lookups pruned to the items and orders that have damage in the log.

    Pruning never changes how damage is matched or priced. A broadcast semi join on the damaged
    keys drops rows as they are scanned. If a join key has more than `max_keys` distinct values, its
    lookups are left unpruned and use the usual shuffle join.
    """
    lookup_names = [
        name for tables in LOOKUP_KEYS.values() for name in tables if name in sources
    ]
    if sum(sources.stored_bytes(name) for name in lookup_names) < min_bytes:
        return sources
    damage = filter_monitored_transactions(
        sources["tran_log"], settings, settings.damage_type
    )
    key_hashes = damage.select(
        *[xxhash64(log_key).alias(log_key) for log_key in LOOKUP_KEYS]
    )
    distinct_keys, key_counts = checkpoint_and_measure(
        key_hashes.unpivot([], list(LOOKUP_KEYS), "kind", "damaged_key").distinct(),
        **{log_key: count_if(col("kind") == log_key) for log_key in LOOKUP_KEYS},
    )
    pruned_lookups = {}
    for log_key, tables in LOOKUP_KEYS.items():
        if key_counts[log_key] <= max_keys:
            damaged_keys = broadcast(
                distinct_keys.filter(col("kind") == log_key).select("damaged_key")
            )
            for name, lookup_key in tables.items():
                if name in lookup_names:
                    is_damaged = xxhash64(lookup_key) == col("damaged_key")
                    pruned_lookups[name] = sources[name].join(
                        damaged_keys, is_damaged, "left_semi"
                    )
    return sources.replacing(**pruned_lookups)
