"""Equi-joins, with or without an additional time condition."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from dockwatch.checkpoints import checkpoint_and_measure
from dockwatch.functions.predicates import all_not_null
from dockwatch.functions.times import time_bucket
from dockwatch.operators.ordered import running_max

BLOCK_ROWS = 1000

# Each hot key is broadcast as a hash and two counts, so the key count bounds the broadcast size.
MAX_BROADCAST_HOT_KEYS = 100_000


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Compute `facts.join(lookup, keys, how)` so that Spark can split a hot key across tasks.

    Adaptive query execution (AQE) splits a skewed join only if both sides are shuffled for that
    join alone and nothing downstream reuses its partitioning. A table just aggregated by the join
    key, as lookups usually are, breaks that rule and leaves the hot key in one task. Also joining
    on a hash of the keys gives the join its own partitioning and a cheap sort key. Consecutive
    lookups on the same keys would share that partitioning again; combine such tables first.

    There is no broadcast hint: Spark broadcasts `lookup` if it finds it small enough. Null keys
    never match. `how` is 'inner', 'left', 'left_semi' or 'left_anti'. Only an inner join can also
    split `lookup`, so for other join types it should have few rows per key.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [f"{_key_hash_sql(keys)} = {_key_hash_sql(key_aliases.values())}"]
    conditions += [f"`{key}` = `{alias}`" for key, alias in key_aliases.items()]
    joined = facts.join(
        lookup.withColumnsRenamed(key_aliases), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*key_aliases.values())


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join with salting, to spread keys with many rows on both sides across tasks.

    AQE detects skew from input size, so it misses keys whose output is far larger. Rows with such
    keys are salted into blocks, and each pair of blocks gets its own join key. Both sides are
    scanned twice, the first time eagerly to find the hot keys. Non-key columns must have different
    names on each side, and should distinguish the rows because identical rows get the same salt.
    """
    sides = {"_left": left, "_right": right}
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed = {
        side: df.filter(all_not_null(*keys)).withColumn(
            "_key_hash", expr(_key_hash_sql(keys))
        )
        for side, df in sides.items()
    }
    hot_keys = _find_hot_keys(hashed)

    def add_salt(this_side: str, other_side: str) -> DataFrame:
        df = sides[this_side]
        num_blocks, num_other_blocks = (
            coalesce(side, lit(1)) for side in (this_side, other_side)
        )
        return (
            lookup_join(hashed[this_side], hot_keys, ["_key_hash"])
            .drop("_key_hash")
            .withColumn(this_side, pmod(xxhash64(*df.columns), num_blocks))
            .withColumn(other_side, explode(sequence(lit(0), num_other_blocks - 1)))
            # An explicit partition count stops AQE from coalescing the small blocks again.
            .repartition(num_partitions, *keys, *sides)
        )

    return (
        add_salt("_left", "_right")
        .join(add_salt("_right", "_left"), [*keys, *sides])
        .drop(*sides)
    )


def as_of_join(
    facts: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    fact_time: str,
    history_time: str,
) -> DataFrame:
    """Join each fact to the latest `history` row for its key at or before the fact's time.

    Both sides are unioned into one timeline and history rows are forward-filled, so the cost is a
    sort rather than a per-key cross join. The history columns are null if no row matches. Ties
    between history rows at the same time go to the row with the greatest values.
    """
    value_cols = [name for name in history.columns if name not in (*keys, history_time)]
    history_entries = history.filter(all_not_null(*keys, history_time)).select(
        *keys,
        col(history_time).alias(fact_time),
        lit(False).alias("_is_fact"),
        struct(history_time, *value_cols).alias("_entry"),
    )
    timeline = facts.withColumn("_is_fact", lit(True)).unionByName(
        history_entries, allowMissingColumns=True
    )
    forward_filled = running_max(
        timeline, keys, [fact_time, "_is_fact"], _in_force=col("_entry")
    )
    return forward_filled.filter("_is_fact").select(*facts.columns, "_in_force.*")


def band_join(
    later: DataFrame,
    earlier: DataFrame,
    keys: Sequence[str],
    later_time: str,
    earlier_time: str,
    lookback: timedelta,
) -> DataFrame:
    """Join rows with equal keys where `earlier_time` is at most `lookback` before `later_time`.

    A time bucket of length `lookback` is added to the join key, so each row is compared only with
    its own bucket and the previous one rather than the key's entire history.
    """
    bucket = time_bucket(col(later_time), lookback)
    probes = later.withColumn("_bucket", explode(array(bucket - 1, bucket)))
    targets = earlier.withColumn("_bucket", time_bucket(col(earlier_time), lookback))
    in_range = col(earlier_time).between(
        col(later_time) - lit(lookback), col(later_time)
    )
    return (
        salted_join(probes, targets, [*keys, "_bucket"])
        .filter(in_range)
        .drop("_bucket")
    )


def _find_hot_keys(sides: Mapping[str, DataFrame]) -> DataFrame:
    """Return the block count on each side for every `_key_hash` that needs more than one block.

    Hash collisions only split keys into more blocks than necessary. The hot keys are counted here
    because Spark would only find them small enough to broadcast after shuffling both sides.
    """
    tagged = [
        df.select("_key_hash", lit(side).alias("_side")) for side, df in sides.items()
    ]
    counts = {side: count_if(col("_side") == side) for side in sides}
    hot_keys, metrics = checkpoint_and_measure(
        DataFrame.union(*tagged)
        .groupBy("_key_hash")
        .agg(*[ceil(count / BLOCK_ROWS).alias(side) for side, count in counts.items()])
        .filter(col("_left") * col("_right") > 1),
        keys=F.count("*"),
    )
    return (
        broadcast(hot_keys) if metrics["keys"] <= MAX_BROADCAST_HOT_KEYS else hot_keys
    )


def _key_hash_sql(keys: Iterable[str]) -> str:
    """Build SQL that hashes the keys as strings, so equal keys match regardless of type width."""
    return f"xxhash64({', '.join(f'string(`{key}`)' for key in keys)})"
