"""Verify near-duplicate candidates in bounded-size tiles, without materialising pairs as rows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from dockwatch.llm.minhash import MinHashScheme
from dockwatch.llm.workers import map_batches
from dockwatch.operators.joins import lookup_join

# Target block size, in documents or shingles, whichever limit is reached first.
BLOCK_DOCS = 256
BLOCK_SHINGLES = 1 << 17

EDGE_SCHEMA = "node long, other long"


def verified_links(
    members: DataFrame, texts: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return edges (`node`, `other`) that connect each probe to the similar members of its group.

    `members` has `pivot` (the group key), `doc_id`, `n_shingles`, `label` and `probe`. Members with
    the same label are known to be connected and are not compared. `texts` has each document's
    `signature` and `text`.

    Probes and non-probes are hash-partitioned into blocks. Each tile pairs a probe block with a
    second block, so a group of any size is distributed across many tasks. A tile returns fewer
    edges than it has members, because it skips pairs that are already connected.
    """
    is_probe = col("probe")
    block_counts = (
        members.groupBy("pivot")
        .agg(
            count_if(is_probe).alias("probes"),
            _num_blocks(is_probe).alias("probe_blocks"),
            _num_blocks(~is_probe).alias("other_blocks"),
        )
        .filter("probes > 0")
    )
    probe_blocks = col("probe_blocks")
    other_blocks = col("other_blocks")
    id_hash = xxhash64("doc_id")
    block = when(is_probe, pmod(id_hash, probe_blocks)).otherwise(
        probe_blocks + pmod(id_hash, other_blocks)
    )
    n_partner_blocks = when(is_probe, probe_blocks + other_blocks).otherwise(
        probe_blocks
    )
    tile_assignments = (
        lookup_join(
            lookup_join(members, block_counts, ["pivot"], "inner"),
            texts,
            ["doc_id"],
            "inner",
        )
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_partner_blocks - 1)))
        .filter((col("block") != col("partner")) | (col("probes") > 1))
        .select(
            "pivot",
            least("block", "partner").alias("row"),
            greatest("block", "partner").alias("column"),
            *["block", "doc_id", "label", "signature", "text"],
        )
    )
    tiles = tile_assignments.groupBy("pivot", "row", "column")
    return tiles.applyInArrow(lambda tile: _find_tile_edges(tile, scheme), EDGE_SCHEMA)


def count_exclusive_shingles(
    texts: DataFrame, scheme: MinHashScheme, total_shingles: int
) -> DataFrame:
    """Return `doc_id` and `n_private`, the number of shingles unique to that document in `texts`.

    Shingles are deduplicated per batch, so one shared by all documents does not become a hot key.
    They are shuffled as one array per hash range, with enough ranges to keep each one small.
    """
    n_ranges = total_shingles // BLOCK_SHINGLES + 1

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shingle_sets = [
                scheme.shingle_hashes(text) for text in batch["text"].to_pylist()
            ]
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(), [len(hashes) for hashes in shingle_sets]
            )
            shingles, first_indices, counts = _unique_with_counts(
                np.concatenate(shingle_sets)
            )
            range_ids, starts = np.unique(
                (shingles >> 32) * n_ranges >> 32, return_index=True
            )
            offsets = np.append(starts, len(shingles))
            values = pa.array(shingles.view(np.int64)), pa.array(
                doc_ids[first_indices], mask=counts > 1
            )
            list_arrays = [
                pa.ListArray.from_arrays(offsets, column) for column in values
            ]
            yield pa.record_batch(
                [range_ids.astype(np.int64), *list_arrays],
                ["part", "shingles", "holders"],
            )

    def count_exclusive(group: pa.Table) -> pa.Table:
        _, first_indices, counts = _unique_with_counts(
            pc.list_flatten(group["shingles"]).to_numpy()
        )
        counts_by_doc = (
            pc.list_flatten(group["holders"])
            .take(first_indices[counts == 1])
            .drop_null()
            .value_counts()
        )
        return pa.table(counts_by_doc.flatten(), ["doc_id", "n_private"])

    schema = "part long, shingles array<long>, holders array<long>"
    shingles_by_range = map_batches(
        texts.select("doc_id", "text"), partition_shingles, schema
    )
    partial_counts = shingles_by_range.groupBy("part").applyInArrow(
        count_exclusive, "doc_id long, n_private long"
    )
    return partial_counts.groupBy("doc_id").agg(F.sum("n_private").alias("n_private"))


def _unique_with_counts(
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.unique(values, return_index=True, return_counts=True)


def _num_blocks(condition: Column) -> Column:
    block_fraction = greatest(col("n_shingles") / BLOCK_SHINGLES, lit(1 / BLOCK_DOCS))
    return least(count_if(condition), ceil(F.sum(when(condition, block_fraction))))


def _find_tile_edges(tile: pa.Table, scheme: MinHashScheme) -> pa.Table:
    # Sort so that the edges are deterministic across task retries.
    tile = tile.sort_by("doc_id")
    ids, labels, blocks = (
        tile[name].to_numpy() for name in ("doc_id", "label", "block")
    )
    order_keys = ids if tile["row"][0] == tile["column"][0] else blocks
    pairs = np.argwhere(
        (order_keys[:, None] < order_keys) & (labels[:, None] != labels)
    )
    signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8)

    get_shingles = cache(lambda index: scheme.shingles(tile["text"][index].as_py()))
    components, edges = labels.copy(), []
    for left, right in scheme.plausible_pairs(
        signatures.reshape(len(ids), -1), pairs
    ).tolist():
        if components[left] != components[right] and scheme.similar(
            get_shingles(left), get_shingles(right)
        ):
            components[components == components[right]] = components[left]
            edges.append((ids[left], ids[right]))
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "other"])
