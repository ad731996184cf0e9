"""Root finding and connected components, using a number of joins logarithmic in the graph depth."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from dockwatch.checkpoints import checkpoint, checkpoint_and_measure
from dockwatch.operators.joins import lookup_join


def find_roots(parents: DataFrame) -> DataFrame:
    """Follow `parent` pointers to each node's root, returning `node`, `top` (the root) and `depth`.

    `parents` has one row per node. A root is a node with a null parent, or a parent that has no
    row. `top` and `depth` are null for nodes whose path leads into a cycle.

    Uses pointer jumping, which doubles the distance covered in each iteration. While any
    unresolved node has a root, each iteration resolves at least one more node; once an iteration
    resolves none, only cycles remain.
    """
    pointers = parents.select(
        "node",
        coalesce("parent", "node").alias("top"),
        col("parent").isNotNull().cast("long").alias("depth"),
        col("parent").isNull().alias("done"),
    )
    prev_unresolved = None
    while True:
        pointers, metrics = checkpoint_and_measure(
            _jump_pointers(pointers), open=count_if(~col("done"))
        )
        if metrics["open"] in (0, prev_unresolved):
            break
        prev_unresolved = metrics["open"]
    return pointers.select(
        "node", *[when(col("done"), col(name)).alias(name) for name in ("top", "depth")]
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the components of undirected edges (`node`, `other`), returning `node` and `component`.

    Each component is labelled with one of its nodes. Nodes with no edge to a different node are
    omitted.

    Each iteration contracts every node into the lowest-hashing of itself and its neighbours, then
    rewrites the edges between the contracted nodes. Each new hash shrinks the graph by a constant
    fraction in expectation, regardless of topology (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). Each hash is used for two iterations, which is enough to
    contract a star graph.
    """
    contractions = []
    for iteration in count():
        edges, metrics = checkpoint_and_measure(
            _symmetrize_edges(edges), links=F.count("*")
        )
        if not metrics["links"]:
            break
        hashed_node, hashed_neighbour = [
            struct(
                xxhash64(endpoint, lit(iteration // 2)).alias("hash"),
                col(endpoint).alias("node"),
            )
            for endpoint in ("node", "other")
        ]
        contraction = checkpoint(
            edges.groupBy("node").agg(
                F.min(least(hashed_node, hashed_neighbour))["node"].alias("component")
            )
        )
        contractions.append(contraction)
        canonical_edges = edges.filter(col("node") < col("other"))
        edges = _relabel(
            _relabel(canonical_edges, "node", contraction), "other", contraction
        )

    if not contractions:
        return edges.toDF("node", "component")
    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = _relabel(contraction, "component", labels)
    return labels


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    next_pointers = pointers.toDF("top", "next_top", "next_depth", "next_done")
    return lookup_join(pointers, next_pointers, ["top"]).select(
        "node",
        coalesce("next_top", "top").alias("top"),
        (col("depth") + coalesce("next_depth", lit(0))).alias("depth"),
        coalesce("next_done", lit(True)).alias("done"),
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct("node", "other")
    backward = struct(col("other").alias("node"), col("node").alias("other"))
    return (
        edges.filter(col("node") != col("other"))
        .select(inline(array(forward, backward)))
        .distinct()
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    labelled = lookup_join(df, labels.toDF(column, "_label"), [column])
    return labelled.withColumn(column, coalesce("_label", column)).drop("_label")
