"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Generate candidates by bucketing on the bands of the MinHash signatures (LSH). The most central
   member of each bucket becomes its pivot.
3. Compare every member with its pivots. This connects a cluster of duplicates in linear time.
4. If a pivot's group is still not fully connected, compare the members outside its largest
   component with all other members, skipping those with too many exclusive shingles.
5. Compute connected components over the resulting edges.

Bucket sizes are not capped, and every edge is verified against the full shingle sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    min_by,
    sequence,
    struct,
    substring,
    xxhash64,
)

from dockwatch.checkpoints import checkpoint, checkpoint_and_measure
from dockwatch.llm.frames import broadcast_if_small, text_key
from dockwatch.llm.minhash import BAND_VALUES, MinHashScheme
from dockwatch.llm.tiles import count_exclusive_shingles, verified_links
from dockwatch.llm.workers import add_columns, to_utf8_bytes
from dockwatch.operators.graphs import connected_components
from dockwatch.operators.joins import lookup_join


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles` and `component_id` per document.

    Text is split on ASCII whitespace, and ASCII case is ignored. Two documents share an edge if
    the Jaccard similarity of their shingle sets is at least `threshold`. `component_id` is the
    smallest id in the connected component. There are no false positive edges, and a true edge is
    missed with probability at most `miss_probability`.

    A text shorter than a shingle counts as one shingle; long texts are not truncated. A null text
    or one without words has no shingles and no edges. Rows with a null `doc_id` are dropped. For
    duplicate `doc_id`s, the text with the smallest hash is used. Other columns are ignored.
    """
    scheme = MinHashScheme(threshold, shingle_words, miss_probability)
    docs = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), "text"
    )
    sketches = checkpoint(_compute_sketches(docs, scheme))
    non_empty_sketches = sketches.filter("n_shingles > 0")
    exact_duplicates = broadcast_if_small(_find_exact_duplicates(non_empty_sketches))
    unique_sketches = non_empty_sketches.join(exact_duplicates, "doc_id", "left_anti")

    members = checkpoint(_build_candidate_groups(unique_sketches, scheme))
    texts = checkpoint(_get_member_texts(members, docs, sketches))
    pivot_candidates = members.withColumns(
        {"label": col("doc_id"), "probe": _is_pivot()}
    )
    pivot_edges = checkpoint(verified_links(pivot_candidates, texts, scheme))
    edges = pivot_edges.union(
        _find_cross_label_edges(_label_by_pivot(members, pivot_edges), texts, scheme)
    )

    components = checkpoint(connected_components(edges))
    component_ids = components.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    clusters = lookup_join(components, component_ids, ["component"]).withColumnRenamed(
        "node", "original"
    )
    canonical_ids = sketches.join(exact_duplicates, "doc_id", "left").select(
        "doc_id", "n_shingles", coalesce("original", "doc_id").alias("original")
    )
    return lookup_join(canonical_ids, clusters, ["original"]).select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "original").alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each cluster and all rows with a null id."""
    clusters = near_duplicate_classes(docs, threshold)
    duplicates = clusters.filter(col("doc_id") != col("component_id")).select("doc_id")
    duplicates = broadcast_if_small(duplicates)
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _compute_sketches(docs: DataFrame, scheme: MinHashScheme) -> DataFrame:
    schema = "n_shingles long, digest binary, signature binary"
    sketches = add_columns(
        docs, to_utf8_bytes("text"), scheme.sketch, schema, keep=["doc_id", text_key()]
    )
    canonical_sketch = min_by(struct("n_shingles", "digest", "signature"), "text_key")
    return (
        sketches.groupBy("doc_id")
        .agg(canonical_sketch.alias("sketch"))
        .select("doc_id", "sketch.*")
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each duplicate's `doc_id` to `original`, the smallest id with the same shingle set."""
    canonical_ids = (
        sketches.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    matched = lookup_join(
        sketches.select("doc_id", "digest"), canonical_ids, ["digest"], "inner"
    )
    return matched.filter(col("doc_id") != col("original")).select("doc_id", "original")


def _build_candidate_groups(sketches: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Group LSH bucket members by pivot, returning `pivot`, `doc_id`, `n_shingles` and `reach`.

    `reach` measures centrality as the total size of a document's non-singleton buckets. The source
    text of a cluster has the highest reach, so the cluster's buckets across all bands merge into
    one candidate group.
    """
    band = col("band")
    band_values = substring("signature", band * BAND_VALUES + 1, lit(BAND_VALUES))
    bucket_entries = sketches.withColumn(
        "band", explode(sequence(lit(0), lit(scheme.bands - 1)))
    ).select(xxhash64(band, band_values).alias("bucket"), "doc_id")
    bucket_sizes = (
        bucket_entries.groupBy("bucket")
        .agg(count("*").alias("size"))
        .filter("size > 1")
    )
    collisions = checkpoint(
        lookup_join(bucket_entries, bucket_sizes, ["bucket"], "inner")
        .withColumn("reach", F.sum("size").over(Window.partitionBy("doc_id")))
        .drop("size")
    )
    pivots = collisions.groupBy("bucket").agg(_most_central("doc_id").alias("pivot"))
    members = (
        lookup_join(collisions, pivots, ["bucket"], "inner").drop("bucket").distinct()
    )
    return members.join(sketches.select("doc_id", "n_shingles"), "doc_id")


def _get_member_texts(
    members: DataFrame, docs: DataFrame, sketches: DataFrame
) -> DataFrame:
    member_ids = _distinct_doc_ids(members)
    texts = docs.join(member_ids, "doc_id", "left_semi").groupBy("doc_id")
    signatures = sketches.join(member_ids, "doc_id", "left_semi").select(
        "doc_id", "signature"
    )
    return texts.agg(min_by(to_utf8_bytes("text"), text_key()).alias("text")).join(
        signatures, "doc_id"
    )


def _label_by_pivot(members: DataFrame, pivot_edges: DataFrame) -> DataFrame:
    """Label each non-pivot member with its most central adjacent pivot, or else its own id."""
    pivot_centrality = members.filter(_is_pivot()).select(
        col("pivot").alias("node"), "reach"
    )
    labels = (
        lookup_join(pivot_edges, pivot_centrality, ["node"], "inner")
        .groupBy(col("other").alias("doc_id"))
        .agg(_most_central("node").alias("label"))
    )
    non_pivots = members.filter(~_is_pivot()).join(labels, "doc_id", "left")
    return non_pivots.withColumn("label", coalesce("label", "doc_id")).drop("reach")


def _find_cross_label_edges(
    members: DataFrame, texts: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Find edges between members of the same candidate group that have different labels."""
    multi_label_groups = (
        members.groupBy("pivot", "label")
        .agg(count("*").alias("holders"), F.min("n_shingles").alias("smallest"))
        .groupBy("pivot")
        .agg(
            count("*").alias("labels"),
            F.max(struct("holders", "label"))["label"].alias("main_label"),
            F.min("smallest").alias("smallest"),
        )
        .filter("labels > 1")
    )
    members, metrics = checkpoint_and_measure(
        lookup_join(members, multi_label_groups, ["pivot"], "inner"),
        shingles=F.sum("n_shingles"),
    )
    texts = texts.join(_distinct_doc_ids(members), "doc_id", "left_semi")
    exclusive_counts = count_exclusive_shingles(texts, scheme, metrics["shingles"] or 0)

    # Jaccard upper bound: the best match has every non-exclusive shingle and as few others as possible.
    max_intersection = col("n_shingles") - coalesce("n_private", lit(0))
    min_union = col("n_shingles") + greatest(col("smallest") - max_intersection, lit(0))
    candidates = checkpoint(
        members.join(exclusive_counts, "doc_id", "left")
        .filter(
            max_intersection * scheme.threshold.denominator
            >= min_union * scheme.threshold.numerator
        )
        .withColumn("probe", col("label") != col("main_label"))
        .select("pivot", "doc_id", "n_shingles", "label", "probe")
    )
    return verified_links(candidates, texts, scheme)


def _distinct_doc_ids(members: DataFrame) -> DataFrame:
    return broadcast_if_small(members.select("doc_id").distinct())


def _is_pivot() -> Column:
    return col("doc_id") == col("pivot")


def _most_central(id_column: str) -> Column:
    return F.max(struct("reach", id_column))[id_column]
