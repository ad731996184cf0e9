"""Cluster vendors by damage reason distribution, so shared problems can be addressed together."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    map_from_entries,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from dockwatch.checkpoints import checkpoint_and_measure
from dockwatch.plans.events import get_damage_findings
from dockwatch.settings import DEFAULTS, Settings
from dockwatch.sources.catalog import Source, Sources

SEED = 1


def reason_profiles(sources: Sources, settings: Settings, min_rows: int) -> DataFrame:
    """Return `damage_rows` and a `profile` of reason shares per vendor with enough findings.

    A profile has one element per damage code in the reasons table, regardless of the log's size.
    """
    codes = (
        sources["reasons"]
        .filter(col("type") == settings.reason_type)
        .agg(sort_array(collect_set("reason_id")))
        .scalar()
    )
    damage_rows = col("damage_rows")
    counts = col("counts")
    profile = transform(
        "codes", lambda code: coalesce(counts[code], lit(0)) / damage_rows
    )
    return (
        get_damage_findings(sources, settings)
        .filter(col("vendor_key").isNotNull())
        .groupBy("vendor_key", "routing_code")
        .count()
        .groupBy("vendor_key")
        .agg(
            F.sum("count").alias("damage_rows"),
            map_from_entries(collect_list(struct("routing_code", "count"))).alias(
                "counts"
            ),
        )
        .filter(damage_rows >= min_rows)
        .withColumn("codes", codes)
        .select("vendor_key", damage_rows, profile.alias("profile"))
    )


def cluster_profiles(profiles: DataFrame, clusters: int) -> DataFrame:
    """Add each row's k-means `cluster_id` and the `distance` from its `profile` to the centroid."""
    points, metrics = checkpoint_and_measure(
        profiles.withColumn("features", array_to_vector(col("profile"))),
        count=count("*"),
    )
    if not metrics["count"]:
        return points.drop("features").withColumns(
            {"cluster_id": lit(0), "distance": lit(0.0)}
        )
    # The default solver fails if there are fewer distinct points than clusters.
    k_means = KMeans(
        k=clusters,
        predictionCol="cluster_id",
        seed=SEED,
        maxIter=50,
        tol=1e-6,
        solver="row",
    )
    assigned = k_means.fit(points).transform(points)
    # Recompute the centroids: the fitted centres equal the cluster means only at full convergence.
    centroids = assigned.groupBy("cluster_id").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    )
    squared_diffs = zip_with("profile", "mean", lambda share, mean: (share - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assigned.join(
        broadcast(centroids), "cluster_id"
    ).select(  # One centroid per cluster.
        *profiles.columns, "cluster_id", distance.alias("distance")
    )


def vendor_damage_clusters(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    clusters: int = 4,
    min_rows: int = 20,
) -> DataFrame:
    """Cluster vendors with at least `min_rows` findings by their damage reason profiles."""
    profiles = reason_profiles(Sources(spark, source), settings, min_rows)
    return cluster_profiles(profiles, clusters).drop("profile")
