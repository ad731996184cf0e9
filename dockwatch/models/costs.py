"""Estimate purchase costs from product attributes, to value damage to items without a price."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    isnull,
    lit,
    log,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from dockwatch.checkpoints import checkpoint_and_measure
from dockwatch.models.features import item_attributes, unit_measurements
from dockwatch.operators.joins import lookup_join
from dockwatch.plans.alerts import alert_window
from dockwatch.plans.costs import item_prices
from dockwatch.plans.events import get_damage_findings
from dockwatch.settings import DEFAULTS, Settings
from dockwatch.sources.catalog import Source, Sources
from dockwatch.sources.schemas import INCIDENT_KEY

NUMERIC_FEATURES = ("log_weight", "log_volume")
CATEGORICAL_FEATURES = ("category", "department", "packaging")
HASH_BUCKETS = 256

# Ridge penalty, expressed as a number of pseudo-observations with zero effect.
PRIOR_ITEMS = 0.1

# Estimates are shrunk towards the mean log cost, which is weighted as this many training items.
MEAN_WEIGHT = 2

# The range of a positive DECIMAL(12,2) cost.
LOWEST_COST, HIGHEST_COST = 0.01, 1e10


def estimate_costs(items: DataFrame, n_folds: int = 4) -> DataFrame:
    """Add `estimated_cost`, an out-of-fold prediction from a regression of log `known_cost`.

    Items are assigned to folds by a hash of `item_number`, and each fold is scored by a model
    trained on the others. The smaller the training set, the more the estimate shrinks towards the
    leave-one-out mean. It is null only if no other item has a known cost.
    """
    label, fold = col("label"), col("fold")
    prepared, metrics = checkpoint_and_measure(
        items.withColumns(
            {"label": log("known_cost"), "fold": pmod(xxhash64("item_number"), n_folds)}
        ),
        priced=array(
            *[count(when(fold == fold_id, label)) for fold_id in range(n_folds)]
        ),
        label_sum=F.sum(label),
    )
    n_priced = sum(metrics["priced"])
    leave_one_out_mean = try_divide(
        lit(metrics["label_sum"]) - coalesce(label, lit(0.0)),
        n_priced - label.isNotNull().cast("int"),
    )
    fold_dfs = []
    for fold_id, n_priced_in_fold in enumerate(metrics["priced"]):
        holdout_df = prepared.filter(fold == fold_id)
        n_train = n_priced - n_priced_in_fold
        train_df = prepared.filter((fold != fold_id) & label.isNotNull())
        weighted_sum = n_train * col("prediction") + MEAN_WEIGHT * leave_one_out_mean
        fold_dfs.append(
            _with_prediction(holdout_df, train_df, n_train).select(
                *items.columns,
                (weighted_sum / (n_train + MEAN_WEIGHT)).alias("prediction"),
            )
        )
    log_cost = col("prediction")
    cost = (
        when(log_cost < math.log(LOWEST_COST), LOWEST_COST)
        .when(log_cost > math.log(HIGHEST_COST), HIGHEST_COST)
        .otherwise(exp(log_cost))
    )
    return reduce(DataFrame.union, fold_dfs).select(
        *items.columns, cost.alias("estimated_cost")
    )


def missing_cost_estimate(spark: SparkSession, source: Source) -> DataFrame:
    """Return each item's latest positive purchase cost, if any, and its out-of-fold estimate."""
    sources = Sources(spark, source)
    items = _with_measures_and_cost(item_attributes(sources["product_master"]), sources)
    return estimate_costs(items).select(
        col("item_number").alias("product_part_number"), "known_cost", "estimated_cost"
    )


def estimated_damage_alerts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return current incidents that have no positive price but would alert at their estimated cost.

    Items missing from the product master are still estimated, using measurements where available.
    """
    sources = Sources(spark, source)
    window = alert_window(sources, settings)
    incidents = (
        get_damage_findings(window, settings)
        .groupBy(*INCIDENT_KEY)
        .agg(F.sum("tran_qty").alias("total_units"))
    )
    master_items = item_attributes(sources["product_master"]).withColumn(
        "listed", lit(True)
    )
    all_items = master_items.join(
        incidents.select("item_number").distinct(), "item_number", "full"
    )
    is_unpriced = isnull("known_cost")
    items = _with_measures_and_cost(all_items, sources).filter(
        col("listed") | is_unpriced
    )
    estimates = (
        estimate_costs(items)
        .filter(is_unpriced)
        .select("item_number", "estimated_cost")
    )
    damage_cost = F.round(col("total_units") * col("estimated_cost"), 2)
    return (
        lookup_join(incidents, estimates, ["item_number"], "inner")
        .withColumn("estimated_damage_cost", damage_cost)
        .filter(col("estimated_damage_cost") > settings.threshold)
    )


def _with_measures_and_cost(items: DataFrame, sources: Sources) -> DataFrame:
    known_costs = (
        item_prices(sources["po_lines"])
        .filter(col("unit_cost") > 0)
        .select("item_number", col("unit_cost").cast("double").alias("known_cost"))
    )
    with_measurements = items.join(
        unit_measurements(sources["item_uom"]), "item_number", "left"
    )
    return with_measurements.join(known_costs, "item_number", "left")


def _with_prediction(items: DataFrame, train_df: DataFrame, n_train: int) -> DataFrame:
    if not n_train:
        return items.withColumn(
            "prediction", lit(0.0)
        )  # Placeholder that gets zero weight.
    regression = LinearRegression(regParam=PRIOR_ITEMS / n_train)
    model = regression.fit(_with_features(_augment_with_masked_list_cost(train_df)))
    return model.transform(_with_features(items))


def _augment_with_masked_list_cost(items: DataFrame) -> DataFrame:
    """Duplicate items that have a list cost with it masked, so all train the fallback features."""
    with_list_cost = items.filter(col("log_list_cost").isNotNull())
    return items.unionByName(
        with_list_cost.drop("log_list_cost"), allowMissingColumns=True
    )


def _with_features(items: DataFrame) -> DataFrame:
    """Add the `features` vector.

    List cost is by far the strongest predictor, so other features are used only when it is null.
    """
    no_list_cost = col("log_list_cost").isNull()
    measures = {"list_cost": col("log_list_cost")}
    measures.update({name: when(no_list_cost, col(name)) for name in NUMERIC_FEATURES})
    numeric_cols = {}
    for name, measure in measures.items():
        numeric_cols[f"{name}_or_zero"] = coalesce(measure, lit(0.0))
        numeric_cols[f"{name}_is_known"] = measure.isNotNull()
    cat_cols = {
        f"unlisted_{name}": when(no_list_cost, col(name))
        for name in CATEGORICAL_FEATURES
    }
    encoder = PipelineModel(
        [
            FeatureHasher(
                inputCols=list(cat_cols), outputCol="texts", numFeatures=HASH_BUCKETS
            ),
            VectorAssembler(inputCols=[*numeric_cols, "texts"], outputCol="features"),
        ]
    )
    return encoder.transform(items.withColumns({**numeric_cols, **cat_cols}))
