"""Predict the probability that an incoming delivery line is damaged, to prioritize inspections."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from dockwatch.checkpoints import checkpoint, checkpoint_and_measure
from dockwatch.folders import get_state_folder
from dockwatch.functions.times import timestamp_literal, month_start
from dockwatch.models.features import item_attributes
from dockwatch.operators.joins import lookup_join
from dockwatch.plans.events import build_delivery_lines
from dockwatch.settings import DEFAULTS, Settings
from dockwatch.sources.catalog import Source, Sources
from dockwatch.sources.schemas import LINE_KEY

FEATURES = ("wh_id", "vendor_key", "category", "packaging")

# L2 (ridge) penalty, expressed as the precision of a normal prior on each log-odds coefficient.
PRIOR_PRECISION = 5.0

# Number of feature hashing buckets. Allow about ten per vendor.
BUCKETS = 2**16


def score_risk(
    train_df: DataFrame, incoming_df: DataFrame, buckets: int = BUCKETS
) -> DataFrame:
    """Add `risk` to `incoming_df` using a logistic regression of `damaged` fitted on `train_df`.

    Lines with identical features and label are aggregated into one weighted training row. If
    `train_df` lacks either class, no model is fitted and every line gets the smoothed base rate.
    """
    line_count = col("count")
    weighted_df, metrics = checkpoint_and_measure(
        train_df.groupBy(*FEATURES, col("damaged").cast("int").alias("label")).count(),
        lines=coalesce(F.sum(line_count), lit(0)),
        damaged=coalesce(F.sum(line_count * col("label")), lit(0)),
    )
    if metrics["damaged"] in (0, metrics["lines"]):
        return incoming_df.withColumn(
            "risk", lit((metrics["damaged"] + 1) / (metrics["lines"] + 2))
        )

    hasher = FeatureHasher(
        inputCols=list(FEATURES),
        categoricalCols=["vendor_key"],
        outputCol="features",
        numFeatures=buckets,
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_PRECISION / metrics["lines"],
        standardization=False,
        tol=1e-3,
    )
    model = _strip_training_summary(
        regression.fit(hasher.transform(weighted_df)), train_df.sparkSession
    )
    scored = model.transform(hasher.transform(incoming_df))
    return scored.select(
        *incoming_df.columns, vector_to_array(col("probability"))[1].alias("risk")
    )


def receipt_damage_risk(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    score_from: datetime | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Return the predicted risk and actual label for lines received at or after `score_from`.

    `score_from` defaults to the start of this month. The model is trained on earlier lines only,
    with site, vendor, category and packaging as features.
    """
    sources = Sources(spark, source)
    attributes = item_attributes(sources["product_master"])
    is_incoming = col("first_received_ts") >= timestamp_literal(
        score_from or month_start(settings.clock)
    )
    lines = checkpoint(
        lookup_join(
            build_delivery_lines(sources, settings), attributes, ["item_number"]
        ).select(
            "po_number",
            "item_number",
            *FEATURES,
            "damaged",
            is_incoming.alias("is_incoming"),
        )
    )
    scored = score_risk(
        lines.filter(~col("is_incoming")), lines.filter("is_incoming"), buckets
    )
    return scored.select(*LINE_KEY, "damaged", "risk")


def _strip_training_summary(
    model: LogisticRegressionModel, spark: SparkSession
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary references the session, and Spark 4.1 cannot serialize a session for tasks once it
    has collected observed metrics.
    """
    path = (get_state_folder(spark, None) / "risk_model").path
    model.save(path)
    return LogisticRegressionModel.load(path)
