"""Build cleaned item features for model training, with one row per item."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, log, translate, trim, when

from dockwatch.functions.predicates import is_positive_finite
from dockwatch.plans.products import normalize_product_master


def item_attributes(product_master: DataFrame) -> DataFrame:
    """Return `category`, `department`, `packaging` and `log_list_cost` per `item_number`.

    Strings are trimmed and lowercased. Conflicting strings resolve to the minimum value, and log
    list costs are averaged.
    """
    source_cols = {
        "category": "product_category_level3",
        "department": "product_merch_classification3",
        "packaging": "packaging",
    }
    return (
        normalize_product_master(product_master)
        .filter(col("item_number").isNotNull())
        .groupBy("item_number")
        .agg(
            *[
                F.min(_normalize_text(source)).alias(name)
                for name, source in source_cols.items()
            ],
            _mean_log(col("product_unit_cost").cast("double")).alias("log_list_cost"),
        )
    )


def unit_measurements(item_uom: DataFrame) -> DataFrame:
    """Return single-unit `log_weight` and `log_volume` per `item_number`, averaged across sites."""
    volume = col("length") * col("width") * col("height")
    return (
        item_uom.filter(col("uom") == "EA")
        .groupBy("item_number")
        .agg(
            _mean_log(col("uom_weight")).alias("log_weight"),
            _mean_log(volume).alias("log_volume"),
        )
    )


def _normalize_text(col_name: str) -> Column:
    """Trim and ASCII-lowercase. `lower` would add seconds of Unicode set-up on each executor."""
    return translate(trim(col_name), ascii_uppercase, ascii_lowercase)


def _mean_log(measure: Column) -> Column:
    return avg(when(is_positive_finite(measure), log(measure)))
