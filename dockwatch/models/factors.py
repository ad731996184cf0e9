"""Decompose the damage rate into receiving site and vendor factors.

A line's damage probability is modelled as the overall rate times a site factor times a vendor
factor. Raw rates would confound a site's effect with its vendor mix, and vice versa.
"""

from __future__ import annotations

import json
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    col,
    collect_list,
    count,
    count_if,
    from_json,
    inline,
    lit,
    struct,
    try_divide,
)

from dockwatch.checkpoints import checkpoint, checkpoint_and_measure
from dockwatch.operators.joins import lookup_join
from dockwatch.plans.events import build_delivery_lines
from dockwatch.settings import DEFAULTS, Settings
from dockwatch.sources.catalog import Source, Sources

# Up to this many site factors are passed to tasks as a literal map; above that, a join is used.
MAX_CONSTANT_SITES = 2000

COUNT_COLUMNS = ("line_count", "damaged_lines")


def fit_factors(
    lines: DataFrame, iterations: int, max_constant_sites: int = MAX_CONSTANT_SITES
) -> DataFrame:
    """Fit site and vendor factors alternately, starting from 1, by iterative proportional fitting.

    Lines are aggregated once into (site, vendor) cells, which all iterations reuse.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    cells, metrics = checkpoint_and_measure(
        lines.groupBy("wh_id", "vendor_key").agg(
            count("*").alias("line_count"), count_if("damaged").alias("damaged_lines")
        ),
        rate=try_divide(F.sum("damaged_lines"), F.sum("line_count")),
        sites=approx_count_distinct("wh_id"),
    )
    rate = lit(metrics["rate"])
    if metrics["sites"] <= max_constant_sites:
        apply_factors = partial(
            _apply_vendor_factors_nested, checkpoint(_nest_by_vendor(cells)), rate
        )
    else:
        apply_factors = partial(_apply_vendor_factors_by_join, cells, rate)

    sites = _fit_factors_by_key("wh_id", cells.withColumn("factor", lit(1.0)), rate)
    for _ in range(iterations - 1):
        sites = _fit_factors_by_key("wh_id", apply_factors(sites), rate)
    vendors = _fit_factors_by_key(
        "vendor_key", _with_factor(cells, sites, "wh_id"), rate
    )
    return _to_entity_rows("site", "wh_id", sites).union(
        _to_entity_rows("vendor", "vendor_key", vendors)
    )


def site_vendor_damage_factors(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    iterations: int = 10,
) -> DataFrame:
    """Return one row per site and per vendor, with its multiplicative damage rate factor."""
    lines = build_delivery_lines(Sources(spark, source), settings)
    return fit_factors(lines.filter(col("vendor_key").isNotNull()), iterations)


def _smoothed_factor(observed: Column, expected: Column) -> Column:
    """Return observed over expected damage. Add-one smoothing shrinks small samples towards 1."""
    return ((1 + observed) / (1 + expected)).alias("factor")


def _fit_factors_by_key(key: str, weighted_cells: DataFrame, rate: Column) -> DataFrame:
    """Fit one factor per `key`, holding the other dimension's `factor` column fixed."""
    expected = rate * F.sum(col("line_count") * col("factor"))
    return weighted_cells.groupBy(key).agg(
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS],
        _smoothed_factor(F.sum("damaged_lines"), expected),
    )


def _with_factor(cells: DataFrame, factors: DataFrame, join_key: str) -> DataFrame:
    return lookup_join(cells, factors.select(join_key, "factor"), [join_key])


def _apply_vendor_factors_by_join(
    cells: DataFrame, rate: Column, sites: DataFrame
) -> DataFrame:
    """Fit vendor factors given the site factors in `sites`, and join them to the cells."""
    vendors = _fit_factors_by_key(
        "vendor_key", _with_factor(cells, checkpoint(sites), "wh_id"), rate
    )
    return _with_factor(cells, vendors, "vendor_key")


def _nest_by_vendor(cells: DataFrame) -> DataFrame:
    return cells.groupBy("vendor_key").agg(
        collect_list(struct("wh_id", *COUNT_COLUMNS)).alias("cells"),
        F.sum("damaged_lines").alias("damaged"),
    )


def _apply_vendor_factors_nested(
    vendors: DataFrame, rate: Column, sites: DataFrame
) -> DataFrame:
    """Fit each vendor's factor from its nested cells, then explode them, avoiding a shuffle."""
    by_site = dict(sites.select("wh_id", "factor").collect())
    factor_map = from_json(lit(json.dumps(by_site)), "map<string, double>")
    weighted_lines = aggregate(
        "cells",
        lit(0.0),
        lambda acc, cell: acc + cell["line_count"] * factor_map[cell["wh_id"]],
    )
    weighted = vendors.select(
        _smoothed_factor(col("damaged"), rate * weighted_lines), "cells"
    )
    return weighted.select("factor", inline("cells"))


def _to_entity_rows(kind: str, key: str, factors: DataFrame) -> DataFrame:
    entity_id = col(key).cast("string").alias("entity_id")
    return factors.select(lit(kind).alias("kind"), entity_id, *COUNT_COLUMNS, "factor")
