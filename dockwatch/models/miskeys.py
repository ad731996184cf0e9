"""Detect likely data entry errors in damage quantities before they raise false alerts.

The true quantity is modelled as log-normal around the item's typical quantity, and as unlikely to
exceed the ordered quantity. Each error type maps a true quantity to the recorded one. Bayes' rule
weighs those hypotheses against the recorded quantity being correct.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    signum,
    struct,
    try_divide,
    try_mod,
    when,
)

from dockwatch.checkpoints import checkpoint, checkpoint_and_measure
from dockwatch.functions.money import cast_decimals_to_double
from dockwatch.operators.joins import lookup_join
from dockwatch.plans.costs import order_lines
from dockwatch.plans.events import priced_findings
from dockwatch.plans.products import get_min_pack_sizes
from dockwatch.settings import DEFAULTS, Settings
from dockwatch.sources.catalog import Source, Sources
from dockwatch.sources.schemas import INCIDENT_KEY

# Assumed prior probability of each entry error type. The log has no labels to estimate it from.
ENTRY_ERROR_RATE = 0.001

# Likelihood multiplier for a true quantity that exceeds the ordered units.
OVER_ORDER_ODDS = 0.01

# Prior weight of the global typical quantity, as a pseudo-count of an item's findings.
PRIOR_FINDINGS = 20

# Interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349
MIN_STDDEV = 0.25

# An unrelated value, such as a scanned code, is modelled as log-uniform up to this bound.
MAX_QUANTITY = 2**31


def score_quantities(
    findings: DataFrame, pack_sizes: DataFrame, orders: DataFrame
) -> DataFrame:
    """Add `expected_qty`, `miskey_score` (0 to 1), `likely_slip` and `suggested_qty`.

    `pack_sizes` has `eaches_per_case` per item and `orders` has `ordered_units` per order and item.
    Reversals are scored by absolute value and a zero quantity scores 0. `likely_slip` holds the
    most likely error type, and is set only if the score exceeds 0.5.
    """
    recorded_qty = F.abs(col("tran_qty").cast("long"))
    findings, metrics = checkpoint_and_measure(
        findings,
        quartiles=percentile_approx(log(recorded_qty), [0.25, 0.5, 0.75], 1000),
    )
    log_q1, log_median, log_q3 = metrics["quartiles"] or (0.0, 0.0, 0.0)
    sigma = max((log_q3 - log_q1) / IQR_PER_STDDEV, MIN_STDDEV)
    items = _estimate_typical_quantities(
        findings, recorded_qty, log_median, sigma
    ).join(pack_sizes.select("item_number", "eaches_per_case"), "item_number", "left")
    enriched = lookup_join(
        lookup_join(findings, items, ["item_number"]),
        orders,
        ["po_number", "item_number"],
    )

    candidates = _entry_error_candidates(recorded_qty, sigma)
    error_weight = sum(col(error_type)["weight"] for error_type in candidates)
    score = when(
        recorded_qty > 0,
        error_weight / (error_weight + _quantity_probability(recorded_qty, sigma)),
    ).otherwise(0.0)
    best_candidate = when(col("miskey_score") > 0.5, greatest(*candidates))
    return (
        enriched.withColumns(candidates)
        .withColumn("miskey_score", score)
        .withColumn("likely_slip", best_candidate["slip"])
        .withColumn(
            "suggested_qty", best_candidate["meant"] * signum("tran_qty").cast("long")
        )
        .drop(*candidates)
    )


def miskeyed_quantity_scores(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each damage finding, once per log id, by the probability that its quantity is mistyped.

    `false_alert` flags the likely entry errors in an incident that exceeds the threshold as
    recorded, but not after those errors are corrected.
    """
    sources = Sources(spark, source)
    findings = (
        priced_findings(sources, settings)
        .select("tran_log_id", *INCIDENT_KEY, "tran_qty", "unit_cost", "damage_cost")
        .distinct()
    )
    orders = order_lines(sources["po_lines"]).drop("lowest_cost")
    scored = checkpoint(
        score_quantities(findings, get_min_pack_sizes(sources, settings), orders)
    )
    corrected_cost = coalesce("suggested_qty", "tran_qty") * col("unit_cost")
    threshold = settings.threshold
    exceeds_only_as_recorded = (F.sum("damage_cost") > threshold) & (
        F.sum(corrected_cost) <= threshold
    )
    incidents = scored.groupBy(*INCIDENT_KEY).agg(
        exceeds_only_as_recorded.alias("false_alert")
    )
    flagged = lookup_join(scored, incidents.filter("false_alert"), INCIDENT_KEY)
    is_false_alert = col("false_alert").isNotNull() & col("likely_slip").isNotNull()
    return cast_decimals_to_double(flagged.withColumn("false_alert", is_false_alert))


def _estimate_typical_quantities(
    findings: DataFrame, recorded_qty: Column, log_median: float, sigma: float
) -> DataFrame:
    """Estimate each item's geometric mean quantity, clipping outliers to limit entry error bias."""
    deviation = least(
        greatest(log(recorded_qty) - log_median, lit(-3 * sigma)), lit(3 * sigma)
    )
    item_effect = F.sum(deviation) / (count("*") + PRIOR_FINDINGS)
    return (
        findings.filter(recorded_qty > 0)
        .groupBy("item_number")
        .agg(exp(log_median + item_effect).alias("expected_qty"))
    )


def _quantity_probability(quantity: Column, sigma: float) -> Column:
    """Return the probability of a true `quantity`, or 0 if it is null or not positive."""
    z = (log(quantity) - log("expected_qty")) / sigma
    density = exp(-z * z / 2 - log(quantity)) / (sigma * math.sqrt(2 * math.pi))
    odds = when(quantity > col("ordered_units"), OVER_ORDER_ODDS).otherwise(1.0)
    return coalesce(density * odds, lit(0.0))


def _entry_error_candidates(recorded_qty: Column, sigma: float) -> dict[str, Column]:
    """Build a struct per entry error type with its weight, name and intended quantity."""
    case_size = col("eaches_per_case")
    truncated_qty = floor(recorded_qty / 10)
    case_count = when(
        (case_size > 1) & (try_mod(recorded_qty, case_size) == 0),
        floor(recorded_qty / case_size),
    )
    log_uniform = try_divide(lit(1 / math.log(MAX_QUANTITY)), recorded_qty)
    hypotheses = {
        "extra_digit": (
            truncated_qty,
            _quantity_probability(truncated_qty, sigma) / 10,
        ),
        "units_booked_as_cases": (case_count, _quantity_probability(case_count, sigma)),
        "stray_entry": (F.round("expected_qty"), log_uniform),
    }
    return {
        error_type: struct(
            (ENTRY_ERROR_RATE * likelihood).alias("weight"),
            lit(error_type).alias("slip"),
            intended_qty.cast("long").alias("meant"),
        )
        for error_type, (intended_qty, likelihood) in hypotheses.items()
    }
