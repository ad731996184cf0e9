"""Forecast daily damage findings per site over the coming weeks, for staff planning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_diff,
    explode,
    get,
    lit,
    pmod,
    sequence,
    when,
)

from dockwatch.checkpoints import checkpoint
from dockwatch.functions.money import sum_or_zero
from dockwatch.plans.events import get_damage_findings
from dockwatch.settings import DEFAULTS, Settings
from dockwatch.sources.catalog import Source, Sources
from dockwatch.sources.schemas import EVENT_TIME

WEEKDAYS = range(7)

# Prior weight of the network's weekly seasonality, as a pseudo-count of site findings. It is large
# because findings are clustered, so a site's own seasonality is much noisier than its count suggests.
NETWORK_WEIGHT = 5000


def forecast_daily_rows(
    findings: DataFrame, start: date, days: int, half_weight_days: float
) -> DataFrame:
    """Return forecast and actual counts for `days` days from `start`, for each site with history.

    The forecast is the network's weekly count, times the site's share of the network, times the
    weekday's share of a week. The weekday share blends the site's seasonality with the network's.

    All dates before `start` are used, weighted by age: 0.5 at `half_weight_days` and 0.1 at nine
    times that age. A day with no findings at any site is treated as missing data.
    """
    offset = col("offset")
    row_count = col("count")
    weekday = pmod(offset, 7)
    weight = half_weight_days / (half_weight_days - offset)

    def sum_by_weekday(value: Column) -> Column:
        return array(*[sum_or_zero(when(weekday == day, value)) for day in WEEKDAYS])

    day_offset = date_diff(col(EVENT_TIME).cast("date"), lit(start))
    daily_counts = checkpoint(
        findings.groupBy("wh_id", day_offset.alias("offset")).count()
    )
    history = daily_counts.filter(offset < 0)
    network = history.groupBy("offset").agg(F.sum(row_count).alias("count"))
    network_counts, network_days = network.agg(
        sum_by_weekday(weight * row_count), sum_by_weekday(weight)
    ).first()
    weekday_means = [
        count / n_days if n_days else 0.0
        for count, n_days in zip(network_counts, network_days)
    ]

    site_count = col("site_rows")
    weekly_count = sum(weekday_means) * site_count / sum(network_counts)
    network_share = get(lit(weekday_means), weekday) / sum(weekday_means)
    weekday_share = (get("weekday_rows", weekday) + NETWORK_WEIGHT * network_share) / (
        site_count + NETWORK_WEIGHT
    )
    return (
        history.groupBy("wh_id")
        .agg(
            sum_by_weekday(weight * row_count).alias("weekday_rows"),
            F.sum(weight * row_count).alias("site_rows"),
        )
        .withColumn("offset", explode(sequence(lit(0), lit(days - 1))))
        .join(daily_counts, ["wh_id", "offset"], "left")
        .select(
            "wh_id",
            date_add(lit(start), offset).alias("forecast_date"),
            coalesce(row_count, lit(0)).alias("actual_rows"),
            (weekly_count * weekday_share).alias("forecast_rows"),
        )
    )


def site_damage_forecast(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    start: date | None = None,
    days: int = 14,
    half_weight_days: float = 56.0,
) -> DataFrame:
    """Forecast daily findings per site from `start`, which defaults to the first of this month."""
    findings = get_damage_findings(Sources(spark, source), settings)
    start = start or settings.today.replace(day=1)
    return forecast_daily_rows(findings, start, days, half_weight_days)
