"""Alert rule: compute damage lines and flag recent incidents that exceed the cost threshold.

The rule counts a log row once per combination of matching lookup rows (join fan-out). A duplicate
site row doubles its units, and two costs tied at an item's latest order time are both charged.
Materializing the fan-out would inflate the row count as well as the sums, so each lookup is
aggregated to a count per join key and the sums are multiplied by those counts.
`Settings.dedupe_lookups` disables the multiplication, and `audits.lookups` reports its impact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    isnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from dockwatch.checkpoints import checkpoint
from dockwatch.functions.labels import damage_label
from dockwatch.functions.money import cast_decimals_to_double, sum_or_zero
from dockwatch.functions.times import timestamp_literal
from dockwatch.operators.joins import lookup_join
from dockwatch.plans import qualifying
from dockwatch.plans.costs import PART_NUMBER, item_prices, latest_costs
from dockwatch.plans.narrowing import prune_lookup_sources
from dockwatch.plans.products import find_duplicate_products
from dockwatch.settings import DEFAULTS, Settings
from dockwatch.sources.catalog import Source, Sources
from dockwatch.sources.schemas import (
    EVENT_TIME,
    FISCAL_COLUMNS,
    INCIDENT_KEY,
    LINE_KEY,
    SOURCE_SCHEMAS,
)
from dockwatch.storage.state import read_ledger

# An incident booked on two transaction dates produces two alerts.
ALERT_KEY = (*INCIDENT_KEY, "start_tran_date")

RULE_SOURCES = tuple(
    name for name in SOURCE_SCHEMAS if name not in ("deals", "alert_ledger")
)

ALERT_COLUMNS = (
    "wh_id",
    *FISCAL_COLUMNS,
    "start_tran_date",
    EVENT_TIME,
    "po_number",
    "item_number",
    "total_units",
    "total_damage_cost",
)


@dataclass(frozen=True)
class AlertRule:
    """Prepared lookups for applying the alert rule to any subset of the transaction log."""

    settings: Settings
    sites: DataFrame
    reasons: DataFrame
    orders: DataFrame
    items: DataFrame
    calendar: DataFrame

    @classmethod
    def of(cls, sources: Sources, settings: Settings) -> AlertRule:
        vendors = sources["vendors"] if "vendors" in sources else None
        sites = qualifying.get_monitored_sites(sources["warehouses"], settings)
        reasons = qualifying.get_damage_reasons(
            sources["reasons"], settings, "description"
        )
        orders = qualifying.get_ready_orders(sources["po_headers"], vendors, settings)
        if settings.dedupe_lookups:
            deduped_count = lit(1)
            sites = sites.withColumn("site_rows", deduped_count)
            reasons = reasons.groupBy("routing_code").agg(
                F.min("description").alias("description"),
                deduped_count.alias("reason_rows"),
            )
            orders = orders.withColumn("header_rows", deduped_count)
            items = item_prices(sources["po_lines"]).withColumns(
                {
                    "cost_rows": deduped_count,
                    "product_rows": lit(None).cast("map<string, bigint>"),
                }
            )
        else:
            items = _item_factors(sources, settings)
        return cls(settings, sites, reasons, orders, items, sources["fiscal_calendar"])

    def checkpointed(self) -> AlertRule:
        """Checkpoint the large lookups so the rule can be reused without recomputing them."""
        return replace(
            self, orders=checkpoint(self.orders), items=checkpoint(self.items)
        )

    def lines(self, tran_log: DataFrame) -> DataFrame:
        """Return labelled and priced damage per incident, transaction date and reason."""
        label = damage_label(
            col("start_tran_date"), col("routing_code"), col("description")
        )
        return self._totals(
            tran_log, [*ALERT_KEY, "routing_code", "description"]
        ).select(
            "wh_id",
            "po_number",
            *FISCAL_COLUMNS,
            "start_tran_date",
            EVENT_TIME,
            label.alias("damage_type"),
            "item_number",
            "total_units",
            "damage_cost",
        )

    def alerts(self, tran_log: DataFrame) -> DataFrame:
        """Return incidents whose total cost across all reasons strictly exceeds the threshold."""
        return (
            self._totals(tran_log.filter(col(EVENT_TIME).isNotNull()), ALERT_KEY)
            .filter(col("damage_cost") > self.settings.threshold)
            .withColumnRenamed("damage_cost", "total_damage_cost")
            .select(*ALERT_COLUMNS)
        )

    def _totals(self, tran_log: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        damage = qualifying.filter_monitored_transactions(
            tran_log, self.settings, self.settings.damage_type
        )
        totals = (
            damage.join(self.sites, "wh_id")
            .join(self.reasons, "routing_code")
            .withColumnRenamed("control_number", "po_number")
            .groupBy(*group_keys)
            .agg(
                F.sum(col("tran_qty") * col("site_rows") * col("reason_rows")).alias(
                    "qty"
                )
            )
        )
        totals = lookup_join(totals, self.orders, ["po_number"], "inner")
        totals = lookup_join(totals, self.items, ["item_number"])
        product_rows = coalesce(try_element_at("product_rows", "wh_id"), lit(1))
        units = col("qty") * col("header_rows") * product_rows
        priced = totals.select(
            *group_keys,
            (units * coalesce("cost_rows", lit(1))).alias("total_units"),
            (units * col("unit_cost")).alias("damage_cost"),
        )
        return qualifying.with_fiscal_period(priced, self.calendar)


def is_recent(settings: Settings) -> Column:
    """Return a predicate matching incidents in the recent window, including future-dated ones."""
    return col(EVENT_TIME) >= timestamp_literal(settings.clock - settings.recent_window)


def alert_window(sources: Sources, settings: Settings) -> Sources:
    """Filter the log to the lookback window and prune the lookups to the keys it references."""
    return prune_lookup_sources(sources.events_between(settings.window_start), settings)


def current_alerts(sources: Sources, settings: Settings) -> DataFrame:
    """Return the alerts in the lookback window, unordered and with exact costs."""
    window_sources = alert_window(sources, settings)
    return AlertRule.of(window_sources, settings).alerts(window_sources["tran_log"])


def damage_lines(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all-time labelled, priced receipt damage per site, order, item, timestamp and reason."""
    sources = Sources(spark, source)
    return cast_decimals_to_double(
        AlertRule.of(sources, settings).lines(sources["tran_log"])
    )


def damage_alerts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return incidents in the lookback window that exceed the cost threshold, newest first."""
    alerts = current_alerts(Sources(spark, source), settings)
    return cast_decimals_to_double(alerts).orderBy(
        desc(EVENT_TIME), *LINE_KEY, "start_tran_date"
    )


def damage_alerts_deduped(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return alerts computed with deduplicated lookups, breaking ties by highest cost."""
    dedupe_settings = replace(settings, dedupe_lookups=True)
    return cast_decimals_to_double(
        current_alerts(Sources(spark, source), dedupe_settings)
    )


def recent_alert_summary(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    live_state: str | None = None,
) -> DataFrame:
    """Compute the five-minute job's two summary metrics without writing anything.

    `recent_rows` counts the recent incidents in the ledger plus those the job would insert.
    `staged_cost` is the total cost of all current alerts, recent or not.
    """
    sources = Sources(spark, source)
    recent_ledger = read_ledger(sources, live_state).filter(is_recent(settings))
    ledger_counts = recent_ledger.groupBy(*INCIDENT_KEY).count()
    is_new_alert = is_recent(settings) & isnull("count")
    existing_row_count = ledger_counts.agg(sum_or_zero("count")).scalar()
    return (
        current_alerts(sources, settings)
        .join(ledger_counts, [*INCIDENT_KEY], "left")
        .agg(
            count_if(is_new_alert).alias("added_rows"),
            sum_or_zero("total_damage_cost").cast("double").alias("staged_cost"),
        )
        .select(
            (col("added_rows") + existing_row_count).alias("recent_rows"), "staged_cost"
        )
    )


def _item_factors(sources: Sources, settings: Settings) -> DataFrame:
    """Return each item's sum and count of latest costs, and `product_rows` by site where above 1.

    Both sides are already partitioned by item, so the join needs no extra shuffle.
    """
    counts_by_site = map_from_entries(collect_list(struct("wh_id", "product_rows")))
    products = find_duplicate_products(sources, settings).groupBy("item_number")
    return (
        latest_costs(sources["po_lines"])
        .withColumnRenamed(PART_NUMBER, "item_number")
        .groupBy("item_number")
        .agg(F.sum("unit_cost").alias("unit_cost"), count("*").alias("cost_rows"))
        .join(products.agg(counts_by_site.alias("product_rows")), "item_number", "full")
    )
