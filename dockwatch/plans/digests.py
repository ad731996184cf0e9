"""Summarize pending alerts and render them as paginated HTML email digests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    desc,
    floor,
    format_string,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)

from dockwatch.functions.html import render_table_row
from dockwatch.functions.money import (
    format_currency,
    round_to_cents,
    format_amount,
    sum_or_zero,
)
from dockwatch.functions.predicates import is_pending
from dockwatch.functions.times import format_timestamp
from dockwatch.operators.ordered import number_rows
from dockwatch.settings import DEFAULTS, Routing, Settings
from dockwatch.sources.catalog import Source, Sources
from dockwatch.sources.schemas import (
    ALERT_LEDGER_SCHEMA,
    BOOLEAN,
    DOUBLE,
    EVENT_TIME,
    INCIDENT_KEY,
    TIME,
)
from dockwatch.storage.state import read_ledger

DIGEST_CELLS = tuple(
    name for name in ALERT_LEDGER_SCHEMA.names if name != "email_notified"
)

# Digest HTML template. Placeholders: threshold, row count, total cost, header and rows.
DOCUMENT_TEMPLATE = (
    '<html><head><meta charset="utf-8"></head><body>'
    "<h3>Inbound Damages Over $%s Detected</h3>"
    "<p>Total Rows Inserted: %s<br>Total Damage Cost: %s</p>"
    '<table border="1"><thead>%s</thead><tbody>%s</tbody></table>'
    "</body></html>"
)


def row_html(cells: Sequence[str] = DIGEST_CELLS) -> Column:
    """Render a ledger row as an HTML table row."""
    return render_table_row(_format_cell(name) for name in cells)


def paginate_alerts(
    alerts: DataFrame, page_size: int, cells: Sequence[str] = DIGEST_CELLS
) -> DataFrame:
    """Paginate each site's ledger rows, newest first, with at most `page_size` rows per page.

    Rows are only collected per page, so array sizes stay bounded however large a site's backlog
    is. The `alerts` column holds the page's ledger rows in display order.
    """
    rendered = alerts.select(
        *ALERT_LEDGER_SCHEMA.names, row_html(cells).alias("row_html")
    )
    order_by = [desc(EVENT_TIME), "po_number", "item_number", "row_html"]
    page_number = (floor((col("position") - 1) / page_size) + 1).cast("int")
    entry = struct(
        "position", "row_html", struct(*ALERT_LEDGER_SCHEMA.names).alias("alert")
    )
    return (
        number_rows(rendered, ["wh_id"], order_by, "position")
        .groupBy("wh_id", page_number.alias("page"))
        .agg(
            count("*").alias("row_count"),
            _sum_displayed_costs().alias("total_cost_text"),
            sort_array(collect_list(entry)).alias("entries"),
        )
        .withColumns(
            {
                "header_html": render_table_row(
                    [lit(name.upper()) for name in cells], tag="th"
                ),
                "rows_html": array_join("entries.row_html", ""),
                "alerts": col("entries.alert"),
            }
        )
        .drop("entries")
    )


def with_html_body(
    pages: DataFrame,
    settings: Settings,
    row_count: Column | str = "row_count",
    cost_text: Column | str = "total_cost_text",
) -> DataFrame:
    """Add `html_body` to each page. The summary count and cost default to the page's totals."""
    threshold = lit(str(settings.threshold))
    body = format_string(
        DOCUMENT_TEMPLATE, threshold, row_count, cost_text, "header_html", "rows_html"
    )
    return pages.withColumn("html_body", body)


def build_messages(pages: DataFrame, routing: Routing, scope: str = "") -> DataFrame:
    """Add a digest ID, sender, recipients and subject to each page.

    `digest_id` is a content hash that serves as an idempotency key across retries.
    Use a different `scope` when identical pages should be treated as separate messages.
    """
    content = to_json(struct(lit(scope).alias("scope"), "wh_id", "page", "rows_html"))
    return pages.withColumns(
        {
            "digest_id": sha2(content, 256),
            "sender": lit(routing.sender),
            "recipients": lit(", ".join(routing.recipients)),
            "subject": lit(routing.subject),
        }
    )


def build_digest_messages(
    alerts: DataFrame, settings: Settings, scope: str = ""
) -> DataFrame:
    """Build addressed digest messages containing exactly the given ledger rows."""
    pages = with_html_body(paginate_alerts(alerts, settings.page_rows), settings)
    return build_messages(pages, settings.routing, scope)


def pending_summary(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    live_state: str | None = None,
) -> DataFrame:
    """Return one row with the count and cost of alerts pending notification, regardless of age."""
    return _get_pending_alerts(Sources(spark, source), settings, live_state).agg(
        count("*").alias("pending_rows"),
        sum_or_zero("total_damage_cost").alias("pending_cost"),
        _sum_displayed_costs().alias("pending_cost_text"),
    )


def digest_rows(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    live_state: str | None = None,
) -> DataFrame:
    """Render each pending alert as an escaped HTML table row for email."""
    pending = _get_pending_alerts(Sources(spark, source), settings, live_state)
    return pending.select(*INCIDENT_KEY, row_html().alias("row_html"))


def alert_digest(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    live_state: str | None = None,
) -> DataFrame:
    """Render pending alerts as numbered HTML pages per site, each with a row count and total cost."""
    pending = _get_pending_alerts(Sources(spark, source), settings, live_state)
    pages = paginate_alerts(pending, settings.page_rows)
    return with_html_body(pages, settings).drop("alerts")


def _get_pending_alerts(
    sources: Sources, settings: Settings, live_state: str | None
) -> DataFrame:
    return read_ledger(sources, live_state).filter(is_pending(settings.threshold))


def _sum_displayed_costs() -> Column:
    """Round costs to cents before summing, so the formatted total matches the displayed rows."""
    return format_currency(sum_or_zero(round_to_cents(col("total_damage_cost"))))


def _format_cell(name: str) -> Column:
    value = col(name)
    data_type = ALERT_LEDGER_SCHEMA[name].dataType
    if data_type == TIME:
        return format_timestamp(value)
    if data_type == DOUBLE:
        return format_amount(value)
    if data_type == BOOLEAN:
        return when(value, "True").when(~value, "False")
    return value.cast("string")
