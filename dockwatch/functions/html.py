"""HTML fragments for digests."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, replace

NULL_TEXT = "None"

# Replace the ampersand first to avoid double-escaping the other entities.
ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def escape(text: Column) -> Column:
    """Escape text for use as HTML element content."""
    for character, entity in ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def render_table_row(cells: Iterable[Column], tag: str = "td") -> Column:
    """Render an HTML table row of escaped cells. Nulls become `NULL_TEXT` so no cell is skipped."""
    escaped_cells = [coalesce(escape(cell), lit(NULL_TEXT)) for cell in cells]
    return concat(
        lit(f"<tr><{tag}>"),
        concat_ws(f"</{tag}><{tag}>", *escaped_cells),
        lit(f"</{tag}></tr>"),
    )
