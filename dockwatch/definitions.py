"""Reference SQL definitions of the queries, written for DuckDB over the source tables.

The tests validate the Spark code against these simple, unoptimized implementations. Each is
stored as `sql/<name>.sql` in its query's package and may reference another as `{other_name}`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql_definition(name: str) -> str:
    """Load the named SQL definition, recursively inlining its references as subqueries."""
    sql = _files()[name].read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])}\n)", sql
    )
