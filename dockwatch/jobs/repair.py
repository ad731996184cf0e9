"""Repair log join keys whose padding or case would fail the alert rule's exact matches."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    translate,
    trim,
    when,
)

from dockwatch.checkpoints import checkpoint
from dockwatch.folders import Folder, get_state_folder
from dockwatch.operators.joins import lookup_join
from dockwatch.sources.catalog import Source, Sources
from dockwatch.sources.schemas import LONG, TEXT, TRAN_LOG_SCHEMA, columns
from dockwatch.sources.validation import validate_schemas
from dockwatch.storage.tables import StoredTable

# Maps each key column of the log to its reference tables and the matching column in each.
KEY_REFERENCES = {
    "wh_id": {"warehouses": "wh_id"},
    "control_number": {"po_headers": "document_number"},
    "item_number": {
        "po_lines": "product_part_number",
        "product_master": "product_part_number",
    },
}

REPAIR_SCHEMA = columns(
    tran_log_id=LONG,
    column_name=TEXT,
    old_value=TEXT,
    candidates=LONG,
    outcome=TEXT,
    new_value=TEXT,
)


class RepairedLog:
    """A copy of the log with repaired keys (`log`) and an audit table of outcomes (`record`)."""

    def __init__(self, folder: Folder) -> None:
        self.log = StoredTable(folder / "repaired_log", TRAN_LOG_SCHEMA)
        self.record = StoredTable(folder / "key_repairs", REPAIR_SCHEMA)

    def rebuild(self, sources: Sources) -> None:
        """Overwrite both tables, since new reference keys can change any earlier outcome."""
        unmatched_df, log_df = (
            checkpoint(find_unmatched_keys(sources)),
            sources["tran_log"],
        )
        for column in KEY_REFERENCES:
            findings_df = unmatched_df.filter(col("column_name") == column).select(
                col("old_value").alias(column), struct("*").alias(f"{column}_finding")
            )
            log_df = lookup_join(log_df, findings_df, [column])
        repaired_cols = {
            name: coalesce(f"{name}_finding.new_value", name) for name in KEY_REFERENCES
        }
        row_findings = array_compact(
            array(*[f"{name}_finding" for name in KEY_REFERENCES])
        )
        self.log.rewrite(lambda _: log_df.withColumns(repaired_cols))
        self.record.rewrite(
            lambda _: log_df.select("tran_log_id", inline(row_findings)).distinct()
        )


def find_unmatched_keys(sources: Sources) -> DataFrame:
    """Return the distinct log keys missing from the reference tables, with any proposed repair."""
    join_keys = ["column_name", "old_value"]
    reference_dfs = [
        sources[table].select(lit(column), reference_col).toDF(*join_keys)
        for column, tables in KEY_REFERENCES.items()
        for table, reference_col in tables.items()
    ]
    reference_keys_df = reduce(DataFrame.union, reference_dfs).dropna().distinct()
    log_keys_df = (
        sources["tran_log"]
        .unpivot([], list(KEY_REFERENCES), *join_keys)
        .dropna()
        .distinct()
    )

    normalized_key = translate(
        trim("old_value"), ascii_lowercase, ascii_uppercase
    ).alias("tidy")
    candidates_df = reference_keys_df.groupBy("column_name", normalized_key).agg(
        count("*").alias("candidates"), F.min("old_value").alias("spelling")
    )
    unmatched_df = log_keys_df.join(reference_keys_df, join_keys, "left_anti").select(
        *join_keys, normalized_key
    )
    candidate_count = coalesce("candidates", lit(0))
    outcome = when(candidate_count == 0, "unknown").when(
        candidate_count == 1, "repaired"
    )
    return unmatched_df.join(candidates_df, ["column_name", "tidy"], "left").select(
        *join_keys,
        candidate_count.alias("candidates"),
        outcome.otherwise("ambiguous").alias("outcome"),
        when(candidate_count == 1, col("spelling")).alias("new_value"),
    )


def log_key_repair(
    spark: SparkSession, source: Source, state_dir: str | None = None
) -> DataFrame:
    """Write a copy of the log with repaired site, order and item keys, and return the audit table.

    An unmatched value is `repaired` if exactly one reference key matches it, ignoring surrounding
    spaces and ASCII case. Otherwise it is left unchanged and reported as `unknown` (no match) or
    `ambiguous` (multiple matches). The source log is not modified.
    """
    sources = Sources(spark, source)
    repaired_log = RepairedLog(get_state_folder(spark, state_dir))
    reference_tables = [table for tables in KEY_REFERENCES.values() for table in tables]
    validate_schemas(sources, ["tran_log", *reference_tables], optional=())
    repaired_log.rebuild(sources)
    return repaired_log.record.read()
