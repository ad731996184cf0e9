from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from dockwatch import DEFAULTS, Sources, cli
from dockwatch.jobs.landing import tran_log_landing
from dockwatch.jobs.maintenance import ledger_compaction
from dockwatch.jobs.named import alert_and_reconcile
from dockwatch.sources.schemas import SOURCE_SCHEMAS
from dockwatch.sources.validation import (
    SchemaError,
    validate_schemas,
    source_validation,
)
from tests.samples import (
    TODAY,
    append_source_file,
    make_log_row,
    generate_edge_case_tables,
    write_single_incident_sources,
    row,
    write_sources,
)
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    rows_of,
    stopping_after,
    unreadable,
)

# Synthetic rows with partition columns skewed toward one end, like a growing ledger's timestamps.
REMOTE_ROWS = [
    (
        n**3,
        Decimal(n**3) / 100,
        date(2000, 1, 1) + timedelta(days=n * n),
        ts,
        f"0{n} Ü ",
    )
    for n in range(80)
    for ts in [
        datetime(2024, 3, 10, 2, 30) + n**3 * timedelta(seconds=1, microseconds=7)
    ]
] + [(None, None, None, None, "x" * 40_000)]


def test_completeness_metrics_match_python_counts(spark, tmp_path):
    tables = generate_edge_case_tables(seed=9) | {"deals": []}
    expected = []
    for name, rows in tables.items():
        for column in SOURCE_SCHEMAS[name].names:
            values = [row[column] for row in rows]
            empty_or_padded = sum(
                isinstance(v, str) and (v == "" or v != v.strip(" ")) for v in values
            )
            expected.append(
                (name, column, len(values), values.count(None), empty_or_padded)
            )
    assert_same_rows(
        rows_of(source_validation(spark, write_sources(tmp_path, tables))), expected
    )


def test_schema_error_lists_all_invalid_tables_and_columns(spark, empty_dir, tmp_path):
    valid_sources = Sources(spark, empty_dir)
    valid_sources["reasons"].drop("type").write.parquet(
        str(tmp_path / "reasons.parquet")
    )
    wrong_type_df = valid_sources["po_lines"].withColumn(
        "unit_cost", col("unit_cost").cast("double")
    )
    with pytest.raises(SchemaError) as exc_info:
        validate_schemas(
            Sources(spark, str(tmp_path)).replacing(po_lines=wrong_type_df), ["deals"]
        )
    assert str(exc_info.value).split("; ") == [
        "reasons.type is missing",
        "po_lines.unit_cost is double, expected decimal(12,2)",
        "deals is missing",
    ]


def test_landing_is_exactly_once_despite_overlapping_files_and_crashes(
    spark, tmp_path, state_dir
):
    log_rows = generate_edge_case_tables(seed=9)["tran_log"]
    source_dir = write_sources(tmp_path / "sources", {"tran_log": log_rows[::2]})
    with stopping_after(1), pytest.raises(SimulatedCrash):
        tran_log_landing(spark, source_dir, state_dir)
    append_source_file(source_dir, "tran_log", log_rows[1::2])
    for _ in range(2):
        assert_matches_sql(
            tran_log_landing(spark, source_dir, state_dir),
            source_dir,
            "tran_log_landing",
        )


def test_incremental_landing_reads_only_new_files(spark, tmp_path, state_dir):
    source_dir = write_single_incident_sources(tmp_path, tran_log=[])
    append_source_file(source_dir, "tran_log", [make_log_row()])
    tran_log_landing(spark, source_dir, state_dir)
    with unreadable(max(Path(source_dir, "tran_log.parquet").iterdir())):
        append_source_file(
            source_dir, "tran_log", [make_log_row(), make_log_row(tran_log_id=2)]
        )
        assert rows_of(tran_log_landing(spark, source_dir, state_dir)) == [
            (TODAY, "landed", 2, 22)
        ]


def test_jobs_and_reports_run_on_catalog_tables(spark, tmp_path, state_dir, capsys):
    file_sources = Sources(spark, write_single_incident_sources(tmp_path))
    namespace = f"erp_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {namespace}")
    table_names = {source: f"{namespace}.raw_{source}" for source in SOURCE_SCHEMAS}
    for source, name in table_names.items():
        spark.catalog.createTable(name, file_sources.path(source), "parquet")
    view = f"{namespace}.ledger"
    for _ in range(2):
        reconciled_df = alert_and_reconcile(spark, table_names, view, state_dir)
        assert rows_of(reconciled_df["status", "ledger_cost", "notified"]) == [
            ("same", 1100.0, True)
        ]

    with pytest.raises(SchemaError, match="po_lines cannot be read"):
        alert_and_reconcile(
            spark, table_names | {"po_lines": f"{namespace}.gone"}, view, state_dir
        )
    ledger_compaction(spark, table_names, state_dir)
    assert rows_of(spark.table(view)["total_units", "email_notified"]) == [(11, True)]
    cli.main(["top_damaged_items", "--tables", *map("=".join, table_names.items())])
    assert "1100.0" in capsys.readouterr().out


def test_reading_landed_log_as_source_prunes_old_partitions(
    spark, messy_dir, state_dir
):
    tran_log_landing(spark, messy_dir, state_dir)
    landed_sources = Sources(spark, state_dir)
    expected = [
        row
        for row in rows_of(landed_sources["tran_log"])
        if row[-2] >= DEFAULTS.window_start
    ]
    old_files = list(Path(state_dir).rglob("event_date=2021-*/*.parquet"))
    for file in old_files:
        file.write_text("Corrupted on purpose: reading this file would fail.")
    assert old_files and expected
    assert (
        rows_of(landed_sources.events_between(DEFAULTS.window_start)["tran_log"])
        == expected
    )
