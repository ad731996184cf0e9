"""Tests for job idempotency, crash recovery and failure handling."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dockwatch import DEFAULTS, Routing, Sources
from dockwatch.folders import Folder
from dockwatch.jobs import drills, maintenance
from dockwatch.jobs.alerting import (
    STAGED_VIEW,
    damage_alert_job,
    ledger_insert_new,
    recent_alert_job,
    run_alert_job,
)
from dockwatch.jobs.costs import unit_cost_upsert
from dockwatch.jobs.notify import notify_cycle
from dockwatch.jobs.repair import RepairedLog, log_key_repair
from dockwatch.plans.costs import latest_unit_costs
from dockwatch.plans.digests import alert_digest
from dockwatch.sources.validation import SchemaError
from dockwatch.storage.state import AlertState
from tests.samples import (
    BASE_ROWS,
    CLOCK,
    TODAY,
    append_source_file,
    make_log_row,
    write_single_incident_sources,
    row,
)
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    rows_of,
    stopping_after,
    unreadable,
)


@pytest.fixture
def state(spark, state_dir):
    return AlertState(Folder(spark, state_dir))


def test_alert_job_keeps_first_write_and_notifies_once(spark, tmp_path, state):
    source_dir = write_single_incident_sources(tmp_path)
    damage_alert_job(spark, source_dir, state.folder.path)
    append_source_file(
        source_dir, "tran_log", [make_log_row(tran_log_id=2, tran_qty=5)]
    )
    ledger_df = damage_alert_job(spark, source_dir, state.folder.path)
    assert rows_of(ledger_df.select("total_units", "email_notified")) == [(11, True)]
    assert rows_of(spark.table(STAGED_VIEW).select("total_units")) == [(16,)]
    assert state.outbox.read().count() == 1


def test_first_run_creates_ledger_when_source_ledger_is_missing(spark, tmp_path, state):
    for table_name in BASE_ROWS.keys() - {"alert_ledger"}:
        append_source_file(tmp_path, table_name, [row(table_name)])
    ledger_df = damage_alert_job(spark, str(tmp_path), state.folder.path)
    assert rows_of(ledger_df.select("total_units", "email_notified")) == [(11, True)]
    assert state.ledger.exists()


def test_incident_with_two_transaction_dates_inserts_two_rows_idempotently(
    spark, tmp_path, state_dir
):
    log_rows = [
        make_log_row(),
        make_log_row(tran_log_id=2, start_tran_date=TODAY - timedelta(days=1)),
    ]
    source_dir = write_single_incident_sources(tmp_path, tran_log=log_rows)
    assert ledger_insert_new(spark, source_dir, state_dir).count() == 2
    assert ledger_insert_new(spark, source_dir, state_dir).count() == 0


def test_failed_delivery_is_retried_on_next_run(spark, tmp_path, state_dir):
    def failing_sink(messages):
        raise OSError("no route to the mailer")

    sources = Sources(spark, write_single_incident_sources(tmp_path))
    state = AlertState.open(sources, state_dir)
    with pytest.raises(RuntimeError, match="no route"):
        run_alert_job(sources, state, DEFAULTS, sink=failing_sink).raise_if_failed()
    [failed_run] = state.history.read().collect()
    assert rows_of(state.unsent.read()) == [
        (failed_run.run_id, "W1", "RS1", "A", 11, 1100.0)
    ]
    assert rows_of(state.ledger.read().select("email_notified")) == [(False,)]

    status_df = notify_cycle(spark, sources.location, state_dir)
    assert rows_of(status_df) == [("W1", 1, 1, 1100.0, 1, 0, 0)]
    assert rows_of(state.history.read().select("run_number", "status", "error")) == [
        (1, "delivery_failed", "OSError: no route to the mailer"),
        (2, "succeeded", None),
    ]


def test_run_failure_is_recorded_and_reraised(spark, tmp_path, state):
    with pytest.raises(SchemaError):
        damage_alert_job(spark, str(tmp_path / "nowhere"), state.folder.path)
    [run] = state.history.read().collect()
    assert run.status == "failed"
    assert "tran_log" in run.error
    assert not state.ledger.exists()


def test_renamed_column_is_recorded_as_schema_error(spark, tmp_path, state):
    source_dir = write_single_incident_sources(tmp_path)
    [file] = Path(source_dir, "po_lines.parquet").iterdir()
    pq.write_table(pq.read_table(file).rename_columns({"unit_cost": "price"}), file)
    with pytest.raises(SchemaError):
        damage_alert_job(spark, source_dir, state.folder.path)
    assert rows_of(state.history.read()["status", "error"]) == [
        ("failed", "SchemaError: po_lines.unit_cost is missing")
    ]
    assert not state.ledger.exists()


def test_overlapping_runs_get_unique_run_numbers(state):
    with state.history.recording("slow", CLOCK), state.history.recording(
        "quick", CLOCK
    ):
        pass
    assert rows_of(state.history.read()["run_number", "job"]) == [
        (1, "quick"),
        (2, "slow"),
    ]


def test_notify_cycle_skips_processed_batches_until_threshold_is_lowered(
    spark, tmp_path, state
):
    below_threshold_row = row("alert_ledger", total_damage_cost=600.0)
    source_dir = write_single_incident_sources(
        tmp_path, alert_ledger=[row("alert_ledger"), below_threshold_row]
    )
    notify_cycle(spark, source_dir, state.folder.path)
    processed_paths = [
        Path(state.folder.path, table) for table in ("ledger/entries", "outbox")
    ]
    with unreadable(*processed_paths):
        state.ledger.import_rows(Sources(spark, source_dir)["alert_ledger"], "more")
        notify_cycle(spark, source_dir, state.folder.path)
    notify_cycle(
        spark, source_dir, state.folder.path, replace(DEFAULTS, threshold=Decimal(500))
    )
    assert rows_of(state.history.read()["run_number", "digested_rows"]) == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]
    assert state.outbox.listed_alerts().count() == state.ledger.marked().count() == 4


def test_rerun_reads_po_lines_incrementally_and_detects_rewrites(
    spark, tmp_path, state
):
    # The first file is empty; schema validation reads this file.
    source_dir = write_single_incident_sources(tmp_path, po_lines=[])
    append_source_file(source_dir, "po_lines", [row("po_lines")])
    po_lines_dir = Path(source_dir, "po_lines.parquet")

    def reprice_and_run(cost):
        append_source_file(
            source_dir,
            "po_lines",
            [row("po_lines", document_order_dttm=CLOCK, unit_cost=cost)],
        )
        ledger_insert_new(spark, source_dir, state.folder.path)

    notify_cycle(spark, source_dir, state.folder.path)
    ledger_insert_new(spark, source_dir, state.folder.path)
    with unreadable(max(po_lines_dir.iterdir())):
        reprice_and_run(Decimal(200))
    max(po_lines_dir.iterdir()).unlink()
    reprice_and_run(Decimal(300))
    staged_costs = rows_of(state.history.read()["run_number", "staged_cost"])
    assert [cost for _, cost in staged_costs] == [0, 1100, 2200, 3300]


def test_mark_notified_is_idempotent_and_ignores_later_rows(spark, tmp_path, state_dir):
    sources = Sources(
        spark,
        write_single_incident_sources(tmp_path, alert_ledger=[row("alert_ledger")] * 2),
    )
    ledger = AlertState.open(sources, state_dir).ledger
    pending_df = ledger.pending(DEFAULTS.threshold)
    ledger.import_rows(sources["alert_ledger"].limit(1), "meanwhile")
    assert [ledger.mark_notified(pending_df) for _ in range(2)] == [2, 0]
    assert rows_of(ledger.read().select("email_notified")) == [
        (False,),
        (True,),
        (True,),
    ]


def test_outbox_stores_each_digest_once_with_deterministic_id(like_a_cluster, tmp_path):
    source_dir = write_single_incident_sources(
        tmp_path, alert_ledger=[row("alert_ledger")] * 45
    )
    routing = Routing(
        "from@example.invalid", ("b@example.invalid", "a@example.invalid"), "Look"
    )
    settings = replace(DEFAULTS, routing=routing)
    outbox_df, rerun_df = (
        drills.digest_outbox(like_a_cluster, source_dir, settings) for _ in range(2)
    )
    content_columns = ["wh_id", "page", "row_count", "html_body"]
    assert rows_of(outbox_df.select(content_columns)) == rows_of(
        alert_digest(like_a_cluster, source_dir)[content_columns]
    )
    assert rows_of(outbox_df) == rows_of(rerun_df)
    assert len({message.digest_id for message in outbox_df.collect()}) == 3
    assert set(rows_of(outbox_df.select("sender", "recipients", "subject"))) == {
        ("from@example.invalid", "b@example.invalid, a@example.invalid", "Look")
    }


def test_recent_alert_job_writes_nothing_without_recent_incident(
    spark, tmp_path, state
):
    source_dir = write_single_incident_sources(tmp_path)
    assert recent_alert_job(spark, source_dir, state.folder.path).count() == 0
    assert state.ledger.read().count() == state.outbox.read().count() == 0

    append_source_file(
        source_dir,
        "tran_log",
        [make_log_row(CLOCK - timedelta(minutes=5), tran_log_id=2, tran_qty=20)],
    )
    for _ in range(2):
        recent_df = recent_alert_job(spark, source_dir, state.folder.path)
        assert rows_of(recent_df["total_units", "recent_rows", "staged_cost"]) == [
            (20, 1, 3100.0)
        ]
    assert rows_of(state.ledger.read().select("email_notified")) == [(False,), (False,)]
    [message] = state.outbox.read().collect()
    for text in (
        "Inserted: 1<",
        "$3,100.00",
        "<th>EMAIL_NOTIFIED</th>",
        "<td>False</td>",
    ):
        assert text in message.html_body


def test_recent_alert_job_stores_new_digest_when_totals_change(spark, tmp_path, state):
    source_dir = write_single_incident_sources(tmp_path, tran_log=[make_log_row(CLOCK)])
    recent_alert_job(spark, source_dir, state.folder.path)
    append_source_file(
        source_dir, "tran_log", [make_log_row(tran_log_id=2, tran_qty=20)]
    )
    recent_alert_job(spark, source_dir, state.folder.path)
    first_body, second_body = sorted(
        message.html_body for message in state.outbox.read().collect()
    )
    assert "$1,100.00" in first_body and "$3,100.00" in second_body


@pytest.mark.parametrize("rows_per_span_after_restart", [300, 500])
def test_backfill_resumes_after_crash(
    spark, messy_dir, state, rows_per_span_after_restart
):
    sources = Sources(spark, messy_dir)
    with stopping_after(3), pytest.raises(SimulatedCrash):
        maintenance.backfill(sources, state.ledger, DEFAULTS, rows_per_span=300)
    initial_count = state.ledger.read().count()
    inserted_count = maintenance.backfill(
        sources, state.ledger, DEFAULTS, rows_per_span_after_restart
    )
    assert min(initial_count, inserted_count) > 0
    assert (
        assert_matches_sql(state.ledger.read(), messy_dir, "ledger_backfill")
        == initial_count + inserted_count
    )


def test_compaction_preserves_notified_flags_and_is_idempotent(spark, tmp_path, state):
    later_row = row(
        "alert_ledger", total_units=99, inserted_ts=CLOCK + timedelta(hours=1)
    )
    source_dir = write_single_incident_sources(
        tmp_path, alert_ledger=[row("alert_ledger", email_notified=None), later_row]
    )
    notify_cycle(spark, source_dir, state.folder.path)
    for _ in range(2):
        compacted_df = maintenance.ledger_compaction(
            spark, source_dir, state.folder.path
        )
        assert rows_of(
            compacted_df["total_units", "email_notified", "source_rows"]
        ) == [(12, True, 2)]
    assert state.ledger.pending(DEFAULTS.threshold).count() == 0


def test_compacted_files_are_sorted_by_timestamp(spark, messy_dir, state_dir):
    maintenance.ledger_compaction(spark, messy_dir, state_dir)
    [file] = Path(state_dir).rglob("label=snapshot/*.parquet")
    timestamps = pq.read_table(file)["start_tran_date_time"].to_pylist()
    assert timestamps == sorted(timestamps)


def test_export_files_are_sorted_by_row_position(like_a_cluster, messy_dir, state_dir):
    row_count = maintenance.ledger_export_newest_first(
        like_a_cluster, messy_dir, state_dir
    ).count()
    files = sorted(Path(state_dir, "export").rglob("*.parquet"))
    positions = [
        n for file in files for n in pq.read_table(file)["row_position"].to_pylist()
    ]
    assert len(files) > 1
    assert positions == list(range(1, row_count + 1))


def test_unit_cost_upsert_is_idempotent(spark, tmp_path, state_dir):
    def make_po_line(item, month, cost):
        ordered_at = datetime(2024, month, 1)
        overrides = {"document_order_dttm": ordered_at, "unit_cost": cost}
        return row("po_lines", product_part_number=item, **overrides)

    old_cost, new_cost = Decimal(1), Decimal(2)
    po_lines = [
        make_po_line("kept", 2, old_cost),
        make_po_line("inserted", 3, new_cost),
        make_po_line("inserted", 3, None),
    ]
    po_lines += [
        make_po_line("updated", 2, old_cost),
        make_po_line("updated", 2, new_cost),
        make_po_line("updated", 3, new_cost),
    ]
    source_dir = write_single_incident_sources(tmp_path, po_lines=po_lines)
    for _ in range(2):
        assert rows_of(
            unit_cost_upsert(spark, source_dir, state_dir).drop("max_date")
        ) == [
            ("inserted", 2.0, "inserted"),
            ("inserted", None, "inserted"),
            ("kept", 1.0, "kept"),
            ("updated", 2.0, "updated"),
        ]


def test_unit_cost_upsert_merges_month_end_lines_in_next_month(
    spark, tmp_path, state_dir
):
    source_dir = write_single_incident_sources(tmp_path)
    unit_cost_upsert(spark, source_dir, state_dir)
    month_end_overrides = {
        "document_order_dttm": datetime(2024, 3, 31, 23, 59),
        "unit_cost": Decimal(7),
    }
    append_source_file(source_dir, "po_lines", [row("po_lines", **month_end_overrides)])
    april_settings = replace(DEFAULTS, clock=datetime(2024, 4, 1, 6))
    assert rows_of(
        unit_cost_upsert(spark, source_dir, state_dir, april_settings).select(
            "unit_cost"
        )
    ) == [(7,)]


def test_unit_cost_upsert_merges_late_arriving_lines_after_long_pause(
    spark, tmp_path, state_dir
):
    source_dir = write_single_incident_sources(tmp_path)
    unit_cost_upsert(spark, source_dir, state_dir)
    order_dates = {
        "A": datetime(2024, 3, 25),
        "B": datetime(2024, 3, 28),
        "C": datetime(2019, 1, 1),
    }
    po_lines = [
        row(
            "po_lines",
            product_part_number=item,
            document_order_dttm=ordered_at,
            unit_cost=Decimal(7),
        )
        for item, ordered_at in order_dates.items()
    ]
    append_source_file(source_dir, "po_lines", po_lines)
    next_year_settings = replace(DEFAULTS, clock=datetime(2025, 1, 9))
    merged_df = unit_cost_upsert(spark, source_dir, state_dir, next_year_settings)
    assert rows_of(merged_df.drop("change_type")) == rows_of(
        latest_unit_costs(spark, source_dir)
    )
    assert [cost_row[-1] for cost_row in rows_of(merged_df)] == [
        "updated",
        "inserted",
        "inserted",
    ]


def test_only_keys_with_one_candidate_are_repaired(spark, tmp_path, state_dir):
    log_rows = [make_log_row(wh_id=" w1 ", control_number="rs1", item_number="a ")] * 2
    log_rows += [
        make_log_row(tran_log_id=2, wh_id=None, control_number="RS1\t", item_number="a")
    ]
    master_rows = [row("product_master", product_part_number="a")]
    source_dir = write_single_incident_sources(
        tmp_path, tran_log=log_rows, product_master=master_rows
    )
    for _ in range(2):
        assert rows_of(log_key_repair(spark, source_dir, state_dir)) == [
            (1, "control_number", "rs1", 1, "repaired", "RS1"),
            (1, "item_number", "a ", 2, "ambiguous", None),
            (1, "wh_id", " w1 ", 1, "repaired", "W1"),
            (2, "control_number", "RS1\t", 0, "unknown", None),
        ]
    repaired_keys = [
        entry[:4] for entry in rows_of(RepairedLog(Folder(spark, state_dir)).log.read())
    ]
    assert repaired_keys == [
        (1, "W1", "RS1", "a "),
        (1, "W1", "RS1", "a "),
        (2, None, "RS1\t", "a"),
    ]
