"""Test that streams match batch results regardless of micro-batching, input order or crashes."""

from __future__ import annotations

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from dockwatch import DEFAULTS, Sources
from dockwatch.folders import Folder
from dockwatch.storage.state import AlertState
from dockwatch.storage.tables import StoredTable
from dockwatch.streaming import detection, intake, matching, totals
from tests.samples import (
    AN_HOUR_AGO,
    CLOCK,
    append_source_file,
    make_log_row,
    generate_edge_case_tables,
    write_single_incident_sources,
    row,
    write_sources,
)
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    rows_of,
    stopping_after,
    stopping_before_commit,
    unreadable,
)

MINUTE = timedelta(minutes=1)

# Maps each stream to its source table, its reference SQL query, and its worst-case crash point
# (the number of writes completed within a micro-batch).
STREAMS = {
    detection.stream_notify: ("alert_ledger", "digest_rows", 2),
    detection.stream_dedup: ("tran_log", "window_incidents", 0),
    intake.stream_late_data: ("tran_log", "damage_by_arrival", 1),
    intake.stream_latest_costs: ("po_lines", "current_item_costs", 0),
    totals.stream_sliding_site_damage: ("tran_log", "sliding_site_damage", 0),
    totals.stream_damage_sessions: ("tran_log", "damage_sessions", 0),
    totals.stream_first_crossing: ("tran_log", "first_crossings", 1),
    matching.stream_receipt_damage_match: ("tran_log", "receipt_damage_pairs", 1),
}

# The output of these streams depends on micro-batch boundaries, because the first write wins.
DETECTORS = {
    detection.stream_detect: "ledger_insert_new",
    detection.stream_detect_live_prices: "ledger_insert_new",
    detection.stream_alert_job: "damage_alert_job",
}
DEFINITIONS = {
    stream: query_name for stream, (_, query_name, _) in STREAMS.items()
} | DETECTORS


def name_of(stream):
    return stream.__name__


def collect_amounts(ledger_df):
    return rows_of(ledger_df.select("total_units", "total_damage_cost"))


@pytest.mark.parametrize("stream", STREAMS, ids=name_of)
def test_out_of_order_input_matches_sql_after_crashes_and_replays(
    like_a_cluster, tmp_path, state_dir, stream
):
    table, query_name, writes_before_crash = STREAMS[stream]
    tables = generate_edge_case_tables(seed=8)
    rows = tables.pop(table)
    source_dir = write_sources(tmp_path / "sources", tables)
    assert stream(like_a_cluster, source_dir, state_dir).count() == 0

    append_source_file(source_dir, table, rows[::2])
    with stopping_before_commit(), pytest.raises(StreamingQueryException):
        stream(like_a_cluster, source_dir, state_dir)
    stream(like_a_cluster, source_dir, state_dir)

    append_source_file(source_dir, table, rows[1::2])
    with stopping_after(writes_before_crash), pytest.raises(StreamingQueryException):
        stream(like_a_cluster, source_dir, state_dir)
    result_df = stream(like_a_cluster, source_dir, state_dir).drop("digest_id")
    assert assert_matches_sql(result_df, source_dir, query_name) > 0


@pytest.mark.parametrize(
    "stream", [intake.stream_latest_costs, totals.stream_first_crossing], ids=name_of
)
def test_state_compaction_between_micro_batches_preserves_results(
    spark, tmp_path, state_dir, stream
):
    table, query_name, _ = STREAMS[stream]
    tables = generate_edge_case_tables(seed=8)
    rows = tables.pop(table)
    source_dir = write_sources(tmp_path / "sources", tables | {table: rows[::4]})
    for offset in (1, 2, 3):
        append_source_file(source_dir, table, rows[offset::4])
    with mock.patch("dockwatch.storage.tables.MAX_LIVE_BATCHES", 2):
        result_df = stream(
            spark, source_dir, state_dir, replace(DEFAULTS, files_per_arrival=1)
        )
    assert list(Path(state_dir).rglob("label=snapshot"))
    assert assert_matches_sql(result_df, source_dir, query_name) > 0


@pytest.mark.parametrize("stream", DETECTORS, ids=name_of)
def test_alert_keeps_totals_from_first_detection(spark, tmp_path, state_dir, stream):
    source_dir = write_single_incident_sources(
        tmp_path, tran_log=[make_log_row(tran_qty=6)]
    )
    assert collect_amounts(stream(spark, source_dir, state_dir)) == []
    for log_id in (2, 3):
        append_source_file(
            source_dir, "tran_log", [make_log_row(tran_log_id=log_id, tran_qty=6)]
        )
    single_file_settings = replace(DEFAULTS, files_per_arrival=1)
    with stopping_after(1), pytest.raises(StreamingQueryException):
        stream(spark, source_dir, state_dir, single_file_settings)
    assert collect_amounts(
        stream(spark, source_dir, state_dir, single_file_settings)
    ) == [(12, 1200.0)]


def test_checkpoint_reset_with_existing_ledger_misses_no_incidents(
    spark, tmp_path, state_dir
):
    source_dir = write_single_incident_sources(tmp_path)
    detection.stream_detect(spark, source_dir, state_dir)
    shutil.copytree(f"{state_dir}/ledger", tmp_path / "reset" / "ledger")
    append_source_file(
        source_dir, "tran_log", [make_log_row(CLOCK, tran_log_id=2, tran_qty=12)]
    )
    ledger_df = detection.stream_detect(spark, source_dir, str(tmp_path / "reset"))
    assert collect_amounts(ledger_df) == [(11, 1100.0), (12, 1200.0)]


def test_price_update_triggers_alerts_only_for_incidents_in_window(
    spark, tmp_path, state_dir
):
    log_rows = [
        make_log_row(tran_qty=6),
        make_log_row(DEFAULTS.window_start, tran_log_id=2, tran_qty=7),
    ]
    source_dir = write_single_incident_sources(tmp_path, tran_log=log_rows)
    assert (
        collect_amounts(
            detection.stream_detect_live_prices(spark, source_dir, state_dir)
        )
        == []
    )
    new_price = row("po_lines", document_order_dttm=CLOCK, unit_cost=Decimal(200))
    append_source_file(source_dir, "po_lines", [new_price])
    next_run_settings = replace(DEFAULTS, clock=CLOCK + MINUTE)
    ledger_df = detection.stream_detect_live_prices(
        spark, source_dir, state_dir, next_run_settings
    )
    assert rows_of(ledger_df["total_damage_cost", "inserted_ts"]) == [
        (1200.0, CLOCK + MINUTE)
    ]


@pytest.mark.parametrize("missing", ["po_headers", "po_lines"])
@pytest.mark.parametrize(
    "stream",
    [detection.stream_alert_job, detection.stream_detect_live_prices],
    ids=name_of,
)
def test_alert_is_deferred_until_late_order_or_price_arrives(
    spark, tmp_path, state_dir, stream, missing
):
    source_dir = write_single_incident_sources(tmp_path, **{missing: []})
    assert collect_amounts(stream(spark, source_dir, state_dir)) == []
    append_source_file(source_dir, missing, [row(missing)])
    append_source_file(
        source_dir,
        "tran_log",
        [make_log_row(tran_log_id=2, control_number="RS2", item_number="B")],
    )
    assert collect_amounts(stream(spark, source_dir, state_dir)) == [(11, 1100.0)]
    if stream is detection.stream_alert_job:
        runs_df = AlertState(Folder(spark, state_dir)).history.read()
        assert rows_of(runs_df["staged_rows", "staged_cost"]) == [(0, 0.0), (1, 1100.0)]


def test_detection_waits_for_pending_price_updates(spark, tmp_path, state_dir):
    source_dir = write_single_incident_sources(tmp_path)
    append_source_file(
        source_dir,
        "po_lines",
        [row("po_lines", document_order_dttm=CLOCK, unit_cost=Decimal(1))],
    )
    single_file_settings = replace(DEFAULTS, files_per_arrival=1)
    assert detection.stream_detect_live_prices(
        spark, source_dir, state_dir, single_file_settings
    ).isEmpty()


def test_late_row_match_candidates_are_pruned_by_join_key_and_date(
    spark, tmp_path, state_dir
):
    old_ts = CLOCK.replace(year=2021)
    intermediate_ts = CLOCK.replace(year=2023)
    receipts = [
        (old_ts, "A"),
        (old_ts, "B"),
        (intermediate_ts, "A"),
        (CLOCK, "A"),
        (CLOCK, "B"),
    ]
    log_rows = [
        make_log_row(ts, tran_log_id=log_id, item_number=item, tran_type="151")
        for log_id, (ts, item) in enumerate([*receipts, (old_ts - 600 * MINUTE, "A")])
    ]
    matching.stream_receipt_damage_match(
        spark, write_single_incident_sources(tmp_path, tran_log=log_rows), state_dir
    )
    entries_folder = Folder(spark, state_dir) / "receipt_matches/entries"
    stored_df = StoredTable(entries_folder, matching.LOG_ENTRY_SCHEMA).read()
    batch_df = spark.createDataFrame(
        stored_df.filter("tran_log_id IN (0, 4)").collect(), stored_df.schema
    )
    with unreadable(*Path(entries_folder.path).rglob("event_date=2023-*")):
        candidates_df = matching.read_match_candidates(
            stored_df, batch_df, 120 * MINUTE
        )
        assert rows_of(candidates_df.select("tran_log_id")) == [(0,), (4,)]
    assert "hashpartitioning" not in get_physical_plan(candidates_df)


def test_matching_ignores_duplicates_and_null_keys_but_joins_empty_keys(
    spark, tmp_path, state_dir
):
    def make_damage_receipt_pair(damage_id, **overrides):
        receipt = make_log_row(tran_log_id=damage_id + 1, tran_type="151", **overrides)
        return [make_log_row(tran_log_id=damage_id, **overrides), receipt]

    log_rows = [
        *make_damage_receipt_pair(10),
        *make_damage_receipt_pair(20, item_number="", tran_qty=None),
        *make_damage_receipt_pair(30, item_number=None),
        *make_damage_receipt_pair(40, start_tran_date_time=None),
        make_log_row(tran_log_id=11, tran_type="151", tran_qty=5),
    ]
    source_dir = write_single_incident_sources(tmp_path, tran_log=log_rows)
    for _ in range(2):
        append_source_file(source_dir, "tran_log", log_rows)
        matches_df = matching.stream_receipt_damage_match(spark, source_dir, state_dir)
        actual = rows_of(matches_df["damage_id", "receipt_id", "received_units"])
        assert actual == [(10, 11, 5), (10, 11, 11), (20, 21, None)]


def test_identical_rows_in_different_micro_batches_get_separate_digests(
    spark, tmp_path
):
    source_dir = write_single_incident_sources(
        tmp_path, alert_ledger=[row("alert_ledger")] * 21
    )
    append_source_file(source_dir, "alert_ledger", [row("alert_ledger")] * 21)
    digest_rows_df = detection.stream_notify(
        spark, source_dir, settings=replace(DEFAULTS, files_per_arrival=1)
    )
    digest_sizes_df = (
        digest_rows_df.groupBy("digest_id").agg(F.count("*")).drop("digest_id")
    )
    assert rows_of(digest_sizes_df) == [(1,), (1,), (20,), (20,)]


def test_notify_rejects_state_seeded_from_source_ledger(spark, tmp_path, state_dir):
    source_dir = write_single_incident_sources(
        tmp_path, alert_ledger=[row("alert_ledger")]
    )
    AlertState.open(Sources(spark, source_dir), state_dir)
    with pytest.raises(ValueError, match="its own folder"):
        detection.stream_notify(spark, source_dir, state_dir)


def test_late_reversal_retracts_threshold_crossing(spark, tmp_path, state_dir):
    source_dir = write_single_incident_sources(tmp_path)
    assert totals.stream_first_crossing(spark, source_dir, state_dir).count() == 1
    append_source_file(
        source_dir,
        "tran_log",
        [make_log_row(AN_HOUR_AGO - MINUTE, tran_log_id=2, tran_qty=-1)],
    )
    assert totals.stream_first_crossing(spark, source_dir, state_dir).count() == 0


def test_polling_stream_sends_notifications_as_files_arrive(spark, tmp_path, state_dir):
    source_dir = write_single_incident_sources(tmp_path)
    history = AlertState(Folder(spark, state_dir)).history
    polling_settings = replace(DEFAULTS, poll_interval=timedelta(milliseconds=200))

    def wait_for_runs(count):
        deadline = time.monotonic() + 120
        while history.read().count() < count:
            assert not stream_future.done() and time.monotonic() < deadline
            time.sleep(0.5)

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            detection.stream_alert_job, spark, source_dir, state_dir, polling_settings
        )
        try:
            wait_for_runs(1)
            append_source_file(
                source_dir, "tran_log", [make_log_row(CLOCK, tran_log_id=2)]
            )
            wait_for_runs(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    first, second = rows_of(
        stream_future.result().select("inserted_ts", "email_notified")
    )
    assert CLOCK <= first[0] < second[0]
    assert first[1] and second[1]
