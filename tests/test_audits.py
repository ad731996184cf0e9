"""Tests for each audit, using small synthetic inputs and hand-computed results.

Unless a test overrides them, item A costs 100.00 and damage is logged one hour before CLOCK.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from unittest import mock

import pytest

from dockwatch.audits import arrivals, blind_spots, ledger, lookups, thresholds
from tests.samples import AN_HOUR_AGO, CLOCK, TODAY, make_log_row, row

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
NEW_YEAR = datetime(2024, 1, 1)


def price(item, order_ts, cost):
    unit_cost = None if cost is None else Decimal(cost)
    return row(
        "po_lines",
        product_part_number=item,
        document_order_dttm=order_ts,
        unit_cost=unit_cost,
    )


def header(po_number, ready_ts):
    return row(
        "po_headers",
        document_number=po_number,
        document_ready_to_reconcile_dttm=ready_ts,
    )


def test_funnel_reports_first_failed_filter(result_of):
    row_overrides = [
        {"control_number": "rs1", "wh_id": "W9"},
        {"wh_id": "W9", "routing_code": "99"},
        {"wh_id": "W2"},
        {"routing_code": "99"},
        {"routing_code": "41"},
        {"control_number": "RS3"},
        {"control_number": "RS2"},
        {},
    ]
    assert result_of(
        lookups.damage_filter_funnel,
        "total_units outcome",
        tran_log=[
            make_log_row(tran_qty=units, **overrides)
            for units, overrides in enumerate(row_overrides)
        ],
        warehouses=[row("warehouses"), row("warehouses", wh_id="W2", type="DC")],
        reasons=[row("reasons"), row("reasons", reason_id="41", type="RETURN")],
        po_headers=[header("RS1", NEW_YEAR), header("RS2", NEW_YEAR - SECOND)],
    ) == [
        (0, "po_pattern"),
        (1, "site_unknown"),
        (2, "site_type"),
        (3, "reason_unknown"),
        (4, "reason_type"),
        (5, "header_missing"),
        (6, "not_ready"),
        (7, "passed"),
    ]


def test_alert_is_false_positive_when_uninflated_cost_equals_threshold(result_of):
    assert result_of(
        lookups.alert_inflation_audit,
        "plain_cost total_damage_cost false_alert",
        tran_log=[make_log_row(tran_qty=10), make_log_row(CLOCK)],
        warehouses=[row("warehouses")] * 2,
    ) == [(1000, 2000, True), (1100, 2200, False)]


def test_exact_duplicates_conflict_in_lookup_tables_but_not_in_latest_costs(result_of):
    assert result_of(
        lookups.lookup_key_conflicts,
        "lookup_name key_value key_site match_count",
        warehouses=[row("warehouses"), row("warehouses", type="DC")],
        reasons=[row("reasons")] * 3,
        po_lines=[price("A", NEW_YEAR, 1)] * 2
        + [price("B", NEW_YEAR, cost) for cost in (1, None)],
        item_uom=[
            row("item_uom"),
            row("item_uom", uom="CS"),
            row("item_uom", length=9.0),
        ],
    ) == [
        ("latest_unit_costs", "B", "", 2),
        ("product_dim", "A", "W1", 2),
        ("reasons", "21", "", 3),
    ]


@pytest.mark.parametrize("busy_rows", [8, 1000])
def test_null_values_conflict_but_null_keys_and_unlisted_items_do_not(
    result_of, busy_rows
):
    lengths = [("A", 0.0), ("A", -0.0), ("A", None), ("", 1.0), ("", 1.0)]
    lengths += [(item, length) for item in (None, "unlisted") for length in (1.0, 2.0)]
    keys = [(item, key) for item in ("A", "", None) for key in (1, 1, None)]
    with mock.patch("dockwatch.operators.counts.BUSY_ROWS", busy_rows):
        assert result_of(
            lookups.lookup_key_conflicts,
            "lookup_name key_value key_site match_count",
            po_lines=[price(item, NEW_YEAR, cost) for item, cost in keys],
            item_uom=[
                row("item_uom", item_number=i, length=length) for i, length in lengths
            ],
            product_master=[
                row("product_master", product_part_number=i, product_key=key)
                for i, key in keys
            ],
            item_location_snapshot=[
                row("item_location_snapshot", quantity_per_cs=size)
                for size in (Decimal(6), Decimal("5.5"), None)
            ],
        ) == [
            ("latest_unit_costs", "", "", 2),
            ("latest_unit_costs", "A", "", 2),
            ("product_dim", "", "W1", 2),
            ("product_dim", "A", "W1", 8),
        ]


def test_unpriced_damage_reports_each_cause_and_treats_zero_as_priced(result_of):
    lines = [price("B", None, 5), price("C", NEW_YEAR, 5), price("C", CLOCK, None)]
    assert result_of(
        lookups.unpriced_damage,
        "item_number cause list_value",
        tran_log=[make_log_row(item_number=item) for item in "ABCD"],
        po_lines=[*lines, price("D", NEW_YEAR, 0)],
    ) == [
        ("A", "never_ordered", 990),
        ("B", "undated", None),
        ("C", "latest_cost_null", None),
    ]


def test_reconciliation_compares_earliest_entry_with_half_cent_tolerance(result_of):
    def make_ledger_row(item, cost, inserted_ts=CLOCK):
        overrides = {
            "total_units": 11,
            "total_damage_cost": cost,
            "inserted_ts": inserted_ts,
        }
        return row("alert_ledger", po_number="RS1", item_number=item, **overrides)

    assert result_of(
        ledger.ledger_reconciliation,
        "item_number status",
        tran_log=[
            make_log_row(item_number=item, tran_qty=10 + (item != "D"))
            for item in "ABCD"
        ],
        po_lines=[price(item, NEW_YEAR, 100) for item in "ABCD"],
        alert_ledger=[
            make_ledger_row("A", 1100.004),
            make_ledger_row("A", 5.0, CLOCK + HOUR),
            make_ledger_row("B", 1100.006),
            make_ledger_row("D", 1100.0),
        ],
    ) == [("A", "same"), ("B", "changed"), ("C", "missing"), ("D", "ledger_only")]


def test_hourly_replay_uses_only_loaded_rows_within_lookback_window(result_of):
    log_rows = [
        make_log_row(CLOCK, tran_qty=12, loaded_ts=CLOCK + SECOND),
        make_log_row(CLOCK, tran_qty=-12, loaded_ts=CLOCK + HOUR + SECOND),
        make_log_row(tran_qty=13, loaded_ts=CLOCK - SECOND),
        make_log_row(tran_qty=-3, loaded_ts=CLOCK),
        make_log_row(CLOCK - DAY, tran_qty=14, loaded_ts=CLOCK),
        make_log_row(CLOCK - DAY - SECOND, tran_qty=15, loaded_ts=CLOCK),
    ]
    actual = result_of(
        ledger.scheduled_alert_replay, "total_units recorded_ts", tran_log=log_rows
    )
    assert actual == [(12, CLOCK + HOUR), (14, CLOCK)]


def test_late_arrival_thresholds_are_exclusive(result_of):
    lags = [-0.5, 0, 300, 301, 86400, 86401]
    log_rows = [
        make_log_row(CLOCK - lag * SECOND, tran_log_id=log_id, loaded_ts=CLOCK)
        for log_id, lag in enumerate(lags)
    ]
    assert result_of(
        arrivals.late_arrival_report,
        "load_date row_count future_rows over_5_minutes over_24_hours median_lag p95_lag",
        tran_log=log_rows + log_rows[:1],
    ) == [(TODAY, 6, 1, 3, 1, 300, 86401)]


def test_redelivered_row_can_trigger_alert(result_of):
    log_rows = [make_log_row(tran_qty=6)] * 2 + [
        make_log_row(CLOCK, tran_log_id=n, tran_qty=6) for n in (2, 3)
    ]
    actual = result_of(
        arrivals.redelivery_inflation_audit, "start_tran_date_time", tran_log=log_rows
    )
    assert actual == [(AN_HOUR_AGO,)]


def test_sensitivity_thresholds_are_exclusive_and_lookbacks_inclusive(result_of):
    log_rows = [
        make_log_row(tran_qty=5),
        make_log_row(CLOCK - DAY, tran_qty=15),
        make_log_row(CLOCK, tran_qty=-9),
    ]
    grid = result_of(
        thresholds.threshold_sensitivity,
        "threshold lookback_hours alerts alert_cost cost_share",
        tran_log=log_rows,
    )
    assert len(grid) == 20
    assert {(250, 1, 1, 500, 1), (500, 1, 0, 0, 0), (1000, 24, 1, 1500, 0.75)} <= set(
        grid
    )


def test_order_is_flagged_as_split_when_only_its_total_exceeds_threshold(result_of):
    units_by_order = {"RS1": (10, 1), "RS2": (5, 5), "RS3": (11, 1)}
    assert result_of(
        thresholds.split_damage_orders,
        "po_number incidents total_damage_cost largest_incident_cost first_ts",
        tran_log=[
            make_log_row(event_ts, control_number=order, tran_qty=quantity)
            for order in units_by_order
            for event_ts, quantity in zip((NEW_YEAR, CLOCK), units_by_order[order])
        ],
        po_headers=[header(order, NEW_YEAR) for order in units_by_order],
    ) == [("RS1", 2, 1100, 1000, NEW_YEAR)]


def test_as_of_price_lookup_includes_exact_timestamp_match(result_of):
    assert result_of(
        thresholds.damage_cost_at_event_time,
        "price_ts event_time_cost latest_cost decision_differs",
        tran_log=[
            make_log_row(event_ts)
            for event_ts in (NEW_YEAR - SECOND, CLOCK - SECOND, CLOCK)
        ],
        po_lines=[
            price("A", NEW_YEAR, 50),
            price("A", NEW_YEAR, 60),
            price("A", CLOCK, 100),
        ],
    ) == [
        (NEW_YEAR, 660, 1100, True),
        (CLOCK, 1100, 1100, False),
        (None, None, 1100, True),
    ]


def test_blind_spots_report_last_arriving_input(result_of):
    log_rows = [
        make_log_row(CLOCK, tran_qty=10),
        make_log_row(CLOCK, tran_qty=1, loaded_ts=CLOCK + HOUR),
    ]
    log_rows += [
        make_log_row(CLOCK, control_number="RS2"),
        make_log_row(CLOCK, item_number="B"),
    ]
    late_price_ts = CLOCK + 2 * DAY
    prices = [
        price("A", NEW_YEAR, 100),
        price("B", NEW_YEAR, None),
        price("B", late_price_ts, 99),
    ]
    assert result_of(
        blind_spots.alert_blind_spots,
        "waited_for alertable_ts missed_window",
        tran_log=[*log_rows, make_log_row(tran_qty=10)],
        po_headers=[header("RS1", CLOCK + HOUR), header("RS2", CLOCK + DAY)],
        po_lines=prices,
    ) == [
        ("log", CLOCK + HOUR, False),
        ("order", CLOCK + DAY, False),
        ("price", late_price_ts, True),
    ]
