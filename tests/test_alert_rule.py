"""Alert rule tests with hand-computed results. The base case is 11 units at 100.00, an hour ago."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from dockwatch import DEFAULTS, Sources
from dockwatch.plans.alerts import (
    AlertRule,
    damage_alerts,
    damage_alerts_deduped,
    damage_lines,
)
from dockwatch.plans.narrowing import prune_lookup_sources
from dockwatch.plans.products import pack_sizes, product_dim
from dockwatch.plans.rebates import active_rebate_vendors
from tests.samples import (
    AN_HOUR_AGO,
    CLOCK,
    TODAY,
    append_source_file,
    make_log_row,
    write_single_incident_sources,
    row,
)
from tests.support import rows_of

SECOND = timedelta(seconds=1)
SIX_UNIT_LOG_ROW = make_log_row(tran_qty=6)
TWO_REASONS = [row("reasons"), row("reasons", reason_id="22", description="Wet")]
TIED_COSTS = [row("po_lines"), row("po_lines", unit_cost=Decimal(110))]
LATER_PRICE = row("po_lines", document_order_dttm=CLOCK, unit_cost=Decimal(200))

CASES = {
    "base case": ({}, [(11, 1100)]),
    "exactly the threshold": ({"tran_log": [make_log_row(tran_qty=10)]}, []),
    "reasons of one instant merge": (
        {
            "tran_log": [SIX_UNIT_LOG_ROW, make_log_row(tran_qty=6, routing_code="22")],
            "reasons": TWO_REASONS,
        },
        [(12, 1200)],
    ),
    "instants a second apart do not": (
        {
            "tran_log": [
                SIX_UNIT_LOG_ROW,
                make_log_row(AN_HOUR_AGO + SECOND, tran_qty=6),
            ]
        },
        [],
    ),
    "a reversal subtracts": (
        {"tran_log": [make_log_row(), make_log_row(tran_qty=-2)]},
        [],
    ),
    "a price from after the damage": (
        {"po_lines": [row("po_lines"), LATER_PRICE]},
        [(11, 2200)],
    ),
    "different tied costs both count": ({"po_lines": TIED_COSTS}, [(22, 2310)]),
    "equal tied costs count once": ({"po_lines": [row("po_lines")] * 2}, [(11, 1100)]),
    "a tied null cost doubles only the units": (
        {"po_lines": [row("po_lines"), row("po_lines", unit_cost=None)]},
        [(22, 1100)],
    ),
    "two measurements multiply": (
        {
            "tran_log": [SIX_UNIT_LOG_ROW],
            "item_uom": [row("item_uom"), row("item_uom", length=9.0)],
        },
        [(12, 1200)],
    ),
    "no site": ({"warehouses": []}, []),
    "no reason": ({"reasons": []}, []),
    "no header": ({"po_headers": []}, []),
    "no price": ({"po_lines": []}, []),
    "no product and no calendar day": (
        {"product_master": [], "fiscal_calendar": []},
        [(11, 1100)],
    ),
    "the window includes its start and has no end": (
        {
            "tran_log": [
                make_log_row(DEFAULTS.window_start - SECOND, tran_qty=11),
                make_log_row(DEFAULTS.window_start, tran_qty=12),
                make_log_row(CLOCK + timedelta(days=3), tran_qty=13),
            ]
        },
        [(13, 1300), (12, 1200)],
    ),
    "the order pattern matches anywhere but minds case": (
        {
            "tran_log": [
                make_log_row(control_number="rs1"),
                make_log_row(control_number="XRS1", tran_qty=12),
            ],
            "po_headers": [
                row("po_headers", document_number=po) for po in ("rs1", "XRS1")
            ],
        },
        [(12, 1200)],
    ),
}


def collect_amounts(alerts):
    return [(alert.total_units, alert.total_damage_cost) for alert in alerts.collect()]


@pytest.mark.parametrize(("tables", "expected"), CASES.values(), ids=CASES)
def test_alerts(spark, tmp_path, tables, expected):
    assert (
        collect_amounts(
            damage_alerts(spark, write_single_incident_sources(tmp_path, **tables))
        )
        == expected
    )


def test_alerts_are_sorted_by_event_time_descending(like_a_cluster, messy_dir):
    alerts = damage_alerts(like_a_cluster, messy_dir).collect()
    event_times = [alert.start_tran_date_time for alert in alerts]
    assert event_times == sorted(event_times, reverse=True)


def test_clock_lookback_and_threshold_are_configurable(spark, tmp_path):
    log_rows = [
        make_log_row(tran_qty=3),
        make_log_row(tran_qty=4, at=AN_HOUR_AGO - SECOND),
    ]
    settings = replace(
        DEFAULTS,
        clock=AN_HOUR_AGO + timedelta(days=7),
        lookback=timedelta(days=7),
        threshold=Decimal("299.99"),
    )
    source_dir = write_single_incident_sources(tmp_path, tran_log=log_rows)
    assert collect_amounts(damage_alerts(spark, source_dir, settings)) == [(3, 300)]


def test_deduped_alerts_ignore_duplicate_lookup_rows(spark, tmp_path):
    duplicates = {name: [row(name)] * 2 for name in ("warehouses", "po_headers")}
    reasons = [row("reasons"), row("reasons", description="Flattened")]
    source_dir = write_single_incident_sources(
        tmp_path, po_lines=TIED_COSTS, reasons=reasons, **duplicates
    )
    assert collect_amounts(damage_alerts(spark, source_dir)) == [(8 * 22, 8 * 2310)]
    assert collect_amounts(damage_alerts_deduped(spark, source_dir)) == [(11, 1210)]


@pytest.mark.parametrize(
    ("vendor_keys", "expected"), [([42, 42], (22, 2200)), ([7], (11, 1100))]
)
def test_vendor_join_fans_out_and_keeps_unmatched_rows(
    spark, tmp_path, vendor_keys, expected
):
    source_dir = write_single_incident_sources(tmp_path)
    append_source_file(
        source_dir, "vendors", [{"vendor_key": key} for key in vendor_keys]
    )
    assert collect_amounts(damage_alerts(spark, source_dir)) == [expected]


def test_packaging_attributes_join_on_part_number_cast_to_string(spark, tmp_path):
    source_dir = write_single_incident_sources(
        tmp_path,
        tran_log=[make_log_row(item_number="12")],
        po_lines=[row("po_lines", product_part_number="12")],
        item_uom=[row("item_uom", item_number=item) for item in ("12", "012", "A")],
        product_master=[
            row("product_master", product_part_number=n) for n in ("12", "012", "A")
        ],
    )
    packaging_types = ("Bag", "Tub", "Tub")
    attributes = [
        {"partnumber": 12, "attribute.packagingtype": packaging}
        for packaging in packaging_types
    ]
    append_source_file(source_dir, "product_attributes", attributes)
    products = product_dim(spark, source_dir).select("item_number", "packaging")
    assert rows_of(products) == [("12", "Bag"), ("12", "Tub")]
    assert collect_amounts(damage_alerts(spark, source_dir)) == [(22, 2200)]


def test_items_without_packs_yield_distinct_records_with_null_sizes(result_of):
    items = ("A", "B", "", None)
    product_rows = [
        row("product_master", product_part_number=item, product_key=key)
        for item in items
        for key in (1, 1, None)
    ]
    assert result_of(
        product_dim,
        "item_number product_key eaches_per_case",
        product_master=product_rows,
        item_uom=[row("item_uom", item_number=item) for item in (*items, "unlisted")]
        * 2,
    ) == [
        ("", 1, None),
        ("", None, None),
        ("A", 1, 6),
        ("A", None, 6),
        ("B", 1, None),
        ("B", None, None),
    ]


def test_legacy_labels_apply_only_before_reason_code_cutover(spark, tmp_path):
    source_dir = write_single_incident_sources(
        tmp_path,
        tran_log=[
            make_log_row(datetime(2021, 1, day), routing_code="13") for day in (3, 4)
        ],
        reasons=[row("reasons", reason_id="13")],
    )
    assert rows_of(
        damage_lines(spark, source_dir).select("start_tran_date", "damage_type")
    ) == [
        (date(2021, 1, 3), "DMG TRL/SKID"),
        (date(2021, 1, 4), "Crushed"),
    ]


def test_pack_sizes_round_half_away_from_zero_and_ignore_other_snapshot_dates(
    spark, tmp_path
):
    fractional_sizes = {
        "quantity_per_cs": Decimal("2.5"),
        "quantity_per_la": Decimal("-2.5"),
    }
    snapshot = [
        row("item_location_snapshot", quantity_per_pa=None, **fractional_sizes),
        row("item_location_snapshot", snapshot_dt=TODAY - timedelta(days=1)),
    ]
    source_dir = write_single_incident_sources(
        tmp_path, item_location_snapshot=snapshot
    )
    assert rows_of(pack_sizes(spark, source_dir)) == [("A", 3, -3, None)]


def test_deal_start_date_is_inclusive_and_end_date_is_exclusive(spark, tmp_path):
    deals = [
        row("deals", supplier_site_number="starts", dh_deal_start_date=TODAY),
        row("deals", supplier_site_number="ends", dh_deal_end_date=TODAY),
    ]
    source_dir = write_single_incident_sources(tmp_path, deals=deals)
    assert rows_of(active_rebate_vendors(spark, source_dir)) == [("starts",)]


def test_pruning_shrinks_lookups_without_changing_damage_lines(spark, sample_dir):
    unpruned = Sources(spark, sample_dir).events_between(DEFAULTS.window_start)
    pruned = prune_lookup_sources(unpruned, DEFAULTS, min_bytes=0)
    for name in ("po_lines", "po_headers", "item_uom"):
        assert 0 < pruned[name].count() < unpruned[name].count()
    lines = [
        AlertRule.of(sources, DEFAULTS).lines(sources["tran_log"])
        for sources in (pruned, unpruned)
    ]
    assert rows_of(lines[0]) == rows_of(lines[1])


def test_pruning_is_skipped_when_keys_exceed_broadcast_limit(spark, sample_dir):
    sources = Sources(spark, sample_dir)
    assert not prune_lookup_sources(
        sources, DEFAULTS, min_bytes=0, max_keys=10
    ).overrides
