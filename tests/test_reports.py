"""Test each report on small synthetic inputs against hand-calculated results.

Unless overridden, a damage event is 11 units of item A at 100.00 each, from vendor 42.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest

from dockwatch.reports import items, products, sites, vendors
from tests.samples import CLOCK, TODAY, make_log_row, row

SECOND = timedelta(seconds=1)
DAY = timedelta(days=1)


def priced(item_numbers):
    return [row("po_lines", product_part_number=item) for item in item_numbers]


def orders(**vendor_keys):
    return [
        row("po_headers", document_number=po, vendor_key=key)
        for po, key in vendor_keys.items()
    ]


def make_receipt_row(event_time=CLOCK, **overrides):
    return make_log_row(event_time, tran_type="151", routing_code=None, **overrides)


def test_dates_missing_from_fiscal_calendar_are_grouped_separately(result_of):
    assert result_of(
        sites.fiscal_period_damage,
        "total_level financial_calendar_reporting_year wh_id po_count damage_cost",
        tran_log=[
            make_log_row(),
            make_log_row(item_number="unpriced"),
            make_log_row(CLOCK - DAY, tran_qty=-1),
        ],
    ) == [
        ("all", None, None, 1, 1000),
        ("period", "2024", None, 1, 1100),
        ("period", None, None, 1, -100),
        ("site", "2024", "W1", 1, 1100),
        ("site", None, "W1", 1, -100),
        ("year", "2024", None, 1, 1100),
        ("year", None, None, 1, -100),
    ]


def test_reason_codes_group_by_description_and_tied_costs_share_a_rank(result_of):
    damage_by_code = {
        "21": ("Torn", 1),
        "22": ("Torn", 2),
        "23": ("Wet", 3),
        "24": (None, 1),
    }
    assert result_of(
        sites.damage_type_mix,
        "damage_type damage_cost line_share cost_rank",
        tran_log=[
            make_log_row(routing_code=code, tran_qty=units)
            for code, (_, units) in damage_by_code.items()
        ],
        reasons=[
            row("reasons", reason_id=code, description=damage_by_code[code][0])
            for code in damage_by_code
        ],
    ) == [("Torn", 300, 0.5, 1), ("Wet", 300, 0.25, 1), (None, 100, 0.25, 3)]


def test_pallet_equivalents_use_min_positive_pack_size_and_max_finite_unit_weight(
    result_of,
):
    alternate_sizes = {"quantity_per_cs": Decimal(0), "quantity_per_pa": Decimal(48)}
    weights = [("EA", 4.0), ("EA", 5.0), ("EA", float("inf")), ("CS", 30.0)]
    assert result_of(
        sites.damaged_pallet_equivalents,
        "damaged_units case_equivalents pallet_equivalents damaged_weight",
        tran_log=[make_log_row(tran_qty=12)],
        item_location_snapshot=[
            row("item_location_snapshot", **sizes) for sizes in ({}, alternate_sizes)
        ],
        item_uom=[
            row("item_uom", uom=uom, uom_weight=weight) for uom, weight in weights
        ],
    ) == [(12, 2, 0.25, 60)]


def test_spike_requires_30_baseline_lines_in_previous_28_days(result_of):
    log_rows = [
        make_receipt_row(CLOCK - 28 * DAY, item_number=str(number))
        for number in range(29)
    ]
    log_rows += [
        make_receipt_row(CLOCK + days * DAY, item_number=item)
        for days, item in zip((-1, 0, 1), "ABC")
    ]
    log_rows += [make_log_row(item_number=item) for item in "ABC"]
    assert result_of(
        sites.site_damage_spikes,
        "receipt_date baseline_lines upper_limit is_spike",
        tran_log=log_rows,
    ) == [
        (TODAY - 28 * DAY, 0, None, False),
        (TODAY - DAY, 29, 0, False),
        (TODAY, 30, pytest.approx((1 + 3 * 29**0.5) / 30), True),
        (TODAY + DAY, 2, 1, False),
    ]


def test_top_items_break_ties_by_lowest_item_number(result_of):
    item_numbers = "ABCDEFGHIJK"
    log_rows = [
        make_log_row(item_number=item) for item in [*item_numbers, "K", "unpriced"]
    ]
    columns = "item_rank item_number incidents"
    top_items = result_of(
        items.top_damaged_items,
        columns,
        tran_log=log_rows,
        po_lines=priced(item_numbers),
    )
    assert top_items == [
        (rank, item, 1) for rank, item in enumerate("KABCDEFGHI", start=1)
    ]


def test_abc_class_boundaries_are_80_and_95_percent(result_of):
    units_by_item = {"A": 80, "B": 15, "C": 5, "D": 0}
    assert result_of(
        items.item_damage_pareto,
        "item_rank cumulative_share abc_class",
        tran_log=[
            make_log_row(item_number=item, tran_qty=units_by_item[item])
            for item in units_by_item
        ],
        po_lines=priced(units_by_item),
    ) == [(1, 0.8, "A"), (2, 0.95, "B"), (3, 1, "C")]


def test_rolling_24_hour_window_has_inclusive_bounds(result_of):
    event_times = [CLOCK - DAY, CLOCK, CLOCK, CLOCK + SECOND]
    assert result_of(
        items.rolling_item_damage,
        "start_tran_date_time window_rows window_cost",
        tran_log=[
            make_log_row(event_time, tran_qty=2**i)
            for i, event_time in enumerate(event_times)
        ],
    ) == [(CLOCK - DAY, 1, 100), (CLOCK, 3, 700), (CLOCK + SECOND, 3, 1400)]


def test_item_pairs_require_three_shared_orders(result_of):
    items_by_po = {"RS1": "AABC", "RS2": "ABC", "RS3": "AB", "RS4": "A", "RS5": "C"}
    log_rows = [
        make_log_row(control_number=po, item_number=item)
        for po in items_by_po
        for item in items_by_po[po]
    ]
    assert result_of(
        items.co_damaged_item_pairs,
        "item_a item_b shared_pos pos_a pos_b lift",
        tran_log=log_rows,
        po_headers=orders(**dict.fromkeys(items_by_po, 42)),
    ) == [("A", "B", 3, 4, 3, 1.25)]


def test_lines_count_once_per_grouping_level_using_min_packaging_type(result_of):
    assert result_of(
        products.category_packaging_damage,
        "total_level category packaging line_count damage_rate",
        tran_log=[
            make_log_row(),
            make_receipt_row(),
            make_receipt_row(control_number="RS2"),
        ],
        po_headers=orders(RS1=42, RS2=42),
        product_master=[
            row("product_master", attribute_packagingtype=p) for p in ("Bag", "BAG")
        ],
    ) == [
        ("all", None, None, 2, 0.5),
        ("both", "Tools", "BAG", 2, 0.5),
        ("category", "Tools", None, 2, 0.5),
        ("packaging", None, "BAG", 2, 0.5),
    ]


def test_costs_roll_up_company_hierarchy_except_in_cycles(result_of):
    companies = [
        ("A", "F", "G"),
        ("B", "G", "Top"),
        ("C", "H", "H"),
        ("D", "X", "Y"),
        ("E", "Y", "X"),
    ]
    columns = ["product_part_number", "product_manufacturer_name", "parent_company"]
    assert result_of(
        products.company_group_damage,
        "manufacturer top_company depth own_cost group_cost",
        tran_log=[make_log_row(item_number=item) for item in "ABD"],
        po_lines=priced("ABD"),
        product_master=[
            row("product_master", **dict(zip(columns, company)))
            for company in companies
        ],
    ) == [
        ("F", "Top", 2, 1100, 2200),
        ("G", "Top", 1, 1100, 2200),
        ("H", "H", 0, 0, 0),
        ("X", None, None, 1100, None),
        ("Y", None, None, 0, None),
    ]


def test_pack_sizes_are_compared_only_with_previous_day(result_of):
    snapshots = [
        ("A", 3, 1),
        ("A", 1, 6),
        ("A", 0, 5),
        ("A", 0, 8),
        ("B", 1, 6),
        ("C", 0, 6),
    ]
    assert result_of(
        products.pack_size_changes,
        "item change_type old_per_cs new_per_cs",
        item_location_snapshot=[
            row("item_location_snapshot", item=item, snapshot_dt=TODAY - age * DAY)
            | {"quantity_per_cs": Decimal(size)}
            for item, age, size in [*snapshots, ("D", 1, 6), ("D", 0, 6)]
        ],
    ) == [("A", "changed", 6, 8), ("B", "removed", 6, None), ("C", "added", None, 6)]


def test_vendor_ranking_leaves_gaps_after_ties(result_of):
    vendor_by_po = {"RS1": 1, "RS2": 1, "RS3": 2, "RS4": 3, "RS5": None}
    log_rows = [make_receipt_row(control_number=po) for po in vendor_by_po]
    assert result_of(
        vendors.vendor_damage_scorecard,
        "vendor_key po_count damage_cost damage_rate cost_rank",
        tran_log=[*log_rows, make_log_row(), make_log_row(control_number="RS3")],
        po_headers=orders(**vendor_by_po),
    ) == [(1, 2, 1100, 0.5, 1), (2, 1, 1100, 1, 1), (3, 1, 0, 0, 3)]


def test_claims_ignore_duplicate_lines_and_non_positive_prices(result_of):
    po_lines = [row("po_lines", ordered_qty=5)] * 2
    po_lines += [
        row("po_lines", ordered_qty=None, unit_cost=Decimal(cost))
        for cost in (-1, 0, 120)
    ]
    assert result_of(
        vendors.vendor_damage_claims,
        "item_number damaged_units claimed_units claim_amount",
        tran_log=[
            make_log_row(),
            make_log_row(),
            make_log_row(tran_log_id=2, item_number="B"),
        ],
        po_lines=po_lines,
    ) == [("A", 11, 5, 500), ("B", 11, None, None)]


def test_deal_includes_start_date_and_excludes_end_date(result_of):
    deal = row("deals", dh_deal_start_date=TODAY - DAY, dh_deal_end_date=TODAY)
    assert result_of(
        vendors.rebate_covered_damage,
        "covered_rows uncovered_rows covered_cost uncovered_cost",
        tran_log=[make_log_row(CLOCK - age * DAY, tran_qty=2**age) for age in range(3)],
        deals=[deal, deal, row("deals", supplier_site_number="042")],
    ) == [(1, 2, 200, 500)]


def test_streak_requires_three_consecutive_days(result_of):
    assert result_of(
        vendors.repeat_damage_streaks,
        "first_day last_day streak_days damage_rows",
        tran_log=[make_log_row(CLOCK - age * DAY) for age in (0, 1, 1, 2, 4, 5)],
    ) == [(TODAY - 2 * DAY, TODAY, 3, 4)]


def test_damaged_units_count_as_delivered(result_of):
    received_units = {"A": 488, "B": 489, "C": 490, "E": 1}
    log_rows = [
        make_receipt_row(item_number=item, tran_qty=units)
        for item, units in received_units.items()
    ]
    assert result_of(
        vendors.po_receipt_reconciliation,
        "item_number status",
        tran_log=log_rows + [make_log_row(item_number=item) for item in received_units],
        po_lines=priced("ABCD"),
    ) == list(
        zip("ABCDE", ["short", "complete", "over", "not_received", "not_ordered"])
    )


def test_vendors_are_grouped_transitively_by_shared_enabled_items(result_of):
    vendor_items = [("10", "A"), ("2", "A"), ("2", "B"), ("3", "B"), ("4", "C")]
    enabled_rows = [
        row("item_location_vendor", vendor_number=v, product_part_number=i)
        for v, i in vendor_items
    ]
    disabled_row = enabled_rows[0] | {
        "vendor_number": "4",
        "product_vendor_location_disabled_flag": "true",
    }
    assert result_of(
        vendors.shared_supply_groups,
        "vendor_number group_id group_vendors group_items",
        item_location_vendor=[*enabled_rows, disabled_row],
    ) == [("10", "10", 3, 2), ("2", "10", 3, 2), ("3", "10", 3, 2), ("4", "4", 1, 1)]
