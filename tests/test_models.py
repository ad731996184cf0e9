"""Test the models against holdout data, brute-force calculations and degenerate inputs."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from dockwatch import DEFAULTS, Sources
from dockwatch.definitions import load_sql_definition
from dockwatch.models.clusters import cluster_profiles, vendor_damage_clusters
from dockwatch.models.costs import estimated_damage_alerts, missing_cost_estimate
from dockwatch.models.factors import fit_factors, site_vendor_damage_factors
from dockwatch.models.forecast import site_damage_forecast
from dockwatch.models.miskeys import miskeyed_quantity_scores
from dockwatch.models.risk import receipt_damage_risk
from dockwatch.plans.events import build_delivery_lines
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
from tests.support import assert_same_rows, create_df, rows_of, run_duckdb_sql

MARCH = datetime(2024, 3, 1)
LINE_KEY = ["wh_id", "po_number", "item_number"]
MODELS = [
    site_vendor_damage_factors,
    receipt_damage_risk,
    missing_cost_estimate,
    estimated_damage_alerts,
    vendor_damage_clusters,
    site_damage_forecast,
    miskeyed_quantity_scores,
]


def run_sql_definition(source_dir, name):
    return run_duckdb_sql(source_dir, load_sql_definition(name)).df()


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.__name__)
def test_empty_input_returns_no_rows(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []


def test_factors_match_between_join_and_literal_strategies(spark, messy_dir):
    lines_df = build_delivery_lines(Sources(spark, messy_dir), DEFAULTS).dropna()
    join_rows, literal_rows = (
        rows_of(fit_factors(lines_df, 3, site_limit)) for site_limit in (0, 100)
    )
    assert join_rows
    assert_same_rows(join_rows, literal_rows)


def test_risk_has_no_label_leakage_from_scored_lines(spark, tmp_path):
    tables = generate_edge_case_tables(seed=7)
    before_pdf = receipt_damage_risk(
        spark, write_sources(tmp_path / "before", tables)
    ).toPandas()
    scored_keys = set(before_pdf[LINE_KEY].itertuples(index=False, name=None))
    tables["tran_log"] = [
        entry
        for entry in tables["tran_log"]
        if entry["tran_type"] != "183"
        or (entry["wh_id"], entry["control_number"], entry["item_number"])
        not in scored_keys
    ]
    after_pdf = receipt_damage_risk(
        spark, write_sources(tmp_path / "after", tables)
    ).toPandas()
    merged_pdf = before_pdf.merge(after_pdf, on=LINE_KEY)
    assert merged_pdf.damaged_x.any() and not merged_pdf.damaged_y.any()
    assert merged_pdf.risk_x.between(0, 1).all() and merged_pdf.risk_x.nunique() > 1
    np.testing.assert_allclose(merged_pdf.risk_x, merged_pdf.risk_y, atol=1e-9)


def test_risk_without_history_is_one_half(spark, tmp_path):
    source_dir = write_single_incident_sources(
        tmp_path, tran_log=[make_log_row(tran_type="151")], product_master=[]
    )
    assert rows_of(receipt_damage_risk(spark, source_dir)) == [
        ("W1", "RS1", "A", False, 0.5)
    ]


def test_cost_estimates_outperform_median_baseline(spark, sample_dir):
    items_pdf = (
        missing_cost_estimate(spark, sample_dir)
        .toPandas()
        .set_index("product_part_number")
    )
    latest_costs = (
        run_sql_definition(sample_dir, "latest_unit_costs")
        .groupby("product_part_number")
        .unit_cost.max()
    )
    assert items_pdf.index.is_unique
    assert items_pdf.known_cost.equals(
        latest_costs[latest_costs > 0].reindex(items_pdf.index)
    )
    log_costs = np.log(items_pdf.known_cost)
    log_estimates = np.log(items_pdf.estimated_cost)
    assert np.isfinite(log_estimates).all()
    assert (log_costs - log_estimates).abs().mean() <= 0.3 * (
        log_costs - log_costs.median()
    ).abs().mean()


def test_cost_estimate_has_no_target_leakage(spark, tmp_path):
    costs = {str(number): Decimal(10 + number) for number in range(60)}
    source_dir = write_single_incident_sources(
        tmp_path,
        po_lines=[
            row("po_lines", product_part_number=n, unit_cost=c)
            for n, c in costs.items()
        ],
        product_master=[
            row("product_master", product_part_number=number, product_unit_cost=cost)
            for number, cost in costs.items()
        ],
    )
    before = dict(missing_cost_estimate(spark, source_dir).drop("known_cost").collect())
    outlier_overrides = {"document_order_dttm": CLOCK, "unit_cost": Decimal(10**9)}
    append_source_file(
        source_dir,
        "po_lines",
        [row("po_lines", product_part_number="7", **outlier_overrides)],
    )
    after = dict(missing_cost_estimate(spark, source_dir).drop("known_cost").collect())
    assert after["7"] == pytest.approx(before["7"], rel=1e-9)
    assert after != pytest.approx(before, rel=0.01)


def test_single_priced_item_yields_estimates_only_for_other_items(spark, tmp_path):
    master_rows = [
        row("product_master", product_part_number=item) for item in ("A", "B", None)
    ]
    estimates_df = missing_cost_estimate(
        spark, write_single_incident_sources(tmp_path, product_master=master_rows)
    )
    assert rows_of(estimates_df) == [
        ("A", 100.0, None),
        ("B", None, pytest.approx(100.0)),
    ]


def test_estimated_alerts_include_only_unpriced_incidents(spark, tmp_path):
    def make_damage_row(item, units, hours_ago=1):
        return make_log_row(
            CLOCK - timedelta(hours=hours_ago), item_number=item, tran_qty=units
        )

    source_dir = write_single_incident_sources(
        tmp_path,
        tran_log=[
            make_damage_row("A", 11),
            make_damage_row("B", 12),
            make_damage_row("C", 10),
            make_damage_row("B", 13, 25),
        ],
        product_master=[
            row("product_master", product_part_number=item) for item in "ABC"
        ],
    )
    alerts_df = estimated_damage_alerts(spark, source_dir)
    assert rows_of(alerts_df.select("item_number", "estimated_damage_cost")) == [
        ("B", 1200.0)
    ]


def test_estimated_alerts_include_items_missing_from_product_master(spark, tmp_path):
    log_rows = [
        make_log_row(item_number=item, tran_qty=5000)
        for item in ("unlisted", "unlisted, priced")
    ]
    po_lines = [
        row("po_lines"),
        row("po_lines", product_part_number="unlisted, priced"),
    ]
    alerts_df = estimated_damage_alerts(
        spark,
        write_single_incident_sources(tmp_path, tran_log=log_rows, po_lines=po_lines),
    )
    assert rows_of(alerts_df["item_number", "estimated_damage_cost"]) == [
        ("unlisted", 500_000.0)
    ]


def test_cost_estimates_stay_finite_on_messy_attributes(spark, messy_dir):
    estimates = missing_cost_estimate(spark, messy_dir).toPandas().estimated_cost
    assert np.isfinite(np.log(estimates)).all()


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_clusters_have_low_inertia_and_exact_centroid_distances(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    events_pdf = run_sql_definition(source_dir, "damage_events")
    counts_pdf = pd.crosstab(events_pdf.vendor_key, events_pdf.routing_code)
    counts_pdf = counts_pdf[counts_pdf.sum(axis=1) >= 20]
    result_pdf = (
        vendor_damage_clusters(spark, source_dir).toPandas().sort_values("vendor_key")
    )
    assert list(zip(result_pdf.vendor_key, result_pdf.damage_rows)) == list(
        counts_pdf.sum(axis=1).items()
    )
    profiles = counts_pdf.div(counts_pdf.sum(axis=1), axis=0).to_numpy()
    cluster_ids = result_pdf.cluster_id.to_numpy()
    assert set(cluster_ids) == set(range(min(4, len(profiles))))
    centroids = np.array(
        [
            profiles[cluster_ids == cluster_id].mean(axis=0)
            for cluster_id in np.unique(cluster_ids)
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == cluster_ids).all()
    np.testing.assert_allclose(result_pdf.distance, distances.min(axis=1), atol=1e-9)
    assert (result_pdf.distance**2).sum() <= 0.5 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("kinds", [1, 2])
def test_identical_profiles_share_a_cluster_even_if_other_clusters_are_empty(
    spark, kinds
):
    profiles = [[0.2, 0.3, 0.5], [0.6, 0.3, 0.1]]
    vendors = [(n % kinds, profiles[n % kinds]) for n in range(6)]
    clustered_df = cluster_profiles(
        create_df(spark, vendors, "kind int, profile array<double>"), 4
    )
    result_pdf = clustered_df.toPandas()
    assert (
        result_pdf.cluster_id.nunique()
        == len(set(zip(result_pdf.kind, result_pdf.cluster_id)))
        == kinds
    )
    assert result_pdf.distance.max() < 1e-12


def test_forecast_outperforms_site_mean_baseline(spark, data_root):
    source_dir = str(data_root / "sf0.1")
    events_pdf = run_sql_definition(source_dir, "damage_events")
    event_time = events_pdf.start_tran_date_time
    actual_counts = events_pdf.groupby(["wh_id", event_time.dt.date]).size()
    site_means = (
        events_pdf[(event_time >= datetime(2024, 1, 1)) & (event_time < MARCH)]
        .groupby("wh_id")
        .size()
        / 60
    )
    result_pdf = site_damage_forecast(spark, source_dir).toPandas()
    site_dates = list(zip(result_pdf.wh_id, result_pdf.forecast_date))
    assert (
        len(set(site_dates))
        == len(site_dates)
        == 14 * events_pdf[event_time < MARCH].wh_id.nunique()
    )
    assert list(result_pdf.actual_rows) == [
        actual_counts.get(site_date, 0) for site_date in site_dates
    ]
    squared_error = ((result_pdf.forecast_rows - result_pdf.actual_rows) ** 2).sum()
    assert (
        squared_error
        < (
            (result_pdf.wh_id.map(site_means).fillna(0) - result_pdf.actual_rows) ** 2
        ).sum()
    )


def test_forecast_ignores_events_after_training_period(spark, tmp_path):
    source_dir = write_single_incident_sources(
        tmp_path, tran_log=[make_log_row(MARCH - timedelta(seconds=1))] * 56
    )
    before_pdf = (
        site_damage_forecast(spark, source_dir).toPandas().sort_values("forecast_date")
    )
    append_source_file(
        source_dir, "tran_log", [make_log_row(MARCH, tran_log_id=2)] * 500
    )
    after_pdf = (
        site_damage_forecast(spark, source_dir).toPandas().sort_values("forecast_date")
    )
    assert list(after_pdf.actual_rows) == [500] + [0] * 13
    assert list(after_pdf.forecast_rows) == list(before_pdf.forecast_rows)
    assert list(after_pdf.forecast_rows) == pytest.approx(([0] * 6 + [56]) * 2)


def test_forecast_trains_on_full_history(spark, tmp_path):
    age_days_by_site = {"W1": 56, "W2": 504}
    log_rows = [
        make_log_row(MARCH - timedelta(days=age), wh_id=site)
        for site, age in age_days_by_site.items()
    ]
    warehouse_rows = [row("warehouses", wh_id=site) for site in age_days_by_site]
    source_dir = write_single_incident_sources(
        tmp_path, tran_log=log_rows * 60, warehouses=warehouse_rows
    )
    # The two dates have weights 0.5 and 0.1, so the 60 daily rows are split 5:1 between the sites.
    forecast = rows_of(
        site_damage_forecast(spark, source_dir, days=1)["wh_id", "forecast_rows"]
    )
    assert forecast == [("W1", pytest.approx(50)), ("W2", pytest.approx(10))]


def test_injected_data_entry_errors_are_flagged_and_classified(spark, tmp_path):
    # Synthetic quantities near 5, followed by injected data entry errors. A case holds 24 units.
    rng = random.Random(1)
    baseline_quantities = [0, -5, *[rng.randint(3, 8) for _ in range(200)]]
    injected_errors = {
        55: ("extra_digit", 5),
        120: ("units_booked_as_cases", 5),
        99999: ("stray_entry", 5),
    }
    # The 55-unit row is a separate incident; the other errors are in one that is high-cost regardless.
    log_rows = [
        make_log_row(
            CLOCK if units == 55 else AN_HOUR_AGO, tran_log_id=log_id, tran_qty=units
        )
        for log_id, units in enumerate([*baseline_quantities, *injected_errors])
    ]
    source_dir = write_single_incident_sources(
        tmp_path,
        tran_log=log_rows * 2,
        item_location_snapshot=[
            row("item_location_snapshot", quantity_per_cs=Decimal(24))
        ],
    )
    scores = miskeyed_quantity_scores(spark, source_dir).collect()
    flagged = [score for score in scores if score.miskey_score > 0.5]
    assert len(scores) == len(baseline_quantities) + len(injected_errors)
    assert {
        s.tran_qty: (s.likely_slip, s.suggested_qty) for s in flagged
    } == injected_errors
    assert [score.tran_qty for score in scores if score.false_alert] == [55]


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_all_damage_events_are_scored_and_few_are_flagged(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    events_pdf = run_sql_definition(source_dir, "damage_events")
    scores_pdf = miskeyed_quantity_scores(spark, source_dir).toPandas()
    assert sorted(scores_pdf.tran_log_id) == sorted(set(events_pdf.tran_log_id))
    assert scores_pdf.miskey_score.between(0, 1).all()
    assert (scores_pdf.miskey_score > 0.5).mean() < 0.01
