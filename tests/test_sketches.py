"""Test that sketch estimates match exact results within their documented error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from dockwatch.definitions import load_sql_definition
from dockwatch.reports import sketches
from tests.support import run_duckdb_sql

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(params=["large", "messy", "empty"])
def source_dir(request, data_root, messy_dir, empty_dir):
    source_dirs = {
        "large": str(data_root / "sf0.1"),
        "messy": messy_dir,
        "empty": empty_dir,
    }
    return source_dirs[request.param]


def test_approx_distinct_counts_are_within_error_bounds(spark, source_dir):
    exact_sql = f"""
        WITH findings AS (
            SELECT *, start_tran_date_time::DATE AS day FROM ({load_sql_definition("priced_findings")})
        )
        SELECT wh_id, days.day, count(*), count(DISTINCT po_number), count(DISTINCT item_number)
        FROM (SELECT DISTINCT wh_id, day FROM findings) days
        JOIN findings USING (wh_id)
        WHERE days.day - findings.day BETWEEN 0 AND 6
        GROUP BY ALL
    """
    expected_rows = sorted(run_duckdb_sql(source_dir, exact_sql).fetchall())
    approx_rows = sorted(sketches.approx_damage_reach(spark, source_dir).collect())
    assert [row[:3] for row in approx_rows] == [row[:3] for row in expected_rows]
    for approx_row, expected_row in zip(approx_rows, expected_rows):
        for estimate, count in zip(approx_row[3:], expected_row[3:]):
            assert estimate >= 1
            assert abs(estimate - count) <= 2 + 0.05 * count


def test_approx_quantiles_are_within_error_bounds(spark, source_dir):
    costs_by_site = defaultdict(list)
    exact_sql = f"SELECT wh_id, cost::DOUBLE FROM ({load_sql_definition('priced_incidents')}) ORDER BY cost"
    for site, cost in run_duckdb_sql(source_dir, exact_sql).fetchall():
        if cost is not None:
            costs_by_site[site].append(cost)
    approx_rows = sketches.approx_incident_cost_quantiles(spark, source_dir).collect()
    assert sorted(row[:2] for row in approx_rows) == sorted(
        (s, len(c)) for s, c in costs_by_site.items()
    )
    for site, count, *estimates in approx_rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert (
                costs_by_site[site][min_rank - 1]
                <= estimate
                <= costs_by_site[site][max_rank - 1]
            )


@pytest.mark.parametrize("share", [0.002, 0.02])
def test_approx_frequent_items_are_within_error_bounds(spark, source_dir, share):
    exact_sql = "SELECT item_number FROM tran_log WHERE tran_type = '183' AND item_number IS NOT NULL"
    exact_counts = Counter(
        item for (item,) in run_duckdb_sql(source_dir, exact_sql).fetchall()
    )
    total = exact_counts.total()
    approx_rows = sketches.approx_frequent_damaged_items(
        spark, source_dir, share=share
    ).collect()
    frequent_items = {
        item for item, count in exact_counts.items() if count >= share * total
    }
    assert frequent_items <= {row.item_number for row in approx_rows}
    for item, estimate, total_rows in approx_rows:
        assert total_rows == total
        assert exact_counts[item] >= share / 2 * total
        assert abs(estimate - exact_counts[item]) <= share / 4 * total
