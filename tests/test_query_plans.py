"""Tests for the physical plan properties that determine query scalability."""

from __future__ import annotations

import re
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id

from dockwatch.audits.lookups import lookup_key_conflicts
from dockwatch.checkpoints import checkpoint
from dockwatch.jobs.landing import tran_log_landing
from dockwatch.operators import joins
from dockwatch.plans.alerts import damage_alerts, damage_lines
from dockwatch.plans.costs import latest_unit_costs
from dockwatch.plans.events import damage_events, receipt_lines
from dockwatch.plans.products import product_dim
from dockwatch.reports.items import top_damaged_items
from dockwatch.storage.tables import StoredTable
from tests.samples import make_log_row, write_single_incident_sources, row
from tests.support import configured, get_physical_plan, rows_of


def find_log_scans(df):
    scan_pattern = r"Location: [^\n]*tran_log.parquet.*?ReadSchema: [^\n]*"
    return re.findall(scan_pattern, get_physical_plan(df), re.DOTALL)


def count_shuffles_with_column(column, *dfs):
    exchange_pattern = rf"\(\d+\) Exchange\nInput [^\n]*\b{column}#"
    return sum(len(re.findall(exchange_pattern, get_physical_plan(df))) for df in dfs)


def test_alerts_scan_log_once_with_predicate_pushdown(spark, sample_dir):
    [scan] = find_log_scans(damage_alerts(spark, sample_dir))
    assert "GreaterThanOrEqual(start_tran_date_time,2024-03-19T14:00)" in scan
    assert "EqualTo(tran_type,183)" in scan
    assert "StringContains(control_number,RS)" in scan
    assert "loaded_ts" not in scan and "tran_log_id" not in scan


def test_alert_shuffle_count_is_bounded_with_low_broadcast_threshold(spark, data_root):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        plan = get_physical_plan(damage_alerts(spark, str(data_root / "sf0.1")))
    assert len(re.findall(r"\(\d+\) BroadcastExchange", plan)) == 5
    assert len(re.findall(r"\(\d+\) Exchange", plan)) <= 15


def test_receipt_lines_scan_log_once(spark, sample_dir):
    assert len(find_log_scans(receipt_lines(spark, sample_dir))) == 1


@pytest.mark.parametrize("query", [latest_unit_costs, top_damaged_items])
def test_rank_filters_apply_before_the_shuffle(spark, sample_dir, query):
    plan = get_physical_plan(query(spark, sample_dir))
    assert re.search(r"WindowGroupLimit\n.*\nArguments: .*Partial", plan)


@pytest.mark.parametrize("query", [damage_lines, damage_events, receipt_lines])
def test_lookups_are_not_broadcast_when_auto_broadcast_is_disabled(
    spark, sample_dir, query
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in get_physical_plan(query(spark, sample_dir))


def test_landing_only_scans_filters_and_projects_before_the_shuffle(
    spark, tmp_path, state_dir
):
    source_dir = write_single_incident_sources(
        tmp_path, tran_log=[make_log_row(), make_log_row(tran_log_id=2, wh_id=None)] * 2
    )
    with mock.patch.object(StoredTable, "append_unseen") as mock_append:
        tran_log_landing(spark, source_dir, state_dir)
    landed_df, rejected_df = (call.args[0] for call in mock_append.call_args_list)
    for df in (landed_df, rejected_df):
        operators = re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)
        assert operators.count("Scan") == operators.count("Exchange") == 1
        assert set(operators[: operators.index("Exchange")]) <= {
            "Scan",
            "Filter",
            "Project",
        }
        assert df.count() == 1


def test_product_dim_splits_skewed_item_across_partitions(spark, tmp_path):
    source_dir = write_single_incident_sources(
        tmp_path,
        product_master=[row("product_master", product_key=n) for n in range(60)],
        item_uom=[row("item_uom", length=float(n)) for n in range(60)],
    )
    with mock.patch.object(joins, "BLOCK_ROWS", 10):
        products_df = product_dim(spark, source_dir)
    records = rows_of(products_df.select("product_key", "length", spark_partition_id()))
    assert [record[:2] for record in records] == [
        (a, b) for a in range(60) for b in range(60)
    ]
    assert max(Counter(record[2] for record in records).values()) < len(records) / 2


def test_master_records_are_shuffled_only_for_deduplication_and_joins(
    like_a_cluster, tmp_path
):
    with mock.patch(
        "dockwatch.plans.products.checkpoint", wraps=checkpoint
    ) as mock_checkpoint:
        products_df = product_dim(
            like_a_cluster, write_single_incident_sources(tmp_path)
        )
    checkpoint_inputs = [
        call.args[0].alias("unexecuted") for call in mock_checkpoint.call_args_list
    ]
    assert (
        count_shuffles_with_column("product_name", *checkpoint_inputs, products_df) == 3
    )


def test_product_conflicts_are_counted_in_one_shuffle(spark, sample_dir):
    assert (
        count_shuffles_with_column(
            "item_number", lookup_key_conflicts(spark, sample_dir)
        )
        == 1
    )
