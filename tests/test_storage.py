from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit

from dockwatch.folders import Folder, get_shared_folder, get_state_folder
from dockwatch.sources.schemas import LONG, TEXT, columns
from dockwatch.storage import tables
from dockwatch.storage.tables import UpsertTable, StateTable, StoredTable
from tests.support import SimulatedCrash, create_df, rows_of, stopping_after

SCHEMA = columns(key=TEXT, value=LONG)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, rows, "key string, value long")


@pytest.fixture
def table(spark, state_dir):
    return StoredTable(Folder(spark, state_dir), SCHEMA)


def test_unwritten_table_returns_empty_df_with_schema(table):
    assert table.read().schema == SCHEMA
    assert rows_of(table.read()) == []


def test_append_resolves_columns_by_name_and_preserves_read_snapshots(table, pairs):
    table.append(pairs(("a", 1)))
    snapshot_df = table.read()
    assert (
        table.append(pairs(("b", 2), ("b", 2)).select("value", "key", lit("extra")))
        == 2
    )
    assert rows_of(snapshot_df) == [("a", 1)]
    assert rows_of(table.read()) == [("a", 1), ("b", 2), ("b", 2)]


def test_append_is_idempotent_per_label_without_prefix_collisions(table, pairs):
    for label in ("feed-1", "feed-10", "feed-1", "feeder"):
        table.append(pairs((label, 1)), label)
    assert rows_of(table.read_labelled("feed-1")) == [("feed-1", 1)]
    assert rows_of(table.read_labelled("feed")) == [("feed-1", 1), ("feed-10", 1)]


def test_uncommitted_write_is_invisible_to_table_and_parquet_readers(
    spark, table, pairs
):
    table.append(pairs(("old", 1)))
    with stopping_after(0), pytest.raises(SimulatedCrash):
        table.append(pairs(("new", 2)))
    with stopping_after(0), pytest.raises(SimulatedCrash):
        table.rewrite(lambda _: pairs(("new", 2)))
    assert rows_of(table.read()) == [("old", 1)]
    assert spark.read.parquet(table.folder.path).count() == 1


def test_rewrite_keeps_previous_snapshot_readable(table, pairs):
    table.append(pairs(("old", 1)))
    snapshot_df = table.read()
    table.rewrite(lambda df: df.withColumn("value", col("value") + 1))
    assert (rows_of(snapshot_df), rows_of(table.read())) == ([("old", 1)], [("old", 2)])


def test_slower_concurrent_write_fails_instead_of_duplicating_key(table, pairs):
    concurrent_writer = StoredTable(table.folder, SCHEMA)
    original_read = table.read

    def read_with_concurrent_write():
        snapshot_df = original_read()
        concurrent_writer.append_unseen(pairs(("a", 1)), ["key"], "faster")
        return snapshot_df

    with (
        mock.patch.object(table, "read", read_with_concurrent_write),
        pytest.raises(FileExistsError),
    ):
        table.append_unseen(pairs(("a", 2), ("b", 2)), ["key"], "slower")
    table.append_unseen(pairs(("a", 2), ("b", 2)), ["key"], "slower")
    assert rows_of(table.read()) == [("a", 1), ("b", 2)]


def test_empty_write_creates_no_batch_directory(table, pairs):
    table.append(pairs(("a", 1)))
    assert (
        table.append(pairs())
        == table.append_unseen(pairs(("a", 2)), ["key"], "again")
        == 0
    )
    assert [path.name for path in Path(table.folder.path).iterdir()] == ["batch=1"]


@pytest.mark.parametrize("partition_by", [(), ("key",)])
def test_compaction_bounds_live_batches_and_preserves_rows(
    spark, state_dir, pairs, partition_by
):
    table = StoredTable(Folder(spark, state_dir), SCHEMA, partition_by)
    expected = [("a", value) for value in range(1, 8)]
    with mock.patch.object(tables, "FOLD_BATCHES", 2):
        for pair in expected:
            table.append(pairs(pair), f"arrival-{pair[1]}")
        assert [batch.span for batch in table.live_batches()] == [4, 2, 1]
        assert (
            rows_of(table.read()) == rows_of(table.read_labelled("arrival")) == expected
        )
        assert rows_of(table.read_before("arrival-6")) == expected[:5]
        assert rows_of(table.rows_of(table.live_batches(after=3))) == expected[3:]
        assert spark.read.parquet(state_dir).count() == 7

        table.rewrite(lambda df: df.filter("value = 7"))
        table.rewrite(lambda df: df)
        table.append(pairs(("a", 8)))
        assert len(table.live_batches()) == 1
        assert (
            rows_of(table.read())
            == rows_of(spark.sql(table.as_sql()))
            == [("a", 7), ("a", 8)]
        )


def test_append_avoids_listing_all_batches(table, pairs):
    for batch_number in range(1, 3001):
        Path(
            table.folder.path, f"batch={batch_number}", f"label=arrival-{batch_number}"
        ).mkdir(parents=True)
    with (
        mock.patch.object(
            Folder, "glob", autospec=True, side_effect=Folder.glob
        ) as glob_spy,
        mock.patch.object(
            Folder, "holds", autospec=True, side_effect=Folder.holds
        ) as holds_spy,
    ):
        assert table.append(pairs(("a", 1)), "arrival-3000") == 0
        assert table.append(pairs(("a", 1)), "arrival-3001") == 1
    assert table.newest_number() == 3001
    assert glob_spy.call_count + holds_spy.call_count < 100
    assert not any("batch=*" in call.args[1] for call in glob_spy.call_args_list)


def test_upsert_table_replaces_all_rows_for_key_and_compacts_batches(
    spark, state_dir, pairs
):
    upsert_table = UpsertTable(Folder(spark, state_dir), SCHEMA, ["key"])
    with mock.patch.object(tables, "MAX_LIVE_BATCHES", 3):
        upsert_table.append(pairs(("a", 1), ("a", 2), ("b", 1), ("b", 2)))
        for value in (3, 4, 5):
            upsert_table.append(pairs(("a", value)), f"update-{value}")
    upsert_table.append(pairs(("a", 3)), "update-3")
    assert rows_of(upsert_table.read()) == [("a", 5), ("b", 1), ("b", 2)]
    assert len(upsert_table.live_batches()) == 2


def test_state_table_expires_rows_and_skips_compaction_on_replay(
    spark, state_dir, pairs
):
    state_table = StateTable(Folder(spark, state_dir), SCHEMA, retain=col("value") > 1)
    with mock.patch.object(tables, "MAX_LIVE_BATCHES", 2):
        for value in (1, 2, 3, 3):
            state_table.append(pairs(("a", value)), f"arrival-{value}")
    assert rows_of(state_table.read_touched_by("arrival-3", ["key"])) == [
        ("a", 2),
        ("a", 3),
    ]


def test_default_state_folders_are_unique_and_under_shared_folder(spark):
    first = get_state_folder(spark, None)
    second = get_state_folder(spark, None)
    assert first.path != second.path
    assert Path(first.path).parent == Path(get_shared_folder(spark))


def test_cluster_without_shared_folder_raises():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
