from __future__ import annotations

import os
from pathlib import Path

import pytest

from dockwatch import build_session
from tests.samples import (
    generate_edge_case_tables,
    write_single_incident_sources,
    write_sources,
)
from tests.support import configured, rows_of


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def like_a_cluster(spark):
    """Disable auto-broadcast and partition coalescing to mimic large inputs, in a DST time zone."""
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.session.timeZone": "America/New_York",
        },
    ):
        yield spark


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("messy"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def state_dir(tmp_path) -> str:
    return str(tmp_path / "state")


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a helper that queries the base rows, with table overrides, and collects given columns."""

    def run_query(query, columns, **table_overrides):
        return rows_of(
            query(
                spark, write_single_incident_sources(tmp_path, **table_overrides)
            ).select(columns.split())
        )

    return run_query
