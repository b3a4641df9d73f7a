"""Shared fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest

from dipscope.scale.pinning import BROADCAST_BYTES_SETTING, TASK_ROWS_SETTING
from dipscope.session import build_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scaled_out(spark):
    """Return a session that treats every table as large, to exercise cluster-scale query plans."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    session.conf.set(TASK_ROWS_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(params=["spark", "scaled_out"])
def either_session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(odd_dir, tmp_path_factory):
    return write_empty_tables(odd_dir, tmp_path_factory.mktemp("empty"))
