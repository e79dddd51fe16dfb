from __future__ import annotations

import logging
import os

import pytest

from doorpulse.operators.joins import HOT_KEY_THRESHOLD_CONF
from doorpulse.session import build_session, session_settings
from doorpulse.sources.warehouse import Warehouse
from tests.fleet import make_edge_case_fleet, write_tables


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # Use a time zone with DST transitions, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[4, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_fleet())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def reports(caplog):
    """Capture job logs at INFO level and above."""
    caplog.set_level(logging.INFO, "doorpulse")
    return caplog


@pytest.fixture
def at_scale(spark):
    """Exercise large-input code paths on small data by disabling auto-broadcast and lowering the hot key threshold."""
    with session_settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_THRESHOLD_CONF: "20"},
    ):
        yield
