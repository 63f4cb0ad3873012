"""Shared fixtures. ``TEST_DATA_DIR`` is the directory containing ``sf0.001``, ``sf0.01`` and ``sf0.1``."""

import os
import uuid

import pytest

from kerbflow.session import build_session
from tests.awkward import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A fractional-hour UTC offset exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("kerbflow tests", options)
    yield session
    session.stop()


def get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def database() -> str:
    return f"test_{uuid.uuid4().hex}"
