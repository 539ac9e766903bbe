"""Shared fixtures for the Spark session and input directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from carelane.operators.hot_keys import HOT_ROWS_SETTING
from carelane.session import build_session
from carelane.sources.warehouse import Warehouse
from tests.awkward_data import generate_edge_case_files, generate_edge_case_tables
from tests.helpers import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with daylight saving to check that no result depends on the session time zone.
        "spark.sql.session.timeZone": "Europe/London",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    tables = generate_edge_case_tables(seed=1) | {
        "extract_files": generate_edge_case_files(seed=1)
    }
    return write_inputs(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def low_hot_limit(spark):
    """Lower the hot-key threshold to 20 rows so that small tables exercise skew handling."""
    spark.conf.set(HOT_ROWS_SETTING, "20")
    yield
    spark.conf.unset(HOT_ROWS_SETTING)
