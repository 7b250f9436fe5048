"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the generated datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from claimyard.operators.lookup import BROADCAST_LIMIT_SETTING
from claimyard.session import build_session
from claimyard.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_copy


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--data-set",
        help="compare the queries on this subfolder of TEST_DATA_DIR, such as sf0.01,"
        " instead of on the smallest one with awkward rows added",
    )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {"spark.driver.memory": "4g", "spark.ui.showConsoleProgress": "false"}
    session = build_session(8, settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request: pytest.FixtureRequest, data_root: Path, tmp_path_factory) -> str:
    if dataset := request.config.getoption("--data-set", None):
        return str(data_root / dataset)
    return write_edge_case_copy(
        data_root / "sf0.001", tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure) -> None:
    """Disable size-based broadcast joins for one test."""
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
