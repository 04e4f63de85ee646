"""Fixtures for the shared Spark session and the test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallyhouse.session import build_session
from tests.helpers import settings
from tests.hostile import generate_adversarial_rows, write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("hostile"), generate_adversarial_rows())


@pytest.fixture(scope="session", params=["data_dir", "hostile_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the sample dataset and the synthetic adversarial dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small tables span several tasks, as large ones would."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield
