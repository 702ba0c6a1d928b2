"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from riskloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", overrides)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def data_dir(tmp_path) -> str:
    (tmp_path / "in").mkdir()
    return str(tmp_path / "in")


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
