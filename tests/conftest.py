"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from deedflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="deedflow-tests-")
    session = build_session(
        "local[8]",
        "deedflow-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.deedflow.warehouse": f"{folder}/warehouse",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, named by TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def warehouse() -> str:
    """A fresh warehouse folder for one test."""
    return tempfile.mkdtemp(prefix="deedflow-warehouse-")
