"""Shared fixtures: one local Spark session and the folder of generated test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the environment
variable ``TEST_DATA_DIR``; there is no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("spindle-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        folder = tempfile.mkdtemp(prefix="spindle-tests-")
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_root("sf0.001")


@pytest.fixture
def scratch() -> str:
    """A fresh folder for files one test writes."""
    return tempfile.mkdtemp(prefix="spindle-test-")
