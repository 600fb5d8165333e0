"""Shared Spark session and data folders for the tests.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import os
import pathlib
import tempfile
import time

import pytest
from pyspark.sql import SparkSession

# Spark hands zoned timestamps to Python in the process's local zone.
os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sensorslots-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("sensorslots-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture
def scratch() -> pathlib.Path:
    """A new, empty folder for one test; nothing is removed afterwards."""
    return pathlib.Path(tempfile.mkdtemp(prefix="sensorslots-test-"))
