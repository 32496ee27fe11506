"""Shared fixtures: one local Spark session and the season folders under test.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` season folders is
read from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("podium-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="podium-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def season():
    """The small-scale season folder used for cross-engine checks."""
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tiny_season():
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture()
def scratch():
    """A fresh scratch folder for one test."""
    return tempfile.mkdtemp(prefix="podium-test-")
