"""Shared fixtures: one local Spark session and the folders of the test tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from orderlake.session import RECOMMENDED_CONF
from table_checks import data_dir


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="orderlake-tests-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("orderlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return data_dir("sf0.01")
