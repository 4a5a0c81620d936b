"""Shared fixtures: one local Spark session and the snapshot folders.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 snapshots.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from shoplake.session import LAKE_ROOT_SETTING, RECOMMENDED_SETTINGS, checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("shoplake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
    )
    for k, v in RECOMMENDED_SETTINGS.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not checkpoint_dir(session):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    if not session.conf.get(LAKE_ROOT_SETTING, None):
        session.conf.set(LAKE_ROOT_SETTING, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lake")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture()
def lake(tmp_path) -> str:
    return str(tmp_path / "lake")
