"""Shared fixtures: one local Spark session and a small purchase table."""

from __future__ import annotations

import os

import pytest
from purchase_rows import EDGE_ROWS, make_purchases
from pyspark.sql import SparkSession

from tillroll.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[4]",
        app_name="tillroll-tests",
        shuffle_partitions=4,
        extra={"spark.ui.showConsoleProgress": "false", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(params=["UTC", "America/New_York"])
def time_zone(spark, request):
    """Runs a test in two time zones; results must not depend on the session's."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.fixture()
def edge(spark):
    return make_purchases(spark, EDGE_ROWS)
