"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB comparer."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.oracle import frames_equal, run_duckdb


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    from mercato.session import build_session

    spark = build_session("local[4]", app_name="mercato-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    })
    spark.sparkContext.setLogLevel("ERROR")
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mercato-ckpt-", dir="/tmp"))
    yield spark


@pytest.fixture(scope="session")
def work_dir():
    return tempfile.mkdtemp(prefix="mercato-test-", dir="/tmp")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def tiny() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def lake(spark, odd):
    from mercato.plans.lake import Lake
    return Lake(spark, odd, tempfile.mkdtemp(prefix="mercato-lake-", dir="/tmp"))


__all__ = ["frames_equal", "run_duckdb"]
