"""Shared fixtures: the Spark session, the supplied datasets, and temporary directories for test tables."""

import os
from functools import cache
from pathlib import Path

import pytest

from tests.support import LakeHarness
from vulnlake.cli import discover_jobs
from vulnlake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared SparkSession. The time zone is deliberately far from UTC to catch time-zone-dependent results."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def supplied(spark, data_root, tmp_path_factory):
    """Harness for the supplied sf0.01 tables. Jobs share one output directory so they can read each other's results."""
    return LakeHarness(spark, data_root / "sf0.01", tmp_path_factory.mktemp("supplied"))


@pytest.fixture(scope="session")
def result(supplied):
    """Return a function that runs a job on the supplied tables and caches its pandas result for the test session."""
    return cache(
        lambda job_name: supplied.run(discover_jobs()[job_name]).toArrow().to_pandas()
    )


@pytest.fixture
def lake(spark, tmp_path):
    """Harness with empty data and output directories."""
    (tmp_path / "data").mkdir()
    return LakeHarness(spark, tmp_path / "data", tmp_path / "output")
