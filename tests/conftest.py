"""Shared fixtures for the Spark session, an empty warehouse and the sample data."""

import os

import pytest

from starloom.session import build_session
from starloom.sources.warehouse import ParquetWarehouse


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR to compare jobs on",
    )


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to expose any time zone dependence.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Allow a task retry, as on a cluster, so tests can fail the first attempt.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir(request):
    return _get_sample_path(request.config.getoption("--sample"))


@pytest.fixture(scope="session")
def larger_sample_dir():
    return _get_sample_path("sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path):
    return ParquetWarehouse(spark, str(tmp_path / "warehouse"))
