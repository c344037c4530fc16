"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from claimlens.session import changed_settings, start_session
from claimlens.sources import schemas
from tests import odd_data
from tests.support import LARGE_INPUT_CONF, add_parquet_file


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the generated data at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def larger_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    odd_data.write(data_root / "sf0.001", data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in schemas.TABLES:
        add_parquet_file(data_dir, table_name, [])
    return str(data_dir)


@pytest.fixture
def as_if_large(spark):
    with changed_settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request, spark):
    with changed_settings(spark, LARGE_INPUT_CONF if request.param == "large" else {}):
        yield
