"""Shared fixtures."""

import os
from pathlib import Path

import pytest

from tarmac.runtime.session import build_session
from tests.support import side_by_side


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    return side_by_side.run(pyfuncitem)


@pytest.fixture(scope="session")
def spark():
    """Create a session in a non-UTC time zone to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        # Tests run many plans over few rows, so use small memory pages and the C1 JIT compiler.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def supplied(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(params=["supplied", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrise a test over the three data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configured(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def configure(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield configure
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def fixed_plans(configured):
    """Disable AQE and automatic broadcast joins so plans over small tables show every shuffle."""
    configured(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
