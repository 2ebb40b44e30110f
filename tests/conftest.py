from __future__ import annotations

import pytest

from courtmart.session import build_session
from courtmart.storage.tables import Area
from tests.roughening import empty, roughen
from tests.support import Sample, get_test_data_path


def pytest_addoption(parser):
    choices = "rough (sf0.01 with odd rows added), empty, or a folder under TEST_DATA_DIR such as sf0.1"
    parser.addoption(
        "--sample", default="rough", help=f"the tables to compare queries on: {choices}"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession with a large UTC offset to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "6g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample(request, tmp_path_factory) -> Sample:
    """Return the landed tables used as input for all query comparison tests."""
    name = request.config.getoption("--sample", "rough")
    if builder := {"rough": roughen, "empty": empty}.get(name):
        return Sample(
            builder(get_test_data_path("sf0.01"), tmp_path_factory.mktemp(name))
        )
    return Sample(get_test_data_path(name))


@pytest.fixture(scope="session")
def small() -> Sample:
    return Sample(get_test_data_path("sf0.001"))


@pytest.fixture
def area(spark, tmp_path) -> Area:
    return Area(spark, str(tmp_path / "area"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values, and restore the originals on teardown."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)
