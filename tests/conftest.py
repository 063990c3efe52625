import os
from pathlib import Path

import pytest

from latecast.session import build_session
from latecast.sources.store import TableStore
from tests import odd_tables
from tests.support import LARGE_DATA_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return odd_tables.write_all(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def bare_dir(spark, tmp_path_factory) -> str:
    return odd_tables.write_minimal_tables(tmp_path_factory.mktemp("bare"))


@pytest.fixture(scope="session")
def learnable_dir(spark, tmp_path_factory) -> str:
    return odd_tables.write_learnable_tables(tmp_path_factory.mktemp("learnable"))


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(params=["small_data_methods", "large_data_methods"])
def either_method(request, spark):
    """Run a test twice: on the small-data code paths, and with every size threshold exceeded."""
    with settings(
        spark, LARGE_DATA_SETTINGS if request.param == "large_data_methods" else {}
    ):
        yield
