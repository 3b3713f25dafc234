"""Shared fixtures for the Spark session, input tables and warehouse."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from motorlake.session import build_session
from motorlake.sources.staging import unique_name
from motorlake.sources.warehouse import Warehouse
from tests.helpers import large_table_paths
from tests.rough_tables import write_corrupted_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("rough")
    write_corrupted_tables(Path(tiny_dir), folder)
    return str(folder)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, unique_name("test"), str(tmp_path / "the warehouse"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with large_table_paths(spark):
        yield


@pytest.fixture(params=["as it is", "as if large"])
def at_any_size(request: pytest.FixtureRequest) -> None:
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "as if large":
        request.getfixturevalue("as_if_large")
