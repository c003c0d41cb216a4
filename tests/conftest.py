"""Shared fixtures for the Spark session, test data directories and empty storage backends."""

import os
import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallymart.sources.catalog import SparkCatalog
from tallymart.sources.database import Database
from tallymart.sources.warehouse import Warehouse
from tests.awkward_data import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={base_dir}")
        .config("spark.sql.warehouse.dir", str(base_dir / "catalog"))
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of sample tables with a few hundred places and typical data quality issues."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small tables made up mostly of edge cases."""
    directory = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(directory)
    return str(directory)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the edge-case and sample data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def catalog(spark: SparkSession) -> SparkCatalog:
    """The session catalog, with a unique prefix for each test."""
    return SparkCatalog(spark, f"test_{uuid.uuid4().hex[:8]}_")


@pytest.fixture
def database(spark: SparkSession) -> Database:
    """An empty Derby database embedded in the session's JVM; it opens no port."""
    return Database(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=3
    )
