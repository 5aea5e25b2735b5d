"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sluicebox import CsvFolders, Pipeline, Warehouse
from sluicebox.session import session_builder
from tests.shops import SMALL_SHOP, generate_dirty_feeds, land, write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": 8,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": False,
        "spark.log.level": "ERROR",
        "spark.driver.memory": "6g",
        # Tuned for the thousands of tiny queries that the test suite runs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.retainedExecutions": 10,
    }
    session = session_builder().master("local[*]").config(map=settings).getOrCreate()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large(spark: SparkSession) -> SparkSession:
    """Session with auto-broadcast disabled, so small inputs exercise the terabyte-scale code paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    return session


@pytest.fixture(scope="session")
def medium(spark: SparkSession) -> SparkSession:
    """Session where tables exceed the broadcast threshold but ID lists can still be broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    return session


@pytest.fixture(params=["spark", "large"])
def any_size(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_archive(tmp_path_factory.mktemp("awkward"), generate_dirty_feeds())


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def small_shop(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Pipeline:
    """Pipeline after one update with the ``SMALL_SHOP`` dataset. Tests must treat it as read-only."""
    base_dir = tmp_path_factory.mktemp("small-shop")
    land(base_dir / "landing", "first.csv", **SMALL_SHOP)
    pipeline = Pipeline(
        Warehouse(spark, str(base_dir / "warehouse")),
        CsvFolders(f"{base_dir}/landing/{{feed}}"),
    )
    pipeline.update()
    return pipeline


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
