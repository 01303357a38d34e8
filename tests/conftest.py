"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.awkward import EdgeCaseGenerator, write_archive
from tests.by_hand import answer
from tests.support import NON_DEFAULT_SPARK_CONF, large_data_paths, settings
from trendweir.sources.workspace import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample archives sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def space(spark: SparkSession, tmp_path: Path) -> Workspace:
    return Workspace(spark, str(tmp_path))


@pytest.fixture
def ask(spark: SparkSession, tmp_path: Path) -> Callable[..., DataFrame]:
    """Return a function that runs a named query on tables passed as keyword arguments."""
    return partial(answer, spark, tmp_path)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_archive(
        tmp_path_factory.mktemp("awkward"), EdgeCaseGenerator(7).tables()
    )


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with large_data_paths(spark):
        yield


@pytest.fixture
def foreign_session(spark: SparkSession) -> Iterator[None]:
    with settings(spark, NON_DEFAULT_SPARK_CONF):
        yield
