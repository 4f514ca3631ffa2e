"""Shared fixtures for the Spark session and the shop datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.rough_shop import DirtyShopGenerator, write_shop_tables
from tests.support import ShopData

# The tests run thousands of tiny queries, so compilation and bookkeeping dominate the runtime.
LOW_OVERHEAD_CONF = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.leafNodeDefaultParallelism": "3",
    "spark.sql.maxPlanStringLength": "100000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.ui.showConsoleProgress": "false",
}


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--shops",
        default="rough",
        help="the shops to compare every plan with its SQL on: any of rough, sample, empty",
    )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A local session far from UTC, to expose any dependence on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=LOW_OVERHEAD_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_shop() -> ShopData:
    """The supplied tables at scale factor 0.01."""
    return ShopData(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> ShopData:
    """The supplied tables at scale factor 0.1, large enough to evaluate models and sketches."""
    return ShopData(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def rough_shop(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> ShopData:
    """Small tables with many ties, nulls, duplicates, late-arriving rows and hot keys."""
    return ShopData(
        write_shop_tables(
            tmp_path_factory.mktemp("rough"), DirtyShopGenerator(1).tables()
        )
    )


@pytest.fixture(scope="session")
def empty_shop(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> ShopData:
    """Empty shop tables."""
    return ShopData(write_shop_tables(tmp_path_factory.mktemp("empty"), {}))
