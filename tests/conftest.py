"""Shared fixtures: one local Spark session and the delivered test tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("driveline-tests")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="driveline-test-ckpt-"))
    yield session


@pytest.fixture(scope="module", autouse=True)
def no_old_caches(spark):
    """Tables that one module cached take no memory from the next."""
    yield
    spark.catalog.clearCache()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_tables(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def duck_over(tables_dir: str):
    con = duckdb.connect()
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    return con


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="driveline-test-")
