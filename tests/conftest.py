import os
from pathlib import Path

import pytest

from forecourt.session import build_session
from forecourt.sources.folders import Folder
from tests.odd_rows import write_with_edge_cases
from tests.support import open_duckdb


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, so the optimising JIT compiler's overhead outweighs its benefit.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(work_dir / "shared"),
        "spark.sql.warehouse.dir": str(work_dir / "catalog"),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(spark, samples, tmp_path_factory):
    """Write the smallest sample tables with edge-case rows added and return their directory."""
    return write_with_edge_cases(samples / "sf0.001", tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="session")
def duck(data_dir):
    with open_duckdb(data_dir) as connection:
        yield connection


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path / "work")
