"""Shared fixtures for the Spark session and input data directories."""

import contextlib
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import marketplaces
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
    )
    # Start in a temp directory to keep the package off the Python workers' path, as on a cluster without it installed.
    with contextlib.chdir(tmp_path_factory.mktemp("spark")):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the mid-sized (sf0.01) sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), marketplaces.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("learnable"), marketplaces.generate_learnable_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
