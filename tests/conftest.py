"""Shared fixtures: one local Spark session and the folders of the test tables.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1
copies of the tables (and, when present, the small ``odd`` copy with nulls,
repeated rows and repeated keys).
"""

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="etalens-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def table_dir(tmp_path):
    """A fresh folder for tables a test builds itself."""
    return str(tmp_path)
