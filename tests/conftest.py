"""Shared Spark session and test data fixtures."""

import os

import pytest
from pyspark.sql import SparkSession

from cartlake.operators.joins import TASK_ROWS_SETTING
from tests.made_up import generate_dirty_tables
from tests.support import settings, write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session that deliberately uses a non-UTC time zone to expose time zone dependence."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def as_if_large(spark):
    """Force the large-table code paths on small inputs: salting, slicing and no broadcast joins."""
    large_table_conf = {
        TASK_ROWS_SETTING: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, large_table_conf):
        yield


@pytest.fixture(scope="session")
def small_sample():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def unruly(tmp_path_factory):
    """A small archive of dirty, skewed data in which a third of each table shares one key."""
    return write_archive(
        tmp_path_factory.mktemp("unruly"), generate_dirty_tables(seed=7), files=3
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """An archive whose tables have no rows."""
    return write_archive(tmp_path_factory.mktemp("empty"), {})
