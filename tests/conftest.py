"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session with a time zone far from UTC, so that time-zone-dependent jobs fail.

    Event logging is enabled and shuffle compression is disabled to make data skew visible even in small tables.
    """
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[8]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .config("spark.buffer.pageSize", "2m")
        .config("spark.shuffle.compress", "false")
        .config("spark.eventLog.enabled", "true")
        .config("spark.eventLog.dir", str(tmp_path_factory.mktemp("events")))
        .config("spark.eventLog.compress", "false")
        .config("spark.eventLog.rolling.enabled", "false")
        .config("spark.eventLog.includeTaskMetricsAccumulators", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return the input directories for the supplied, edge-case and empty datasets."""
    root = os.environ["TEST_DATA_DIR"]
    rows_by_table = awkward.tables()
    return {
        "small": f"{root}/sf0.001",
        "supplied": f"{root}/sf0.01",
        "awkward": awkward.write(rows_by_table, tmp_path_factory.mktemp("awkward")),
        "empty": awkward.write(
            dict.fromkeys(rows_by_table, ()), tmp_path_factory.mktemp("empty")
        ),
    }
