import os

import pytest
from pyspark.sql import SparkSession

from hitledger.sources.scratch import CHECKPOINT_DIR_SETTING
from hitledger.sources.store import Store
from tests import tables

# The suite runs hundreds of tiny queries, so compilation and per-query overhead dominate runtime.
LOW_OVERHEAD_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "2")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config(map=LOW_OVERHEAD_CONF)
        # Use a time zone with daylight saving time to expose time-zone-dependent results.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Map dataset names to input directories for the sample, edge-case and empty tables."""
    root = os.environ["TEST_DATA_DIR"]
    return {
        **{scale: f"{root}/{scale}" for scale in ("sf0.001", "sf0.01", "sf0.1")},
        "awkward": tables.write(
            tmp_path_factory.mktemp("awkward"), **tables.generate_edge_case_tables()
        ),
        "empty": tables.write(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
