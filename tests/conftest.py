"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from tapsift.session import build_session
from tests.awkward import write_edge_case_tables
from tests.support import settings

# The suite generates thousands of short-lived classes, which would fill the default code cache and
# are not worth optimising. Hadoop's local file system starts a process for every new file.
JVM_OPTIONS = (
    "-XX:ReservedCodeCacheSize=768m -XX:MetaspaceSize=1g -XX:+UseParallelGC "
    "-XX:TieredStopAtLevel=1 -Djdk.lang.Process.launchMechanism=vfork"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.system.home={tmp_dir}",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing one night of sample traffic."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small tables that are as dirty and skewed as their contracts allow."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def large_scale_plans(spark):
    """Force large-scale query plans on small inputs, in a time zone with daylight saving."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Provide the sample data with default settings, then edge-case data with large-scale plans."""
    if request.param == "awkward":
        request.getfixturevalue("large_scale_plans")
    return request.getfixturevalue(f"{request.param}_dir")
