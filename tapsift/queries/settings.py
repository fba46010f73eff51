"""Settings for the named queries. Each can be overridden in the Spark configuration."""

import os
import uuid
from datetime import datetime

from pyspark.sql import SparkSession

from tapsift.plans.reports import TRAFFIC_REPORT
from tapsift.session import is_single_process
from tapsift.sources.sinks import FolderSink, JdbcSink
from tapsift.workspace import new_output_path

DEFAULT_HOST = "192.0.2.1"
DEFAULT_MODEL_CUTOFF = "2025-03-04 00:00:00"
DEFAULT_LEARNING_CUTOFF = "2025-03-04 01:00:00"


def get_main_host(spark: SparkSession) -> str:
    """Return ``spark.tapsift.host``, the IP address monitored by single-host queries."""
    return spark.conf.get("spark.tapsift.host", DEFAULT_HOST)


def get_model_cutoff(spark: SparkSession) -> datetime:
    """Return ``spark.tapsift.modelCutoff``. Saved models are fitted to traffic before this time."""
    return datetime.fromisoformat(
        spark.conf.get("spark.tapsift.modelCutoff", DEFAULT_MODEL_CUTOFF)
    )


def get_learning_cutoff(spark: SparkSession) -> datetime:
    """Return ``spark.tapsift.learningCutoff``. Classifiers and forecasts train on earlier data."""
    cutoff = spark.conf.get("spark.tapsift.learningCutoff", DEFAULT_LEARNING_CUTOFF)
    return datetime.fromisoformat(cutoff)


def get_replay_batch_count(spark: SparkSession) -> int:
    """Return ``spark.tapsift.replayBatches``, the number of micro-batches per table replay."""
    return int(spark.conf.get("spark.tapsift.replayBatches", "3"))


def create_folder_sink(spark: SparkSession, job_name: str) -> FolderSink:
    """Create a sink that writes a query's tables to a new output directory."""
    return FolderSink(new_output_path(spark, job_name))


def get_traffic_table_name(spark: SparkSession) -> str:
    """Return ``spark.tapsift.jdbcTable``, the traffic report's table in the report database."""
    return spark.conf.get("spark.tapsift.jdbcTable", TRAFFIC_REPORT.table)


def create_jdbc_sink(spark: SparkSession) -> JdbcSink:
    """Create a sink for ``spark.tapsift.jdbcUrl``, defaulting to a new in-memory Derby database.

    The embedded database needs no server, but executors in other processes cannot access it.
    ``jdbcSchema``, ``jdbcDriver`` and ``jdbcStaged`` under the same prefix configure the sink.
    """
    url, schema, driver_class, staged = (
        spark.conf.get(f"spark.tapsift.jdbc{suffix}", None)
        for suffix in ("Url", "Schema", "Driver", "Staged")
    )
    if not url and not is_single_process(spark):
        raise RuntimeError(
            "set spark.tapsift.jdbcUrl to a database that all executors can reach"
        )
    return JdbcSink(
        url or f"jdbc:derby:memory:reports-{uuid.uuid4().hex};create=true",
        get_jdbc_properties(driver_class),
        staged=str(staged).lower() != "false",
        schema=schema,
    )


def get_jdbc_properties(driver_class: str | None = None) -> dict[str, str]:
    """Return the JDBC connection properties.

    Credentials are read from ``TAPSIFT_JDBC_USER`` and ``TAPSIFT_JDBC_PASSWORD`` to keep them off
    the command line. Without ``driver_class``, Spark picks the registered driver for the URL.
    """
    properties = {
        "user": os.environ.get("TAPSIFT_JDBC_USER"),
        "password": os.environ.get("TAPSIFT_JDBC_PASSWORD"),
        "driver": driver_class,
    }
    return {option: value for option, value in properties.items() if value is not None}
