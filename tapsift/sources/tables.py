"""Schemas and readers for the Parquet tables of a packet capture."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tapsift.errors import SchemaMismatchError

# ``seq`` increases in the order a sensor sent its packets; rows with the same ``seq`` are
# duplicates. ``loaded_at`` is the arrival time at the collector. Timestamps are UTC.
PACKET_SCHEMA = (
    StructType()
    .add("seq", LongType())
    .add("sensor_id", LongType())
    .add("packet_time", TimestampNTZType())
    .add("src_ip", StringType())
    .add("dst_ip", StringType())
    .add("src_port", StringType())
    .add("dst_port", StringType())
    .add("tcp_flag", StringType())
    .add("bytes", IntegerType())
    .add("loaded_at", TimestampNTZType())
)

ENDPOINT_FIELDS = ("src_ip", "dst_ip", "src_port", "dst_port")

SCHEMAS = {
    "packets": PACKET_SCHEMA,
    "packet_log": "file_name string, line_no bigint, line string",
    "monitored_hosts": "host_ip string, host_name string, site string, host_role string",
    "incidents": (
        "incident_id bigint, host_ip string, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "kind string, note string"
    ),
    "traffic_history": (
        "run_id bigint, host_ip string, bytes_time string, "
        "packet_bytes string, packet_number string"
    ),
    "entropy_history": (
        "run_id bigint, host_ip string, entropy_time string, "
        "entropy_srcip string, entropy_srcport string, entropy_dstport string"
    ),
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, "
        "value double, props string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or folder) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``packets`` table."""
    return read_table(spark, data_dir, "packets")


def read_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``monitored_hosts`` table, in which ``host_ip`` is unique and non-null."""
    return read_table(spark, data_dir, "monitored_hosts")


def validate_packet_schema(packets: DataFrame, required_columns: Sequence[str]) -> None:
    """Raise ``SchemaMismatchError`` listing all missing or mistyped required columns, if any."""
    actual_types = dict(packets.dtypes)
    errors = []
    for name in required_columns:
        expected_type = PACKET_SCHEMA[name].dataType.simpleString()
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif actual_types[name] != expected_type:
            errors.append(f"{name} is {actual_types[name]}, not {expected_type}")
    if errors:
        raise SchemaMismatchError("not a packet table: " + "; ".join(errors))
