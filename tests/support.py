"""Test data builders and assertion helpers."""

import io
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapsift.sources.tables import PACKET_SCHEMA

HOST = "192.0.2.1"
START_TIME = datetime(2025, 3, 3, 22)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START_TIME``."""
    return START_TIME + timedelta(seconds=seconds)


def packet(second: float | None, src="10.0.0.1", dst=HOST, **fields) -> dict:
    """Build a packet record with capture time ``at(second)``, loaded ``delay`` seconds later."""
    return {
        "sensor_id": 1,
        "packet_time": None if second is None else at(second),
        "src_ip": src,
        "dst_ip": dst,
        "src_port": "5000",
        "dst_port": "80",
        "tcp_flag": "PA",
        "bytes": 60,
        "loaded_at": at((second or 0) + fields.pop("delay", 1)),
    } | fields


def make_packet_table(packets: Iterable[dict]) -> pa.Table:
    """Build an Arrow table of packets, defaulting ``seq`` to the 1-based input position."""
    records = [{"seq": seq} | fields for seq, fields in enumerate(packets, start=1)]
    return pa.Table.from_pylist(records, to_arrow_schema(PACKET_SCHEMA))


def make_packet_df(spark: SparkSession, packets: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from packet records."""
    return spark.createDataFrame(make_packet_table(packets), PACKET_SCHEMA)


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame via Arrow so that reading it does not require a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_hosts_df(spark: SparkSession, *addresses: str) -> DataFrame:
    """Build a DataFrame of monitored hosts, all at the same site."""
    rows = [(address, "north") for address in addresses]
    return make_df(spark, rows, "host_ip string, site string")


def line(label: str, src="10.0.0.1", src_port="5000", dst_port="80", size="60") -> str:
    """Build a valid tab-separated log line."""
    return "\t".join((label, src, HOST, src_port, dst_port, "A", size))


def write_log(path: Path, lines: Iterable[str], line_ending: str = "\n") -> str:
    """Write a log file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(text + line_ending for text in lines).encode())
    return str(path)


def entropy_of(values: Iterable) -> float:
    """Compute Shannon entropy directly from its definition."""
    counts = Counter(values)
    return -sum(
        n / counts.total() * math.log(n / counts.total()) for n in counts.values()
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def connect_duckdb(data_dir: str | Path):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows are equal within a floating-point tolerance, ignoring row order."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        rows_match = len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
        assert rows_match, f"{left} instead of {right}"


def assert_matches_sql(actual_df: DataFrame, connection, query: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    expected = connection.sql(query)
    assert actual_df.columns == list(expected.columns)
    assert_rows_equal(actual_df, expected.fetchall())


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance)
    return a == b


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        round(value, 6) for value in row if isinstance(value, float)
    ]
