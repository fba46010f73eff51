"""Report table schemas and column mappings."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapsift.functions.text import trim_control


@dataclass(frozen=True)
class Report:
    """A report table's name, time column, and mapping from measures to source columns."""

    table: str
    time_column: str
    measures: Mapping[str, str]

    def rows(
        self, df: DataFrame, time: str = "packet_time", keys: Sequence[str] = ()
    ) -> DataFrame:
        """Select ``keys`` followed by the report's columns from ``df``."""
        measures = (F.col(source).alias(name) for name, source in self.measures.items())
        return df.select(*keys, F.col(time).alias(self.time_column), *measures)


# Table and column names must match the schemas of existing report databases.
TOP_REPORT = Report("topx", "packet_time", {"pca_d1": "pca_d1", "pca_d2": "pca_d2"})
PCA_REPORT = Report("pcaTime", "pca_time", {"pca_d1": "pca_d1", "pca_d2": "pca_d2"})
TRAFFIC_REPORT = Report(
    "bytesNumTime",
    "bytes_time",
    {"packet_bytes": "total_bytes", "packet_number": "packets"},
)
ENTROPY_REPORT = Report(
    "entropyTime",
    "entropy_time",
    {
        "entropy_srcip": "in_src_ip",
        "entropy_srcport": "in_src_port",
        "entropy_dstport": "in_dst_port",
    },
)
RAW_REPORT = Report(
    "rawData",
    "packet_time",
    {
        "packet_srcip": "src_ip",
        "packet_dstip": "dst_ip",
        "packet_srcport": "src_port",
        "packet_dstport": "dst_port",
        "packet_tcpflag": "tcp_flag",
        "packet_bytes": "bytes_text",
    },
)

REPORTED_FEATURES = tuple(ENTROPY_REPORT.measures.values())
QUARANTINE = "quarantine"


def cast_to_strings(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast all columns except those in ``keep`` to strings, preserving numeric precision."""
    return df.select(
        *(name if name in keep else F.col(name).cast("string") for name in df.columns)
    )


def build_raw_archive_rows(lines: DataFrame) -> DataFrame:
    """Return ``file_name``, ``line_no`` and the seven trimmed string fields of each valid line."""
    keys = ("file_name", "line_no")
    raw = RAW_REPORT.rows(lines.filter(F.col("reject_reason").isNull()), keys=keys)
    return raw.withColumns(
        {name: trim_control(F.col(name)) for name in raw.drop(*keys).columns}
    )


def join_traffic_and_entropy(
    traffic: DataFrame, entropy: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join stored traffic and entropy reports on their shared bucket ``keys``."""
    renamed_traffic = traffic.withColumnRenamed(
        TRAFFIC_REPORT.time_column, "packet_time"
    )
    return renamed_traffic.join(
        entropy.drop(ENTROPY_REPORT.time_column), list(keys), "full"
    )
