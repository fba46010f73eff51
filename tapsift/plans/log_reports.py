"""Jobs that append a single report from the combined logs at a path.

Each job computes only what its report needs, appends the rows as strings, and returns the typed
rows with their ``bucket`` numbers.
"""

from pyspark.sql import DataFrame, SparkSession

from tapsift.analyses.profiles import build_log_profile, compute_log_volume
from tapsift.plans.detection import score_profile
from tapsift.plans.reports import (
    ENTROPY_REPORT,
    PCA_REPORT,
    REPORTED_FEATURES,
    TRAFFIC_REPORT,
    Report,
    cast_to_strings,
)
from tapsift.sources.packet_log import PacketLog
from tapsift.sources.sinks import Sink
from tapsift.sources.tables import ENDPOINT_FIELDS


def append_traffic_report(spark: SparkSession, path: str, sink: Sink) -> DataFrame:
    """Append the byte and packet counts for each closed bucket."""
    with PacketLog.read(spark, path, fields=()) as log:
        return _append_report(TRAFFIC_REPORT, compute_log_volume(log), sink)


def append_entropy_report(
    spark: SparkSession, path: str, host: str, sink: Sink
) -> DataFrame:
    """Append the inbound source IP and port entropies for each closed bucket."""
    with PacketLog.read(spark, path, fields=ENDPOINT_FIELDS) as log:
        return _append_report(
            ENTROPY_REPORT, build_log_profile(log, host, REPORTED_FEATURES), sink
        )


def append_pca_report(
    spark: SparkSession, path: str, host: str, sink: Sink
) -> DataFrame:
    """Append the two PCA coordinates for each closed bucket.

    Fails before writing if there are fewer than two buckets.
    """
    with PacketLog.read(spark, path, fields=ENDPOINT_FIELDS) as log:
        return _append_report(
            PCA_REPORT, score_profile(build_log_profile(log, host)), sink
        )


def _append_report(report: Report, buckets: DataFrame, sink: Sink) -> DataFrame:
    sink.append(report.table, cast_to_strings(report.rows(buckets)))
    return report.rows(buckets, keys=["bucket"])
