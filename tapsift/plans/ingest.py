"""Validate text logs, load them into a typed table and archive their raw fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapsift.operators.ranking import DEFAULT_TOP_K
from tapsift.plans.reports import QUARANTINE, RAW_REPORT, build_raw_archive_rows
from tapsift.sources.packet_log import LOG_FIELDS, PacketLog
from tapsift.sources.sinks import Sink

PACKETS = "packets"


def ingest_log(
    spark: SparkSession, path: str, sink: Sink, strict: bool = False
) -> DataFrame:
    """Append valid lines to ``packets`` and invalid lines to ``quarantine``.

    Returns all lines with their ``reject_reason``, which is null for valid lines. With ``strict``,
    an invalid line fails the job before anything is written.
    """
    log = PacketLog.read(spark, path, "label")
    if strict:
        log.require_valid()
    lines = log.lines().select("file_name", "line_no", "reject_reason", *LOG_FIELDS)
    valid_lines = lines.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    sink.append_all({PACKETS: valid_lines, QUARANTINE: log.rejected()})
    return lines


def archive_log(spark: SparkSession, path: str, sink: Sink) -> DataFrame:
    """Append each valid line's trimmed fields to the raw archive and quarantine invalid lines.

    Returns the archived rows with their source file name and line number.
    """
    log = PacketLog.read(spark, path, "label")
    archived = build_raw_archive_rows(log.lines())
    fields = archived.drop("file_name", "line_no")
    sink.append_all({RAW_REPORT.table: fields, QUARANTINE: log.rejected()})
    return archived


def validate_logs(
    spark: SparkSession, path: str, min_buckets: int = DEFAULT_TOP_K
) -> DataFrame:
    """Read the logs at ``path`` and validate each file with :func:`validate_log_lines`."""
    with PacketLog.read(spark, path, "file_run", fields=()) as log:
        return validate_log_lines(log, min_buckets)


def validate_log_lines(log: PacketLog, min_buckets: int) -> DataFrame:
    """Return each file's errors, ``closed_buckets``, and whether strict detection accepts it."""
    counts = log.outline().select(
        "file_name", (F.col("buckets") - 1).alias("closed_buckets")
    )
    is_accepted = F.col("first_bad_line").isNull() & (
        F.col("closed_buckets") >= min_buckets
    )
    files = log.files().join(counts, "file_name", "left").fillna(0, "closed_buckets")
    return files.withColumn("accepted", is_accepted)
