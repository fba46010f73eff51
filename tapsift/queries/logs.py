"""Text log queries. Each first restores the archived ``packet_log`` lines as files."""

from pyspark.sql import DataFrame, SparkSession

from tapsift.analyses.profiles import build_log_profile
from tapsift.operators.profiles import ALL_FEATURES
from tapsift.plans import detection, ingest, log_reports
from tapsift.plans.reports import cast_to_strings
from tapsift.queries.settings import (
    create_folder_sink,
    get_main_host,
    get_replay_batch_count,
)
from tapsift.sources.packet_log import PacketLog, follow_packet_log
from tapsift.sources.replay import replay_log, restore_log_files
from tapsift.sources.tables import ENDPOINT_FIELDS, read_table
from tapsift.streaming.logs import DeliveredLogReports, RotatingLogReports
from tapsift.workspace import new_output_path, new_scratch_path


def detect_log_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the log's five most anomalous buckets and append the four reports."""
    sink = create_folder_sink(spark, "log-detection")
    result = detection.run_log_detection(
        spark, _prepare_log_files(spark, data_dir), get_main_host(spark), sink
    )
    return result.top.select(
        "place", "bucket", "packet_time", "pca_d1", "pca_d2", "score"
    )


def detect_log_anomalies_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies with one bucket per time label, merging late lines and overlapping files."""
    path = _prepare_log_files(spark, data_dir)
    sink = create_folder_sink(spark, "label-detection")
    result = detection.run_log_detection(
        spark, path, get_main_host(spark), sink, bucketing="label"
    )
    return result.top.select(
        "place", "packet_time", "pca_d1", "pca_d2", "score", "packets"
    )


def detect_anomalies_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run strict detection with one model per log file; an invalid file does not affect others."""
    path = _prepare_log_files(spark, data_dir)
    sink = create_folder_sink(spark, "file-detection")
    result = detection.run_detection_per_file(spark, path, get_main_host(spark), sink)
    return result.top.select("file_name", "place", "bucket", "packet_time", "score")


def log_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append byte and packet counts per log bucket to the traffic report, as strings."""
    path = _prepare_log_files(spark, data_dir)
    sink = create_folder_sink(spark, "traffic-report")
    return cast_to_strings(
        log_reports.append_traffic_report(spark, path, sink), keep=["bucket"]
    )


def log_entropy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append inbound source IP and port entropies per log bucket to the entropy report."""
    path = _prepare_log_files(spark, data_dir)
    sink = create_folder_sink(spark, "entropy-report")
    return log_reports.append_entropy_report(spark, path, get_main_host(spark), sink)


def log_entropy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, packet counts by direction and all eight entropy features per log bucket."""
    with PacketLog.read(
        spark, _prepare_log_files(spark, data_dir), fields=ENDPOINT_FIELDS
    ) as log:
        return build_log_profile(log, get_main_host(spark), ALL_FEATURES)


def log_pca_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each log bucket's projection onto two principal components to the PCA report."""
    path = _prepare_log_files(spark, data_dir)
    sink = create_folder_sink(spark, "pca-report")
    return log_reports.append_pca_report(spark, path, get_main_host(spark), sink)


def raw_packet_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the seven trimmed fields of every logged packet."""
    return ingest.archive_log(
        spark,
        _prepare_log_files(spark, data_dir),
        create_folder_sink(spark, "raw-archive"),
    )


def ingest_packet_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logs into a typed table and quarantine malformed lines with a reject reason."""
    return ingest.ingest_log(
        spark, _prepare_log_files(spark, data_dir), create_folder_sink(spark, "ingest")
    )


def validate_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each log file's validation errors and whether strict detection would accept it."""
    return ingest.validate_logs(spark, _prepare_log_files(spark, data_dir))


def resume_log_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build reports incrementally, skipping log files fully processed by a previous run."""
    job = DeliveredLogReports(
        spark, new_output_path(spark, "delivered-logs"), get_main_host(spark)
    )
    job.catch_up(follow_packet_log(spark, _prepare_log_files(spark, data_dir)))
    return job.results()


def stream_log_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the files as one rotating log and emit each bucket when the next one starts."""
    lines = read_table(spark, data_dir, "packet_log")
    job = RotatingLogReports(
        spark, new_output_path(spark, "rotating-log"), get_main_host(spark)
    )
    return job.reprocess(
        replay_log(lines, new_scratch_path(spark), get_replay_batch_count(spark))
    )


def _prepare_log_files(spark: SparkSession, data_dir: str) -> str:
    return restore_log_files(
        read_table(spark, data_dir, "packet_log"), new_scratch_path(spark)
    )
