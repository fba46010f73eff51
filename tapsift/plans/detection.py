"""Anomaly detection: profile buckets, fit a two-component PCA, rank, and append the reports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapsift.analyses.profiles import (
    EVENT_FEATURES,
    build_capture_profile,
    build_event_profile,
    build_host_profile,
    build_log_profile,
)
from tapsift.errors import TooFewBucketsError
from tapsift.functions.network import is_usable
from tapsift.functions.time import MINUTE, SECOND
from tapsift.operators.buckets import closed_buckets
from tapsift.operators.pca import fit_pca, fit_pca_by_group, project, project_by_group
from tapsift.operators.profiles import MODEL_FEATURES
from tapsift.operators.ranking import DEFAULT_TOP_K, top_anomalies
from tapsift.plans.ingest import validate_log_lines
from tapsift.plans.reports import (
    ENTROPY_REPORT,
    PCA_REPORT,
    QUARANTINE,
    TOP_REPORT,
    TRAFFIC_REPORT,
    cast_to_strings,
)
from tapsift.sources.packet_log import HIDDEN_NAME, Bucketing, PacketLog
from tapsift.sources.sinks import Sink
from tapsift.sources.tables import ENDPOINT_FIELDS, validate_packet_schema
from tapsift.workspace import materialize

FAILED_FILES = "failed_files"
SKIPPED_HOSTS = "skipped_hosts"

# If the second and third eigenvalues are closer than this, the principal subspace is ill-defined.
_MIN_EIGENVALUE_GAP = 1e-6


@dataclass(frozen=True)
class DetectionResult:
    """All ``scored`` buckets and the ``top`` anomalies, with one model per ``by`` group."""

    scored: DataFrame
    top: DataFrame
    time: str
    by: Sequence[str] = ()

    def reports(self) -> dict[str, DataFrame]:
        """Return the four typed reports, keyed by table name."""
        bucket_reports = (PCA_REPORT, TRAFFIC_REPORT, ENTROPY_REPORT)
        sources = [
            (TOP_REPORT, self.top),
            *((report, self.scored) for report in bucket_reports),
        ]
        return {
            report.table: report.rows(df, self.time, self.by) for report, df in sources
        }

    def append_to(
        self, sink: Sink, as_text: bool, others: Mapping[str, DataFrame]
    ) -> None:
        """Append the four reports and the tables in ``others``. Reruns append duplicate rows."""
        reports = self.reports()
        if as_text:
            reports = {table: cast_to_strings(df) for table, df in reports.items()}
        sink.append_all({**others, **reports})


def score_profile(
    profile: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Fit PCA to a materialized profile and add ``pca_d1``, ``pca_d2`` and ``score`` columns."""
    return project(profile, fit_pca(profile, features))


def detect_in_packets(
    packets: DataFrame,
    host: str,
    width_seconds: int = SECOND,
    k: int = DEFAULT_TOP_K,
    drop_last: bool = True,
) -> DetectionResult:
    """Find the ``k`` most anomalous buckets in a packet table. The input need not be sorted."""
    validate_packet_schema(packets, ("packet_time", *ENDPOINT_FIELDS, "bytes"))
    scored = score_profile(
        build_capture_profile(packets, host, width_seconds, drop_last=drop_last)
    )
    return DetectionResult(scored, top_anomalies(scored, k), "bucket_start")


def detect_in_log(
    log: PacketLog, host: str, k: int = DEFAULT_TOP_K, drop_last: bool = True
) -> DetectionResult:
    """Find the ``k`` most anomalous buckets in a log.

    If buckets are numbered per file, fit a separate model and select the top ``k`` for each file.
    """
    profile = build_log_profile(log, host, drop_last=drop_last)
    if log.by:
        models = materialize(fit_pca_by_group(profile, log.by, MODEL_FEATURES))
        scored = materialize(project_by_group(profile, models, log.by, MODEL_FEATURES))
    else:
        scored = score_profile(profile)
    return DetectionResult(
        scored, top_anomalies(scored, k, "bucket", log.by), "packet_time", log.by
    )


def run_table_detection(
    packets: DataFrame,
    host: str,
    sink: Sink,
    width_seconds: int = SECOND,
    k: int = DEFAULT_TOP_K,
    drop_last: bool = True,
) -> DetectionResult:
    """Detect anomalies in a packet table and append the four typed reports.

    Invalid packets are quarantined. Nothing is written if the table fails schema validation or has
    fewer than two buckets.
    """
    detection = detect_in_packets(packets, host, width_seconds, k, drop_last)
    detection.append_to(
        sink, as_text=False, others={QUARANTINE: packets.filter(~is_usable())}
    )
    return detection


def run_log_detection(
    spark: SparkSession,
    path: str,
    host: str,
    sink: Sink,
    k: int = DEFAULT_TOP_K,
    strict: bool = False,
    bucketing: Bucketing = "run",
    drop_last: bool = True,
) -> DetectionResult:
    """Detect anomalies in the combined logs at ``path`` and append the four reports as strings.

    Invalid lines are quarantined, or fail the job if ``strict`` is set. Nothing is written if
    strict validation fails or fewer than two buckets remain.
    """
    with PacketLog.read(spark, path, bucketing, ENDPOINT_FIELDS) as log:
        if strict:
            log.require_valid()
        detection = detect_in_log(log, host, k, drop_last)
        quarantine = {} if strict else {QUARANTINE: log.rejected()}
        detection.append_to(sink, as_text=True, others=quarantine)
    return detection


def run_detection_per_file(
    spark: SparkSession, path: str, host: str, sink: Sink, k: int = DEFAULT_TOP_K
) -> DetectionResult:
    """Run strict detection on all logs at ``path`` in a single pass, with one model per file.

    Files with an invalid line or fewer than ``k`` closed buckets are excluded from the reports and
    recorded in ``failed_files`` with the reason. The remaining files are still processed.
    """
    with PacketLog.read(spark, path, "file_run", ENDPOINT_FIELDS) as log:
        files = materialize(validate_log_lines(log, min_buckets=max(k, 2)))
        detection = detect_in_log(log.only(files.filter("accepted")), host, k)

    reason = (
        F.when(F.col("line_count").isNull(), HIDDEN_NAME)
        .when(F.col("first_bad_line").isNull(), "too_few_buckets")
        .otherwise("invalid_line")
    )
    rejected_files = files.filter(~F.col("accepted"))
    failures = rejected_files.select(
        "file_name", reason.alias("reason"), "first_bad_line"
    )
    detection.append_to(sink, as_text=True, others={FAILED_FILES: failures})
    return detection


def run_detection_per_host(
    packets: DataFrame,
    hosts: DataFrame,
    sink: Sink,
    width_seconds: int = MINUTE,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Fit one model per monitored host and append each host's ``k`` most anomalous buckets.

    Hosts with fewer than ``k`` closed buckets or an ill-defined principal subspace are recorded in
    ``skipped_hosts`` with the reason.
    """
    by = ["host_ip"]
    profile = closed_buckets(build_host_profile(packets, hosts, width_seconds), by=by)
    has_too_few_buckets = F.coalesce("buckets", F.lit(0)) < k
    is_degenerate = (
        F.col("eigenvalues")[1] - F.col("eigenvalues")[2] < _MIN_EIGENVALUE_GAP
    )
    reason = F.when(has_too_few_buckets, "too_few_buckets").when(
        is_degenerate, "no_clear_plane"
    )
    models = fit_pca_by_group(profile, by, MODEL_FEATURES)
    fitted = materialize(
        hosts.select(*by).join(models, by, "left").withColumn("reason", reason)
    )
    scored = project_by_group(
        profile, fitted.filter(F.col("reason").isNull()), by, MODEL_FEATURES
    )
    top_k = top_anomalies(scored, k, by=by)
    report = materialize(
        top_k.select(*by, "place", "bucket_start", "pca_d1", "pca_d2", "score")
    )
    skipped_hosts = fitted.dropna(subset="reason").select(*by, "reason")
    sink.append_all({TOP_REPORT.table: report, SKIPPED_HOSTS: skipped_hosts})
    return report


def detect_in_events(events: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Find the ``k`` most anomalous hours in an application event log.

    The result is empty if there are fewer than two closed hourly buckets.
    """
    profile = build_event_profile(events)
    try:
        scored = score_profile(profile, EVENT_FEATURES)
    except TooFewBucketsError:
        scored = profile.limit(0).withColumn("score", F.lit(0.0))
    event_count = F.col("row_count").alias("event_count")
    return top_anomalies(scored, k).select(
        "place", "bucket_start", event_count, "score"
    )
