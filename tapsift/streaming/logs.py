"""Streaming reports over text log files, processed as one rotating log or file by file."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapsift.analyses.profiles import (
    LOG_BUCKET_KEYS,
    finalize_log_buckets,
    build_log_profile,
)
from tapsift.operators.directions import tag_direction
from tapsift.operators.histograms import merge_histograms
from tapsift.operators.profiles import feature_histograms, build_profile_from_histograms
from tapsift.plans.reports import (
    ENTROPY_REPORT,
    QUARANTINE,
    REPORTED_FEATURES,
    TRAFFIC_REPORT,
    join_traffic_and_entropy,
)
from tapsift.sources.commits import CommitLog, PendingCommit
from tapsift.sources.packet_log import PacketLog
from tapsift.sources.tables import ENDPOINT_FIELDS
from tapsift.streaming.job import StreamJob
from tapsift.workspace import materialize

_REPORTS = (TRAFFIC_REPORT, ENTROPY_REPORT)
_COMBINED_REPORT_SCHEMA = (
    "bucket bigint, packet_time string, packet_bytes bigint, packet_number bigint, "
    "entropy_srcip double, entropy_srcport double, entropy_dstport double"
)


class _LogReportJob(StreamJob):
    """Appends the traffic report, entropy report and quarantined lines in one atomic commit.

    If the job stops between writes, no partial output is visible.
    """

    _bucket_keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, destination: str, host: str):
        super().__init__(spark, destination)
        self._host = host
        self._commits = CommitLog(spark, self.folder.child("reports"))

    def _read_results(self) -> DataFrame:
        traffic, entropy = (self._commits.read(report.table) for report in _REPORTS)
        return join_traffic_and_entropy(traffic, entropy, self._bucket_keys)

    def quarantined(self) -> DataFrame:
        """Return the invalid lines with their file positions and rejection reasons."""
        return self._commits.read(QUARANTINE)

    def _write_reports(
        self, commit: PendingCommit, profile: DataFrame, rejected: DataFrame
    ) -> None:
        commit.write(QUARANTINE, rejected)
        for report in _REPORTS:
            commit.write(report.table, report.rows(profile, keys=self._bucket_keys))


class DeliveredLogReports(_LogReportJob):
    """Reports on each log file independently and exactly once.

    Scheduled runs call :meth:`catch_up`, which reads only new files and writes nothing if there
    are none. Logs must arrive atomically: a directory of part files has to be renamed into place
    and streamed without a limit on the number of files per batch.

    A log with the same base name and content as another is skipped as a duplicate.
    """

    result_schema = f"file_name string, {_COMBINED_REPORT_SCHEMA}"
    _bucket_keys = ("file_name", "bucket")

    def finished_files(self) -> DataFrame:
        """Return the processed logs with their checksums, line counts and error counts."""
        return self._commits.read("finished_files")

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self._commits:
            return
        with PacketLog.of(batch_df, "file_run") as batch_log, self._commits.commit(
            batch_id
        ) as commit:
            new_files = materialize(self._first_deliveries(batch_log, batch_id))
            log = batch_log.only(new_files)
            profile = build_log_profile(log, self._host, REPORTED_FEATURES)
            self._write_reports(commit, profile, log.rejected())
            commit.write("finished_files", log.files().join(new_files, "file_name"))

    def _first_deliveries(self, batch_log: PacketLog, batch_id: int) -> DataFrame:
        """Return new files, deduplicated by base name and checksum; Spark tracks only paths."""
        file_name = F.col("file_name")
        dedup_keys = ["base_name", "checksum"]
        base_name = F.substring_index(file_name, "/", -1).alias("base_name")
        shortest_name = F.min_by(
            file_name, F.struct(F.length(file_name), file_name)
        ).alias("file_name")
        new_files = (
            batch_log.checksums().groupBy(base_name, "checksum").agg(shortest_name)
        )
        if batch_id > 0:
            processed_files = self.finished_files().select(base_name, "checksum")
            new_files = new_files.join(processed_files, dedup_keys, "left_anti")
        return new_files.drop("base_name")


@dataclass(frozen=True)
class _LogPosition:
    """The read offset in a rotating log and the bucket that is open at that offset."""

    file_name: str | None = None
    line_no: int = 0
    bucket: int = 0
    label: str | None = None


class RotatingLogReports(_LogReportJob):
    """Reads files that arrive in name order as one log, and reports a bucket once the next begins.

    The open bucket's histograms are persisted with each commit, so a bucket may span any number of
    files, batches and restarts.
    """

    result_schema = _COMBINED_REPORT_SCHEMA
    _bucket_keys = ("bucket",)

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id not in self._commits:
            with PacketLog.of(batch_df, fields=ENDPOINT_FIELDS) as log:
                self._continue_with(log, batch_id)

    def _continue_with(self, log: PacketLog, batch_id: int) -> None:
        start_pos = _LogPosition(**self._commits.note(batch_id - 1))
        num_buckets, first_label, last_label = log.outline().first()
        bucket_offset = (
            start_pos.bucket - 1
            if num_buckets and first_label == start_pos.label
            else start_pos.bucket
        )
        end_pos = (
            replace(start_pos, bucket=bucket_offset + num_buckets, label=last_label)
            if num_buckets
            else start_pos
        )

        is_same_file = F.col("file_name") == start_pos.file_name
        line_offset = F.when(is_same_file, start_pos.line_no).otherwise(0)
        rejected = log.rejected().withColumn("line_no", F.col("line_no") + line_offset)
        file_ends = log.files().withColumn("line_no", F.col("line_count") + line_offset)
        if last_file := file_ends.orderBy(F.desc("file_name")).first():
            end_pos = replace(
                end_pos, file_name=last_file.file_name, line_no=last_file.line_no
            )

        packets = tag_direction(log.packets(drop_last=False), self._host)
        renumbered = packets.withColumn("bucket", F.col("bucket") + bucket_offset)
        histograms = feature_histograms(renumbered, LOG_BUCKET_KEYS, REPORTED_FEATURES)
        if batch_id > 0:
            prev_histograms = self._commits.read("open_bucket", [batch_id - 1])
            histograms = merge_histograms(
                histograms.unionByName(prev_histograms), LOG_BUCKET_KEYS
            )
        is_open = F.col("bucket") == end_pos.bucket
        closed_profile = build_profile_from_histograms(
            histograms.filter(~is_open), LOG_BUCKET_KEYS, REPORTED_FEATURES
        )
        with self._commits.commit(batch_id) as commit:
            self._write_reports(commit, finalize_log_buckets(closed_profile), rejected)
            commit.write("open_bucket", histograms.filter(is_open))
            commit.note = asdict(end_pos)
