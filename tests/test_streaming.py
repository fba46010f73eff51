"""Tests for streaming jobs across micro-batches, restarts and crashes."""

import math
import os
import re
from contextlib import contextmanager
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tapsift.analyses.profiles import bucket_usable_packets
from tapsift.filesystem import Folder
from tapsift.operators.directions import tag_direction
from tapsift.operators.profiles import feature_histograms
from tapsift.sources.feed import follow_packets
from tapsift.sources.packet_log import follow_packet_log
from tapsift.sources.replay import replay_log, replay_packets
from tapsift.streaming.archive import PacketArchive
from tapsift.streaming.backlog import HistogramBacklog, TimeIndexedCommitLog
from tapsift.streaming.logs import DeliveredLogReports, RotatingLogReports
from tapsift.streaming.scoring import HourlyTopAnomalies, SensorScores
from tapsift.streaming.settled import HostAlerts, LiveEntropyProfile
from tapsift.streaming.volume import LiveVolume
from tests.support import (
    HOST,
    assert_rows_equal,
    at,
    entropy_of,
    make_df,
    line,
    packet,
    make_packet_df,
    make_packet_table,
    get_physical_plan,
    settings,
    make_hosts_df,
    write_log,
)
from tests.worked_example import EXPECTED_RANKING, make_example_packets

parametrize_crash_points = pytest.mark.parametrize(
    "committed", [False, True], ids=["before", "after"]
)


class FeedDirectory:
    """A streaming source directory that tests write packet files to."""

    def __init__(self, spark, path):
        path.mkdir()
        self._spark = spark
        self._path = path
        self._numbers = count()

    def deliver(self, *packets, days_old=0):
        file_index = next(self._numbers)
        staging_path = self._path / "_arriving"
        pq.write_table(make_packet_table(packets), staging_path)
        os.utime(staging_path, (1e9 + file_index - days_old * 86_400,) * 2)
        staging_path.rename(self._path / f"{file_index}.parquet")
        return self.stream()

    def stream(self):
        return follow_packets(self._spark, str(self._path), files_per_batch=1)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def feed(spark, tmp_path):
    return FeedDirectory(spark, tmp_path / "feed")


@pytest.fixture
def destination(tmp_path):
    return str(tmp_path / "job")


@contextmanager
def crash(committed: bool, after_commits: int = 0):
    """Simulate a crash just before or after a commit, before Spark checkpoints the batch."""
    original_rename = Folder.rename
    commit_counter = count()

    def rename_with_crash(folder, name, new_name):
        should_crash = (
            new_name.startswith("commit-") and next(commit_counter) >= after_commits
        )
        if committed or not should_crash:
            original_rename(folder, name, new_name)
        if should_crash:
            raise InterruptedError("simulated crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "rename", rename_with_crash)
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            yield


def make_packets_from_sources(second, source_count, **fields):
    return [packet(second, f"10.1.0.{i}", **fields) for i in range(source_count)]


def test_time_index_skips_commits_ending_before_start_time(spark, tmp_path):
    commit_log = TimeIndexedCommitLog(spark, str(tmp_path))
    max_seconds = [1, 2, 900, 3, None, 5, 4, 4, None, 7]
    for version, second in enumerate(max_seconds):
        with commit_log.commit(version) as pending_commit:
            commit_log.note_reach(pending_commit, second and at(second))
    for start_second in (0, 4, 5, 8, 901):
        expected = [
            n
            for n, second in enumerate(max_seconds)
            if second and second >= start_second
        ]
        assert (
            sorted(commit_log.reaching(at(start_second), len(max_seconds))) == expected
        )


def test_replay_emits_all_rows_in_arrival_order_regardless_of_mtime(spark, tmp_path):
    packets = make_packet_df(spark, [packet(n * 7 % 100) for n in range(300)])
    batch_stats = []

    class RecordingJob(LiveVolume):
        output_mode = "append"

        def _prepare(self, stream):
            return stream

        def _write_batch(self, batch_df, batch_id):
            batch_stats.append(
                batch_df.agg(
                    F.min("loaded_at"), F.max("loaded_at"), F.count("*")
                ).first()
            )

    replay = replay_packets(packets, str(tmp_path / "replay"), batches=4)
    for age, path in enumerate(sorted((tmp_path / "replay").rglob("*.parquet"))):
        os.utime(path, (1e9 - age, 1e9 - age))
    RecordingJob(spark, str(tmp_path / "job")).reprocess(replay)
    arrival_times = [time for stats in batch_stats for time in stats[:2]]
    assert arrival_times == sorted(arrival_times)
    assert (len(batch_stats), sum(stats[2] for stats in batch_stats)) == (4, 300)


@pytest.mark.parametrize(
    "kind",
    [
        PacketArchive,
        LiveVolume,
        LiveEntropyProfile,
        HostAlerts,
        SensorScores,
        HourlyTopAnomalies,
        RotatingLogReports,
        DeliveredLogReports,
    ],
)
def test_result_schema_is_the_same_before_and_after_data_arrives(
    spark, tmp_path, feed, kind
):
    job_args = {
        PacketArchive: [],
        LiveVolume: [],
        HostAlerts: [make_hosts_df(spark, HOST)],
        SensorScores: [HOST, at(120)],
    }
    job = kind(spark, str(tmp_path / "job"), *job_args.get(kind, [HOST]))
    if kind is SensorScores:
        job.train(make_packet_df(spark, [packet(0), packet(60)]))
    (tmp_path / "logs").mkdir()
    reads_logs = kind in (RotatingLogReports, DeliveredLogReports)
    stream = (
        follow_packet_log(spark, str(tmp_path / "logs"))
        if reads_logs
        else feed.stream()
    )

    job.catch_up(stream)
    empty_df = job.results()
    assert empty_df.collect() == []
    feed.deliver(packet(200))
    write_log(tmp_path / "logs/a.log", [line("A")])
    assert job.finish(stream).dtypes == empty_df.dtypes


@parametrize_crash_points
def test_archive_deduplicates_packets_across_restarts(
    spark, feed, destination, committed
):
    valid = packet(0, seq=1)
    invalid = packet(None, seq=2)
    new_seq_copy = packet(0, seq=3)
    PacketArchive(spark, destination).catch_up(feed.deliver(valid, valid, invalid))
    with crash(committed):
        PacketArchive(spark, destination).catch_up(
            feed.deliver(new_seq_copy, packet(9_000, seq=4))
        )
    job = PacketArchive(spark, destination)
    archive = job.finish(feed.deliver(valid, invalid, packet(1, seq=5, delay=99_999)))
    assert sorted(row.seq for row in archive.collect()) == [1, 3, 4, 5]
    assert archive.filter("seq = 1").first().asDict() == valid
    assert [row.asDict() for row in job.quarantined().collect()] == [invalid]


def test_archive_reads_each_batch_once(spark, feed, destination):
    valid = packet(0, seq=1)
    invalid = packet(None, seq=2)
    batches = [
        [valid, valid, invalid],
        [packet(0, seq=3)],
        [valid, invalid, packet(9, seq=4)],
    ]
    for packets in batches:
        feed.deliver(*packets)
    query = PacketArchive(spark, destination).start(feed.stream())
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == list(
        map(len, batches)
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_archive_handles_empty_batches_nulls_and_key_conflicts(
    spark, tmp_path, feed, destination
):
    null_bytes = packet(0, seq=1, bytes=None)
    null_loaded_at = packet(1, seq=2, loaded_at=None)
    null_seq = packet(2, seq=None)
    missing_ips = packet(3, None, "", seq=3)
    conflicting_packets = [packet(4, seq=4), packet(4, seq=4, bytes=61)]
    last_packet = packet(6, seq=5)
    batches = [
        [],
        [null_bytes, null_bytes],
        [null_loaded_at, null_loaded_at],
        [null_seq, null_seq, missing_ips, *conflicting_packets],
        [null_seq, missing_ips, packet(5, seq=4), last_packet],
    ]
    for packets in batches:
        feed.deliver(*packets)
    job = PacketArchive(spark, destination)
    expected = [
        null_loaded_at,
        null_seq,
        missing_ips,
        *conflicting_packets,
        null_seq,
        last_packet,
    ]
    assert_rows_equal(
        job.finish(feed.stream()), make_packet_df(spark, expected).collect()
    )
    assert [row.asDict() for row in job.quarantined().collect()] == [null_bytes]
    commit_dirs = (tmp_path / "job/archive").glob("commit-*")
    tables = [Folder(spark, commit_dir).names() for commit_dir in commit_dirs]
    assert tables == [["packets", "quarantine"]] * len(batches)


def test_archive_ingests_files_regardless_of_age(spark, feed, destination):
    job = PacketArchive(spark, destination)
    for seq, days_old in enumerate([0, 8, 0], start=1):
        job.catch_up(feed.deliver(packet(seq, seq=seq), days_old=days_old))
    assert sorted(row.seq for row in job.results().collect()) == [1, 2, 3]


@parametrize_crash_points
def test_streaming_volume_updates_buckets_with_arbitrarily_late_data(
    spark, feed, destination, committed
):
    LiveVolume(spark, destination).catch_up(feed.deliver(packet(0), packet(5)))
    with crash(committed):
        LiveVolume(spark, destination).catch_up(feed.deliver(packet(5.5), packet(None)))
    result = LiveVolume(spark, destination).finish(
        feed.deliver(packet(5, delay=99_999))
    )
    assert_rows_equal(result, [(at(0), 1, 60, at(1)), (at(5), 3, 180, at(100_004))])


def test_running_job_picks_up_new_files(spark, feed, destination):
    job = LiveVolume(spark, destination)
    query = job.start(feed.stream(), interval="100 milliseconds")
    try:
        for expected_count in (1, 2):
            feed.deliver(packet(0))
            # The first call may return based on a directory listing that predates the new file.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_rows_equal(job.results().select("packets"), [(expected_count,)])
    finally:
        query.stop()


@pytest.mark.parametrize("kind", [LiveEntropyProfile, HostAlerts])
def test_late_packet_for_finalized_bucket_goes_to_side_output(
    spark, feed, destination, kind
):
    job = kind(
        spark, destination, make_hosts_df(spark, HOST) if kind is HostAlerts else HOST
    )
    job.catch_up(feed.deliver(packet(0), packet(900)))
    results = job.finish(
        feed.deliver(packet(0, "10.0.0.2"), *make_packets_from_sources(840, 9))
    )
    assert_rows_equal(job.late_packets().select("src_ip"), [("10.0.0.2",)])
    if kind is HostAlerts:
        assert_rows_equal(results, [(HOST, at(840), math.log(9), 0.0)])
    else:
        source_entropy = results.select("bucket_start", "in_src_ip")
        assert_rows_equal(source_entropy, [(at(0), 0.0), (at(840), math.log(9))])


@pytest.mark.parametrize("kind", [LiveEntropyProfile, HostAlerts])
def test_publish_does_not_read_open_bucket_counts(spark, feed, destination, kind):
    rows_read = []

    class RecordingJob(kind):
        def _publish(self, finalized_df, pending_commit, latest_bucket):
            rows_read.append(spark.read.parquet(*finalized_df.inputFiles()).count())
            super()._publish(finalized_df, pending_commit, latest_bucket)

    job = RecordingJob(
        spark, destination, make_hosts_df(spark, HOST) if kind is HostAlerts else HOST
    )
    job.finish(feed.deliver(packet(0), packet(60), *make_packets_from_sources(900, 50)))
    assert rows_read[0] == 2
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize("kind", [LiveEntropyProfile, HostAlerts])
def test_open_bucket_counts_are_read_without_schema_inference(
    spark, tmp_path, feed, destination, kind
):
    job = kind(
        spark, destination, make_hosts_df(spark, HOST) if kind is HostAlerts else HOST
    )
    job.catch_up(feed.deliver(packet(0, None), packet(0, None), packet(0, "")))
    table_dir = next((tmp_path / "job/output").glob("commit-*/buckets"))
    stored_counts = spark.read.parquet(str(table_dir)).select(
        *job._keys, "open_value.*", "n"
    )
    assert_rows_equal(job._open_counts(0), stored_counts.collect())
    for file in table_dir.glob("*.parquet"):
        # Deliberately corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"unreadable")
    assert job._open_counts(0).schema == stored_counts.schema


def test_streaming_profile_handles_empty_batches_nulls_and_late_packets(
    spark, feed, destination
):
    sources = [None, None, "", "10.0.0.1"]
    late_packet = packet(2, seq=9, delay=400)
    feed.deliver()
    feed.deliver(packet(None), packet(0, bytes=None))
    feed.deliver(*(packet(0, source, seq=1) for source in sources))
    feed.deliver(late_packet, late_packet, packet(0, seq=8, loaded_at=None))
    feed.deliver(
        *(packet(900, source, seq=None) for source in sources[1:]), packet(901)
    )
    job = LiveEntropyProfile(spark, destination, HOST)
    profile = job.finish(feed.stream()).select("bucket_start", "in_src_ip")
    assert_rows_equal(profile, [(at(0), entropy_of(sources)), (at(900), math.log(3))])
    assert_rows_equal(job.late_packets().select("seq"), [(8,), (9,), (9,)])


def test_late_packet_update_reads_only_its_compacted_partition(spark, tmp_path):
    keys = ["bucket_start"]
    backlog = HistogramBacklog(spark, str(tmp_path), keys, max_parts=2)
    batches = [
        [packet(0), packet(4_000), packet(8_000)],
        *([late_packet] for late_packet in make_packets_from_sources(0, 3)),
    ]
    for batch_id, packets in enumerate(batches):
        bucketed_df = tag_direction(
            bucket_usable_packets(make_packet_df(spark, packets)), HOST
        )
        backlog.add(feature_histograms(bucketed_df, keys), batch_id)
    updated_profile = backlog.revised_profile(backlog.read([3]), 3)
    assert_rows_equal(
        updated_profile.select("bucket_start", "in_src_ip"), [(at(0), math.log(4))]
    )
    partition_dirs = {
        path.rpartition("/")[0]
        for path in updated_profile.inputFiles()
        if "period=" in path
    }
    assert len(partition_dirs) == 2
    assert (
        len({partition_dir.rpartition("=")[2] for partition_dir in partition_dirs}) == 1
    )


@pytest.mark.parametrize("tasks_per_core", [2, 5])
def test_histogram_merge_parallelism_scales_with_row_count(
    spark, tmp_path, monkeypatch, tasks_per_core
):
    monkeypatch.setattr("tapsift.streaming.backlog._ROWS_PER_MERGE", 10, raising=False)
    task_count = tasks_per_core * spark.sparkContext.defaultParallelism
    batches = [
        [None, *map(str, range(1, rows_per_task * task_count))]
        for rows_per_task in (7, 3)
    ]
    backlog = HistogramBacklog(spark, str(tmp_path), ["bucket_start"])
    schema = "bucket_start timestamp_ntz, field_name string, field_value string, n long, bytes long"
    for batch_id, sources in enumerate(batches):
        rows = [(at(0), "in_src_ip", source, 1, 60) for source in sources]
        backlog.add(make_df(spark, rows, schema), batch_id)

    updated_profile = backlog.revised_profile(backlog.read([1]), 1)
    exchange_pattern = r"Exchange hashpartitioning\(.*field_value#\d+, (\d+)\)"
    _, partition_count, scan_plan = re.split(
        exchange_pattern, get_physical_plan(updated_profile)
    )
    assert int(partition_count) == task_count
    assert "Aggregate" not in scan_plan
    assert_rows_equal(
        updated_profile.select("in_src_ip"), [(entropy_of(batches[0] + batches[1]),)]
    )


def test_bucket_is_finalized_exactly_when_allowed_lateness_expires(
    spark, feed, destination
):
    feed.deliver(packet(0), packet(5_000, delay=-4_990), packet(299.5))
    feed.deliver(packet(0.9, "10.0.0.2", delay=300), packet(0, "10.0.0.3", delay=301))
    job = LiveEntropyProfile(spark, destination, HOST)
    job.catch_up(feed.stream())
    assert_rows_equal(
        job.results().select("bucket_start", "in_src_ip"), [(at(0), math.log(2))]
    )


@parametrize_crash_points
def test_bucket_is_emitted_exactly_once_after_allowed_lateness(
    spark, feed, destination, committed
):
    def make_job():
        return LiveEntropyProfile(spark, destination, HOST)

    def read_output():
        return make_job().results().select("bucket_start", "in_src_ip")

    future_packet = packet(5_000, delay=-4_990)
    make_job().catch_up(feed.deliver(packet(0), future_packet, packet(299.5)))
    assert_rows_equal(read_output(), [])

    on_time_packet = packet(0.9, "10.0.0.2", delay=300)
    late_packet = packet(0, "10.0.0.3", delay=301)
    with crash(committed):
        make_job().catch_up(feed.deliver(on_time_packet, late_packet))
    make_job().catch_up(feed.deliver(packet(299.5, delay=1.5)))
    assert_rows_equal(read_output(), [(at(0), math.log(2))])

    for _ in range(2):
        make_job().finish(feed.stream())
        assert_rows_equal(read_output(), [(at(0), math.log(2)), (at(299), 0.0)])
    assert_rows_equal(make_job().late_packets().select("src_ip"), [("10.0.0.3",)])
    with pytest.raises(RuntimeError, match="complete"):
        make_job().catch_up(feed.stream())


@parametrize_crash_points
def test_host_baselines_and_open_buckets_survive_restarts(
    spark, feed, destination, committed
):
    def make_job():
        return HostAlerts(spark, destination, make_hosts_df(spark, HOST, "172.16.0.1"))

    unmonitored_packets = make_packets_from_sources(120, 9, dst="172.16.9.9")
    initial_packets = [
        packet(0),
        *make_packets_from_sources(0, 9, dst="172.16.0.1"),
        packet(0, dst="172.16.9.9"),
    ]
    make_job().catch_up(
        feed.deliver(
            *initial_packets,
            *make_packets_from_sources(120, 8),
            *unmonitored_packets,
            *make_packets_from_sources(600, 4),
        )
    )
    expected_alerts = [(HOST, at(120), math.log(8), 0.0)]
    assert_rows_equal(make_job().results(), expected_alerts)

    with crash(committed):
        make_job().catch_up(
            feed.deliver(
                *make_packets_from_sources(601, 20)[4:], packet(700, dst="172.16.0.1")
            )
        )
    expected_alerts.append((HOST, at(600), math.log(20), 0.2 * math.log(8)))
    expected_alerts.append(("172.16.0.1", at(660), 0.0, math.log(9)))
    assert_rows_equal(make_job().finish(feed.stream()), expected_alerts)


@parametrize_crash_points
def test_sensor_scores_update_without_retraining(spark, feed, destination, committed):
    def make_job():
        return SensorScores(spark, destination, HOST, trained_until=at(180))

    with pytest.raises(RuntimeError, match="train"):
        make_job().catch_up(feed.stream())
    make_job().train(
        make_packet_df(
            spark,
            [
                *make_packets_from_sources(0, 1),
                *make_packets_from_sources(60, 2),
                *make_packets_from_sources(120, 3),
                *make_packets_from_sources(180, 9),
            ],
        )
    )
    make_job().catch_up(
        feed.deliver(
            *make_packets_from_sources(0, 9),
            *make_packets_from_sources(180, 3),
            *make_packets_from_sources(180, 2, sensor_id=2),
        )
    )
    untrained_sensor_row = (2, at(180), math.log(2), None)
    assert_rows_equal(
        make_job().results(), [(1, at(180), math.log(3), False), untrained_sensor_row]
    )

    with crash(committed):
        make_job().catch_up(feed.deliver(packet(9_000)))
    scores = make_job().finish(
        feed.deliver(*make_packets_from_sources(180, 4, delay=9_999)[3:])
    )
    assert_rows_equal(
        scores,
        [
            (1, at(180), math.log(4), True),
            (1, at(9_000), 0.0, False),
            untrained_sensor_row,
        ],
    )


@pytest.mark.parametrize("after_commits", [0, 1, 2])
def test_hourly_rankings_are_immutable_but_refits_include_late_packets(
    spark, feed, destination, after_commits
):
    def make_job():
        return HourlyTopAnomalies(spark, destination, HOST)

    make_job().catch_up(feed.deliver(*make_example_packets()[:7]))
    make_job().catch_up(feed.deliver(*make_example_packets()[7:]))
    assert_rows_equal(make_job().results(), [])

    with crash(committed=True, after_commits=after_commits):
        make_job().catch_up(
            feed.deliver(*make_packets_from_sources(1, 200, delay=7_200))
        )
    rankings = make_job().finish(feed.stream())
    expected_first_hour = [
        (at(3_600), row[0], at(int(row[1][-2:])), row[-1])
        for row in EXPECTED_RANKING[:5]
    ]
    assert_rows_equal(
        [row for row in rankings.collect() if row.as_of == at(3_600)],
        expected_first_hour,
        tolerance=1e-6,
    )
    top_buckets = rankings.filter("place = 1").select("as_of", "bucket_start")
    assert_rows_equal(top_buckets, [(at(3_600), at(2)), (at(10_800), at(1))])


def test_hour_with_too_few_buckets_has_no_ranking(spark, feed, destination):
    stream = feed.deliver(*map(packet, (0, 3_600, 3_601, 3_602, 3_603)))
    assert_rows_equal(HourlyTopAnomalies(spark, destination, HOST).finish(stream), [])


@parametrize_crash_points
def test_open_bucket_survives_log_rotation_and_restarts(
    spark, tmp_path, destination, committed
):
    def ingest_log(file_name, *lines):
        write_log(tmp_path / "logs" / file_name, lines)
        job = RotatingLogReports(spark, destination, HOST)
        job.catch_up(follow_packet_log(spark, str(tmp_path / "logs")))
        return job

    job = ingest_log("1.log", line("A"), line(" B"))
    closed_buckets = [(1, "A", 60, 1, 0.0, 0.0, 0.0)]
    assert_rows_equal(job.results(), closed_buckets)
    with crash(committed):
        ingest_log("2.log", "tap restarted")
    job = ingest_log(
        "3.log", line(" B", src="10.0.0.2"), line("B", src=HOST), line("A")
    )
    closed_buckets += [
        (2, "B", 120, 2, math.log(2), 0.0, 0.0),
        (3, "B", 60, 1, 0.0, 0.0, 0.0),
    ]
    assert_rows_equal(job.results(), closed_buckets)
    assert_rows_equal(job.quarantined(), [("2.log", 1, "short", "tap restarted")])


def test_line_numbers_continue_across_replay_batches(spark, tmp_path, destination):
    rows = [("a.log", n, str(n)) for n in range(1, 41)]
    lines = make_df(spark, rows, "file_name string, line_no long, line string")
    job = RotatingLogReports(spark, destination, HOST)
    assert_rows_equal(
        job.reprocess(replay_log(lines, str(tmp_path / "logs"), batches=2)), []
    )
    assert_rows_equal(job.quarantined().drop("reject_reason"), rows)


@parametrize_crash_points
def test_each_log_file_is_reported_exactly_once(
    spark, tmp_path, destination, committed
):
    def run_job():
        job = DeliveredLogReports(spark, destination, HOST)
        job.catch_up(follow_packet_log(spark, str(tmp_path / "logs")))
        return job

    def list_report_files():
        return set((tmp_path / "job/reports").rglob("*"))

    write_log(tmp_path / "logs/b.log", map(line, "AAB"))
    run_job()
    os.utime(
        write_log(tmp_path / "logs/a.log", [*map(line, "BCC"), "", line("B")]),
        (1e9, 1e9),
    )
    with crash(committed):
        run_job()
    job, files_before = run_job(), list_report_files()
    reports = job.results().select(
        "file_name", "bucket", "packet_number", "entropy_srcip"
    )
    assert_rows_equal(
        reports, [("a.log", 1, 1, 0.0), ("a.log", 2, 2, 0.0), ("b.log", 1, 2, 0.0)]
    )
    processed_files = job.finished_files().select("file_name", "line_count")
    assert_rows_equal(processed_files, [("a.log", 5), ("b.log", 3)])
    run_job()
    assert list_report_files() == files_before
    write_log(tmp_path / "logs/again/b.log", map(line, "AAB"))
    assert (run_job().results().count(), job.finished_files().count()) == (3, 2)
    write_log(tmp_path / "logs/next-day/b.log", map(line, "ABB"))
    write_log(tmp_path / "logs/twin.log", map(line, "AAB"))
    new_reports = (
        run_job()
        .results()
        .filter("file_name > 'c'")
        .select("file_name", "packet_number")
    )
    assert_rows_equal(new_reports, [("next-day/b.log", 1), ("twin.log", 2)])
