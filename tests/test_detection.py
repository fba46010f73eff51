"""End-to-end tests for the detection jobs, using a log with precomputed expected results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapsift.analyses.profiles import build_capture_profile, build_log_profile
from tapsift.operators.pca import fit_pca, fit_pca_by_group
from tapsift.operators.profiles import ALL_FEATURES, MODEL_FEATURES, OUTBOUND_FEATURES
from tapsift.operators.ranking import sort_by_score
from tapsift.plans import detection
from tapsift.plans.evidence import export_evidence
from tapsift.plans.saved_model import load_model, train_and_save
from tapsift.queries import anomalies
from tapsift.sources.packet_log import PacketLog
from tests.support import (
    HOST,
    assert_rows_equal,
    at,
    make_df,
    line,
    packet,
    make_packet_df,
    write_log,
)
from tests.worked_example import (
    EXPECTED_EIGENVALUES,
    LOG_LINES,
    EXPECTED_LOADINGS,
    EXPECTED_PROFILE,
    EXPECTED_RANKING,
    make_example_packets,
)

REPORT_COLUMNS = {
    "topx": ["packet_time", "pca_d1", "pca_d2"],
    "pcaTime": ["pca_time", "pca_d1", "pca_d2"],
    "bytesNumTime": ["bytes_time", "packet_bytes", "packet_number"],
    "entropyTime": [
        "entropy_time",
        "entropy_srcip",
        "entropy_srcport",
        "entropy_dstport",
    ],
}
RANKING_COLUMNS = ("place", "packet_time", "pca_d1", "pca_d2", "score")


@pytest.fixture(scope="module")
def log_path(tmp_path_factory):
    return write_log(tmp_path_factory.mktemp("logs") / "night.log", LOG_LINES)


@pytest.fixture(scope="module")
def log(spark, log_path):
    return PacketLog.read(spark, log_path)


def test_log_profile_computes_volume_and_all_entropy_features(log):
    profile_df = build_log_profile(log, HOST, ALL_FEATURES, drop_last=False)
    assert_rows_equal(profile_df.drop("bucket"), EXPECTED_PROFILE, tolerance=1e-6)


def test_log_profile_supports_outbound_only_features(log):
    profile_df = build_log_profile(log, HOST, OUTBOUND_FEATURES)
    assert_rows_equal(
        profile_df.drop("bucket"),
        [row[:9] for row in EXPECTED_PROFILE[:-1]],
        tolerance=1e-6,
    )


@pytest.mark.parametrize("partitions", [1, 6])
def test_pca_loadings_and_signs_are_independent_of_partitioning(log, partitions):
    profile_df = build_log_profile(log, HOST).repartition(partitions)
    global_model = fit_pca(profile_df, MODEL_FEATURES)
    group_model = fit_pca_by_group(
        profile_df.withColumn("g", F.lit("all")), ["g"], MODEL_FEATURES
    ).first()
    for model in (global_model, group_model):
        assert np.array(model.components) == pytest.approx(
            np.array(EXPECTED_LOADINGS), abs=1e-6
        )
        assert model.eigenvalues == pytest.approx(EXPECTED_EIGENVALUES, abs=1e-6)


@pytest.mark.parametrize("bucketing", ["run", "label"])
def test_ranking_is_uncentred_and_breaks_ties_by_latest_bucket(
    spark, log_path, bucketing
):
    result = detection.detect_in_log(
        PacketLog.read(spark, log_path, bucketing), HOST, k=10
    )
    assert_rows_equal(
        result.top.select(*RANKING_COLUMNS), EXPECTED_RANKING, tolerance=1e-6
    )
    times_by_score = [
        row.packet_time for row in sort_by_score(result.scored, "bucket").collect()
    ]
    assert times_by_score == [row[1] for row in reversed(EXPECTED_RANKING)]


def test_late_line_starts_new_run_bucket_but_reuses_label_bucket(spark, tmp_path):
    path = write_log(tmp_path / "a.log", map(line, "AABAC"))
    expected = {"run": [("A", 2), ("B", 1), ("A", 1)], "label": [("A", 3), ("B", 1)]}
    for bucketing, counts in expected.items():
        profile_df = build_log_profile(PacketLog.read(spark, path, bucketing), HOST)
        assert_rows_equal(profile_df.select("packet_time", "packets"), counts)


def test_detection_handles_many_buckets_and_large_byte_totals(spark, tmp_path):
    lines = [
        line(str(label), size="2000000000") for label in range(10_002) for _ in range(2)
    ]
    log = PacketLog.read(spark, write_log(tmp_path / "long.log", lines))
    top_df = detection.detect_in_log(log, HOST, k=1).top
    assert_rows_equal(
        top_df.select("bucket", "total_bytes", "score"), [(10_001, 4_000_000_000, 0.0)]
    )


def test_entropy_is_unchanged_when_every_packet_is_duplicated(spark):
    original_df, duplicated_df = (
        build_capture_profile(
            make_packet_df(spark, make_example_packets() * copies),
            HOST,
            features=ALL_FEATURES,
        )
        for copies in (1, 2)
    )
    assert_rows_equal(
        duplicated_df.select(*ALL_FEATURES), original_df.select(*ALL_FEATURES).collect()
    )


def test_port_entropy_compares_raw_strings_and_counts_nulls(spark):
    ports = ["80", "080", '"80"', "80 ", "", None]
    packets_df = make_packet_df(
        spark, [packet(0, src=None, dst_port=port) for port in ports]
    )
    profile_df = build_capture_profile(packets_df, HOST, drop_last=False)
    assert_rows_equal(
        profile_df.select("in_packets", "in_dst_port"), [(6, math.log(6))]
    )


def test_event_log_with_one_closed_hour_has_no_anomalies(spark):
    schema = (
        "ts timestamp_ntz, user_id long, event_type string, value double, props string"
    )
    events_df = make_df(
        spark, [(at(hour * 3_600), 1, "view", 2.0, "{}") for hour in (0, 1)], schema
    )
    assert detection.detect_in_events(events_df).collect() == []


def test_saved_model_scores_buckets_against_training_distribution(spark, tmp_path):
    path = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError):
        load_model(spark, path)
    profile_df = build_capture_profile(
        make_packet_df(spark, make_example_packets()), HOST
    )
    train_and_save(profile_df, path)
    train_and_save(profile_df, path, features=["in_src_ip", "out_size"])
    assert load_model(spark, path).model.features == ["in_src_ip", "out_size"]

    reordered_df = profile_df.select(sorted(profile_df.columns))
    scored_df = load_model(spark, path, version=0).score(reordered_df)
    expected = [(row[-1], max(8 - row[0], 2) / 7) for row in EXPECTED_RANKING]
    assert_rows_equal(
        scored_df.select("score", "training_share"), expected, tolerance=1e-6
    )


def test_evidence_export_is_partitioned_by_anomaly(spark, tmp_path):
    packets_df = make_packet_df(spark, map(packet, (7.999999, 8, 12.999999, 13, 30)))
    top_df = make_df(
        spark, [(1, at(10)), (2, at(11))], "place int, bucket_start timestamp_ntz"
    )
    evidence_df = export_evidence(packets_df, top_df, str(tmp_path / "evidence"))
    assert_rows_equal(
        evidence_df.select("place", "seq"), [(1, 2), (1, 3), (2, 3), (2, 4)]
    )
    assert {partition_dir.name for partition_dir in tmp_path.glob("evidence/*/")} == {
        "place=1",
        "place=2",
    }


def test_anomaly_ranking_is_sorted_by_rank(spark, sample_dir):
    ranks = [
        row.place for row in anomalies.anomaly_ranking(spark, sample_dir).collect()
    ]
    assert ranks == list(range(1, len(ranks) + 1))
