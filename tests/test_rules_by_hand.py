"""Check analysis thresholds, tie-breaking and null handling against hand-computed values."""

from itertools import accumulate, product
from math import log, sqrt

import pytest
from pyspark.sql import functions as F

from tapsift.analyses import (
    baselines,
    compromise,
    divergence,
    entropies,
    scans,
    subspace,
    triage,
    volume,
)
from tapsift.analyses.profiles import build_capture_profile
from tapsift.operators.pca import fit_pca
from tapsift.operators.profiles import MODEL_FEATURES
from tapsift.sources.tables import SCHEMAS
from tests.support import (
    HOST,
    assert_rows_equal,
    at,
    make_df,
    packet,
    make_packet_df,
    make_hosts_df,
)

# Entropy of the distribution (2/3, 1/3).
TWO_TO_ONE_ENTROPY = log(3) - 2 / 3 * log(2)

# Six points centred on (5, 5, 5), with variances 18/5, 8/5 and 2/5 along the first three features.
CROSS_POINTS = [(8, 5, 5), (2, 5, 5), (5, 7, 5), (5, 3, 5), (5, 5, 6), (5, 5, 4)]


def profile(spark, points, start_second=0):
    """Build a profile with a one-second bucket per point, padding missing features with 0."""
    rows = [
        (at(start_second + second), *map(float, (*point, 0, 0)[:5]))
        for second, point in enumerate(points)
    ]
    feature_schema = ", ".join(f"{name} double" for name in MODEL_FEATURES)
    return make_df(spark, rows, f"bucket_start timestamp_ntz, {feature_schema}")


def sources(second, source_count, **fields):
    return [packet(second, f"10.1.0.{i}", **fields) for i in range(source_count)]


def test_volume_by_direction(spark):
    packets = [
        *[packet(0, HOST, "10.0.0.1", bytes=2_000_000_000)] * 2,
        packet(0.5, None, bytes=-10),
        packet(0.999999, f"{HOST} ", None),
        packet(0, bytes=None),
        packet(None),
        packet(1, dst="10.9.9.9"),
        packet(2),
        packet(3, bytes=None),
    ]
    expected = [
        (at(0), 4, 4_000_000_050, 2, 4_000_000_000, 2, 50, 1),
        (at(1), 1, 60, 0, 0, 1, 60, 1),
    ]
    assert_rows_equal(
        volume.compute_volume_by_direction(make_packet_df(spark, packets), HOST),
        expected,
    )


def test_size_bins_truncate_toward_zero_and_do_not_overflow(spark):
    packets = [
        packet(0, bytes=size) for size in (-100, -1, 0, 99, 100, 100, 199, 1_500, None)
    ]
    packets += [packet(9, HOST, bytes=2**31 - 1), packet(None)]
    expected = [
        ("in", 0, 1, -100, 1 / 8, 1 / 8),
        ("in", 100, 3, 98, 3 / 8, 4 / 8),
        ("in", 200, 3, 399, 3 / 8, 7 / 8),
        ("in", 1_600, 1, 1_500, 1 / 8, 1.0),
        ("out", 2_147_483_700, 1, 2**31 - 1, 1.0, 1.0),
    ]
    assert_rows_equal(
        volume.compute_size_distribution(make_packet_df(spark, packets), HOST), expected
    )


def test_top_talkers_rank_by_bytes_then_packets_then_address(spark):
    tied_sources = [None, "", "B", "a", "b", "c", "d", "z", "é"]
    packets = [packet(0, source, bytes=100) for source in tied_sources]
    packets += [packet(1, "y", None, bytes=150), packet(2, "y", bytes=-50)]
    packets += [packet(59, "x", bytes=101), packet(60, "é")]
    expected = [
        (at(0), 1, "x", 101, 1, 1),
        (at(0), 2, "y", 100, 2, 2),
        (at(60), 1, "é", 60, 1, 1),
    ]
    expected += [
        (at(0), rank, source, 100, 1, 1)
        for rank, source in enumerate(tied_sources[:8], 3)
    ]
    assert_rows_equal(volume.find_top_talkers(make_packet_df(spark, packets)), expected)


def test_volume_outlier_requires_over_ten_deviations_and_ten_minutes_of_data(spark):
    sizes_by_host = {
        "flat": [50] * 8 + [60, 61],
        "even": [10, 10, 10, 10, 10, 15, 15, 15, 37, 38],
        "brief": [50] * 8 + [9_000],
        None: [50] * 9 + [9_000],
    }
    packets = [
        packet(60 * minute, dst=host, bytes=size)
        for host, sizes in sizes_by_host.items()
        for minute, size in enumerate(sizes)
    ]
    expected = [
        ("flat", "bytes", at(540), 61, 50.0, 0.0),
        ("even", "bytes", at(540), 38, 12.5, 2.5),
    ]
    assert_rows_equal(
        volume.detect_volume_outliers(make_packet_df(spark, packets)), expected
    )


def test_model_summary_reports_variances_explained_ratios_and_means(spark):
    summary = subspace.describe_model(
        spark, fit_pca(profile(spark, CROSS_POINTS), MODEL_FEATURES)
    )
    expected = [
        (
            component,
            name,
            float(position == component),
            variance,
            variance / 5.6,
            5.0 * (position <= 3),
        )
        for component, variance in ((1, 3.6), (2, 1.6))
        for position, name in enumerate(MODEL_FEATURES, 1)
    ]
    assert_rows_equal(summary, expected)


def test_explained_variance_is_null_when_buckets_differ_only_in_size(spark):
    packets = [row for second in range(12) for row in sources(second, 3) * (second + 1)]
    profile_df = build_capture_profile(make_packet_df(spark, packets), HOST)
    summary = subspace.describe_model(spark, fit_pca(profile_df, MODEL_FEATURES))
    assert_rows_equal(summary.select("explained_share"), [(None,)] * 10)
    assert_rows_equal(
        subspace.compute_hourly_drift(profile_df), [(at(0), 11, None, None)]
    )


def test_drift_skips_sparse_hours_and_compares_subspaces(spark):
    rotated_points = [(x, z, y) for x, y, z in CROSS_POINTS]
    profile_df = profile(spark, CROSS_POINTS).union(
        profile(spark, CROSS_POINTS[:4], 3_600)
    )
    profile_df = profile_df.union(profile(spark, rotated_points, 7_200))
    profile_df = profile_df.union(
        profile(spark, [*rotated_points[:4], (5, 5, 5)], 10_800)
    )
    expected = [
        (at(0), 6, 26 / 28, None),
        (at(7_200), 6, 26 / 28, 0.5),
        (at(10_800), 5, 1.0, 1.0),
    ]
    assert_rows_equal(subspace.compute_hourly_drift(profile_df), expected)


def test_centred_scores_break_ties_by_latest_bucket(spark):
    ranked_scores = zip(
        [3.0, 3.0, 2.0, 2.0, 0.0, 0.0], [2.5] * 4 + [0.0] * 2, [2, 1, 4, 3, 6, 5]
    )
    expected = [(at(second), *row) for second, row in enumerate(ranked_scores)]
    assert_rows_equal(
        subspace.compute_centred_scores(profile(spark, CROSS_POINTS)), expected
    )
    expected_collinear = [(at(0), 3.0, None, 2), (at(1), 3.0, None, 1)]
    assert_rows_equal(
        subspace.compute_centred_scores(profile(spark, CROSS_POINTS[:2])),
        expected_collinear,
    )


@pytest.mark.parametrize(
    ("heights", "alerts"), [((3, -2, -1, 0), 1), ((2, -2, 0, 0), 0)]
)
def test_residual_anomaly_must_exceed_199th_of_200_residuals(spark, heights, alerts):
    off_plane = [(0, 0, 0, height, height) for height in heights]
    in_plane = [(x, y, 0) for x, y in product((-9, 9), (-5, 5))] * 49
    result = subspace.detect_residual_anomalies(profile(spark, off_plane + in_plane))
    assert_rows_equal(result, [(at(0), 18.0, 8.0, "in_src_port")] * alerts)


def test_trimmed_pca_excludes_outlier_and_latest_tied_bucket(spark):
    points = [
        (0, 0, 2),
        (0, 0, 0),
        (1, 1, 0),
        (2, 1, 0),
        *product((-9, 9), (-5, 5), [0] * 9),
    ]
    expected = [(at(n), 4.0 * (n == 0), n not in (0, 39)) for n in range(40)]
    assert_rows_equal(
        subspace.fit_trimmed_pca(profile(spark, points), fits=3), expected
    )


def test_contributors_break_ties_by_nulls_first_then_byte_order(spark):
    packets = [packet(5.5, source) for source in ("z", "z", "a", "B", None)]
    packets += [packet(4.999999, "a"), packet(6, "a"), packet(5, "a", bytes=None)]
    anomalies = make_df(spark, [(at(5), 5)], "bucket_start timestamp_ntz, packets long")
    result = triage.contributors(make_packet_df(spark, packets), anomalies).drop(
        "bucket_start"
    )
    expected = [
        ("src_ip", 1, "z", 2, 0.4),
        ("src_ip", 2, None, 1, 0.2),
        ("src_ip", 3, "B", 1, 0.2),
    ]
    constant_fields = {"dst_ip": HOST, "src_port": "5000", "dst_port": "80"}
    assert_rows_equal(
        result,
        expected
        + [(name, 1, value, 5, 1.0) for name, value in constant_fields.items()],
    )


def test_entropy_variants_for_half_quarter_quarter_distribution(spark):
    source_sizes = [("a", 10), ("a", 10), (None, 10), ("b", -5)]
    packets = make_packet_df(
        spark, [packet(0, source, bytes=size) for source, size in source_sizes]
    )
    src_ip_row = (
        "src_ip",
        3,
        1.5 * log(2),
        1.5 * log(2) / log(3),
        log(8 / 3),
        log(2),
        TWO_TO_ONE_ENTROPY,
    )
    constant_rows = [
        (name, 1, *[0.0] * 5) for name in ("dst_ip", "src_port", "dst_port")
    ]
    assert_rows_equal(
        entropies.compute_entropy_variants(packets).drop("bucket_start"),
        [src_ip_row, *constant_rows],
    )


def test_mutual_information_for_independent_and_dependent_sources_and_ports(spark):
    packets = [
        packet(0, src, dst_port=port) for src, port in product(("a", None), ("", None))
    ]
    packets += [
        packet(60, "1", dst_port="23"),
        packet(60, "12", dst_port="3"),
        packet(120, HOST),
    ]
    expected = [
        (at(0), log(4), log(2), log(2), 0.0),
        (at(60), log(2), 0.0, 0.0, log(2)),
    ]
    assert_rows_equal(
        entropies.compute_source_port_mutual_information(
            make_packet_df(spark, packets), HOST
        ),
        expected,
    )


def test_prefix_entropy_uses_only_canonical_ipv4_sources(spark):
    excluded_sources = (
        HOST,
        None,
        "10.0.0.01",
        "10.0.0.256",
        " 10.0.0.3",
        "10.0.0.3\n",
        "::1",
    )
    packets = [
        packet(0, source)
        for source in ("10.0.0.1", "10.0.0.2", "10.0.1.1", *excluded_sources)
    ]
    expected = [(8, 1, 0.0), (16, 1, 0.0), (24, 2, TWO_TO_ONE_ENTROPY), (32, 3, log(3))]
    result = entropies.compute_prefix_entropy(make_packet_df(spark, packets), HOST)
    assert_rows_equal(result.drop("bucket_start"), expected)


def test_kl_divergence_breaks_ties_by_nulls_first_then_lowest_value(spark):
    packets = make_packet_df(spark, map(packet, (0, 0, 60, 60), ("a", None, "b", "C")))
    result = divergence.compute_kl_divergence(packets)
    expected = [
        (at(0), "src_ip", log(2), None, log(2) / 2),
        (at(60), "src_ip", log(2), "C", log(2) / 2),
        *((at(second), "dst_port", 0.0, "80", 0.0) for second in (0, 60)),
    ]
    assert_rows_equal(
        result.filter(F.col("field_name").isin("src_ip", "dst_port")), expected
    )


def test_rolling_baseline_requires_five_active_minutes_in_last_thirty(spark):
    baseline_minutes = {
        "five": (1, 2, 3, 4, 5),
        "four": (0, 2, 3, 4, 5),
        "unwatched": (1, 2, 3, 4, 5),
    }
    packets = [
        packet(60 * minute, dst=host)
        for host, minutes in baseline_minutes.items()
        for minute in minutes
    ]
    packets += [
        row for host in baseline_minutes for row in sources(31 * 60, 2, dst=host)
    ]
    hosts = make_hosts_df(spark, "five", "four")
    result = baselines.detect_rolling_baseline_anomalies(
        make_packet_df(spark, packets), hosts
    )
    assert_rows_equal(
        result, [("five", "src_ip", at(31 * 60), log(2), 0.0, log(2) / 0.1)]
    )


def test_historical_baseline_requires_twenty_distinct_valid_rows(spark):
    invalid_rows = [("x", "NaN"), ("y", "9")]
    history_by_host = {
        "over": [(str(n), "7.6E-1") for n in range(19)]
        + [(None, "0.76"), *invalid_rows],
        "exactly three": [(str(n), "0.75") for n in range(20)],
        "repeats": [(str(n % 19), "5.0") for n in range(40)],
        "spread": [(str(n), f"{4 + 2 * (n % 2)}.0") for n in range(20)],
    }
    rows = [
        (1, host, *row, None, None)
        for host, host_rows in history_by_host.items()
        for row in host_rows
    ]
    packets = make_packet_df(spark, [packet(0, dst=host) for host in history_by_host])
    expected = [
        ("over", at(0), 0.0, 0.76, -3.04),
        ("spread", at(0), 0.0, 5.0, -5 / sqrt(20 / 19)),
    ]
    history = make_df(spark, rows, SCHEMAS["entropy_history"])
    assert_rows_equal(
        baselines.detect_historical_baseline_anomalies(packets, history), expected
    )


def test_scan_detection_requires_thirteen_uniformly_probed_targets(spark):
    def make_probes(source, host_count, port_count, flag="S"):
        targets = product(range(host_count), range(port_count))
        return [
            packet(0, source, f"h{h}", dst_port=str(p), tcp_flag=flag)
            for h, p in targets
        ]

    packets = (
        make_probes("sweep", 13, 12)
        + make_probes("ports", 1, 13)
        + make_probes("block", 13, 13)
    )
    packets += (
        make_probes("twelve", 12, 12)
        + make_probes("answers", 13, 1, "SA")
        + make_probes(None, 13, 1)
    )
    packets += [packet(0, "ports", "other", dst_port=None, tcp_flag="S")]
    expected = [
        ("sweep", at(0), 156, 13, 12, log(13), log(12), "host_sweep"),
        ("ports", at(0), 13, 1, 13, 0.0, log(13), "port_scan"),
        ("block", at(0), 169, 13, 13, log(13), log(13), "block_scan"),
    ]
    assert_rows_equal(scans.detect_scanners(make_packet_df(spark, packets)), expected)


def test_beaconing_requires_twenty_near_constant_intervals(spark):
    intervals = {
        "rounded up": [9.5, 0] * 20,
        "too quick": [9.499] * 20,
        "nineteen": [10] * 19,
        "two lengths": [30, 20] * 10,
        "three lengths": [10, 20, 30] * 7,
    }
    packets = [
        packet(time, source)
        for source in intervals
        for time in accumulate(intervals[source], initial=0)
    ]
    expected = [
        ("rounded up", HOST, 20, 10, 0.0),
        ("two lengths", HOST, 20, 20, log(2)),
    ]
    assert_rows_equal(
        compromise.detect_beaconing(make_packet_df(spark, packets)), expected
    )
