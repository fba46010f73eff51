"""Edge-case tests for the analyses, using small handcrafted packet datasets."""

import math
from collections import defaultdict
from datetime import datetime
import random

import pytest

from tapsift.analyses import entropies, estimates, floods, incidents, learning, network
from tapsift.analyses.baselines import add_ewma_levels
from tapsift.analyses.compromise import detect_large_uploads
from tapsift.analyses.divergence import compute_source_churn
from tapsift.analyses.incidents import HOST_INTERVAL_KEYS, TicketPieces
from tapsift.analyses.learning import aggregate_traffic_totals
from tapsift.analyses.profiles import build_host_profile
from tapsift.analyses.scans import detect_brute_force
from tapsift.analyses.sensors import compute_max_packet_gaps, compute_sensor_health
from tapsift.analyses.subspace import ceil_fraction
from tapsift.analyses.triage import group_anomaly_episodes
from tapsift.operators.directions import tag_direction
from tests.support import (
    HOST,
    assert_rows_equal,
    at,
    entropy_of,
    make_df,
    packet,
    make_packet_df,
    make_hosts_df,
)

INCIDENT_SCHEMA = (
    "incident_id long, host_ip string, "
    "started_at timestamp_ntz, ended_at timestamp_ntz, kind string"
)


def make_incidents_df(spark, *intervals):
    rows = [
        (incident_id, HOST, at(start), None if end is None else at(end), kind)
        for incident_id, (start, end, kind) in enumerate(intervals)
    ]
    return make_df(spark, rows, INCIDENT_SCHEMA)


def test_host_profile_counts_both_endpoints_and_self_traffic_once(spark):
    other_host = "172.16.0.1"
    packets_df = make_packet_df(
        spark, [packet(0, other_host, HOST), packet(0, HOST, HOST), packet(0, None)]
    )
    profile_df = build_host_profile(
        packets_df, make_hosts_df(spark, HOST, other_host, "172.16.0.2")
    )
    counts_df = profile_df.select("host_ip", "out_packets", "in_packets")
    assert_rows_equal(counts_df, [(HOST, 1, 2), (other_host, 1, 0)])


def test_sensor_health_detects_out_of_order_packets_across_blocks(spark):
    packets_df = make_packet_df(
        spark, map(packet, (50, None, None, None, 1, 2, 50, 51, 3))
    )
    health_df = compute_sensor_health(packets_df.union(packets_df), block_positions=2)
    assert_rows_equal(health_df, [(1, 18, 9, 3, 3, 0, 47_000_000)])


@pytest.mark.parametrize(
    ("seconds", "micros"),
    [
        ([3], None),
        ([3, 3], 0),
        ([1, 2, 9, 11], 7_000_000),
        ([9, 10, 11, 19.5], 8_500_000),
    ],
)
def test_max_packet_gap_includes_gaps_within_a_time_bucket(spark, seconds, micros):
    packets_df = make_packet_df(spark, map(packet, seconds))
    assert_rows_equal(
        compute_max_packet_gaps(packets_df.union(packets_df)), [(1, micros)]
    )


def test_flow_ends_only_when_idle_time_exceeds_one_minute(spark):
    packets_df = make_packet_df(
        spark, [packet(s, src=None) for s in (59, 119, 119, 179.000001, 200)]
    )
    flows_df = entropies.flows(packets_df).select("started", "length")
    assert_rows_equal(flows_df, [(at(59), 3), (at(179.000001), 2)])


@pytest.mark.parametrize(("length", "slide"), [(4, 4), (6, 2), (40, 1)])
def test_sliding_entropy_matches_reference_for_any_overlap(spark, length, slide):
    rng = random.Random(length)
    records = [(rng.randrange(90), f"10.0.0.{rng.randrange(4)}") for _ in range(60)]
    packets_df = make_packet_df(spark, [packet(*fields) for fields in records])
    starts = range(-length, 90, slide)
    windows = {
        start: [src for s, src in records if start <= s < start + length]
        for start in starts
    }
    expected = [
        (at(start), len(xs), float(entropy_of(xs)))
        for start, xs in windows.items()
        if xs
    ]
    actual_df = entropies.compute_sliding_entropy(packets_df, HOST, length, slide)
    assert_rows_equal(
        actual_df.select("window_start", "packets", "entropy_srcip"), expected
    )


def test_entropy_by_width_supports_non_divisible_widths(spark):
    packets_df = make_packet_df(spark, map(packet, (1, 2, 3)))
    actual_df = entropies.compute_entropy_by_width(packets_df, HOST, [3, 2, 6])
    expected = [
        (2, at(0), 1),
        (2, at(2), 2),
        (3, at(0), 2),
        (3, at(3), 1),
        (6, at(0), 3),
    ]
    assert_rows_equal(
        actual_df.select("width_seconds", "bucket_start", "packets"), expected
    )


@pytest.mark.parametrize("widths", [(1, 10, 60, 600, 3600), (4, 6)])
def test_entropy_by_width_counts_null_and_malformed_values_per_column(spark, widths):
    raw_values = [None, "", "80", "080", "80 "]
    fields = ("src_ip", "src_port", "dst_port")
    epoch = (datetime(1970, 1, 1) - at(0)).total_seconds()
    times = [
        0,
        0.5,
        1,
        9,
        61,
        3_599,
        3_600,
        epoch - 3_601,
        epoch - 1,
        epoch - 0.5,
        epoch,
    ]
    records = [
        (
            times[n % len(times)],
            raw_values[n % 5],
            raw_values[n % 3],
            raw_values[n * n % 5],
        )
        for n in range(60)
    ]
    packets = [
        packet(second, seq=seq, **dict(zip(fields, values)))
        for seq, (second, *values) in enumerate(records)
    ]
    excluded = [packet(None), packet(0, bytes=None), packet(0, HOST)]
    buckets = defaultdict(list)
    for second, *values in records + records[:9]:
        for width in widths:
            buckets[width, at(second // width * width)].append(values)
    expected = [
        (*bucket, len(rows), *map(entropy_of, zip(*rows)))
        for bucket, rows in buckets.items()
    ]
    for input_packets, rows in (
        (packets + packets[:9] + excluded, expected),
        (excluded, []),
        ([], []),
    ):
        assert_rows_equal(
            entropies.compute_entropy_by_width(
                make_packet_df(spark, input_packets), HOST, widths
            ),
            rows,
        )


@pytest.mark.parametrize("count", [0, 1, 4])
def test_correlations_are_null_without_variance(spark, count):
    df = make_df(
        spark, [(n, -2.0 * n, 0.1) for n in range(count)], "a long, b double, c double"
    )
    expected = [
        ("a", "b", -1.0 if count > 1 else None),
        ("a", "c", None),
        ("b", "c", None),
    ]
    assert_rows_equal(entropies.compute_correlations(df, ["c", "b", "a"]), expected)


def test_source_churn_divergence_ranges_from_zero_to_ln_two(spark):
    records = [(0, None), (0, "a"), (180, "a"), (180, None), (240, "b"), (300, "a")]
    churn_df = compute_source_churn(
        make_packet_df(spark, [packet(*fields) for fields in records]), HOST
    )
    expected = [
        (at(0), 2, 2, None, None),
        (at(180), 2, 0, at(0), 0.0),
        (at(240), 1, 1, at(180), math.log(2)),
        (at(300), 1, 0, at(240), math.log(2)),
    ]
    assert_rows_equal(churn_df, expected)


def test_handshake_completes_when_ack_follows_within_five_seconds(spark):
    expected_by_delay = {-0.000001: False, 0: True, 1: True, 5: True, 5.000001: False}
    cases = [(start, delay) for start in (55, 59.5) for delay in expected_by_delay]
    packets = [
        packet(start, str((start, delay)), tcp_flag="S") for start, delay in cases
    ]
    packets += [
        packet(start + delay, str((start, delay)), tcp_flag="A")
        for start, delay in cases
    ]
    actual_df = floods.match_tcp_handshakes(make_packet_df(spark, packets)).select(
        "src_ip", "finished"
    )
    assert_rows_equal(
        actual_df, [(str(case), expected_by_delay[case[1]]) for case in cases]
    )


def test_reflection_detection_excludes_recently_queried_servers(spark):
    responses = [
        packet(120, f"10.0.0.{n}", src_port="53", tcp_flag=None) for n in range(7)
    ]
    requests = [
        packet(second, HOST, f"10.0.0.{n}", dst_port=port, tcp_flag=None)
        for n, (second, port) in enumerate(
            [(120, "53"), (60, "53"), (59, "53"), (120, "123")]
        )
    ]
    actual_df = floods.detect_reflection_attacks(
        make_packet_df(spark, responses + requests)
    )
    assert_rows_equal(actual_df, [(HOST, "53", at(120), 5, 5, 300, math.log(5))])


def test_brute_force_detection_ignores_retransmissions(spark):
    attempts = [packet(n, "10.0.0.1", src_port=str(n), tcp_flag="S") for n in range(8)]
    retransmissions = [packet(n, "10.0.0.2", tcp_flag="S") for n in range(50)]
    actual_df = detect_brute_force(make_packet_df(spark, attempts + retransmissions))
    assert_rows_equal(actual_df, [("10.0.0.1", HOST, "80", at(0), 8, 8, math.log(8))])


def test_upload_detection_ignores_downloads_from_service_ports(spark):
    ports = ("40000", "443", "https", "70000", None)
    packets = [
        packet(0, HOST, f"to {port}", src_port=port, bytes=1_000) for port in ports
    ] * 10
    actual_df = detect_large_uploads(
        make_packet_df(spark, packets), make_hosts_df(spark, HOST)
    )
    assert_rows_equal(actual_df, [(HOST, "to 40000", at(0), 10, 10, 10_000, 0.0)])


def test_hierarchical_heavy_hitters_discount_heavy_descendants(spark):
    sources = ["10.0.0.1"] * 4 + [
        "10.0.0.2",
        "10.0.0.3",
        "10.0.0.4",
        "11.0.0.1",
        "200.0.0.1",
    ]
    packets_df = make_packet_df(
        spark, [packet(0, source) for source in [*sources, "90.0.0.1", "::1"]]
    )
    expected = [("10.0.0.1", 32, 4, 4), ("10.0.0.0", 28, 3, 7), ("0.0.0.0", 0, 3, 10)]
    assert_rows_equal(
        floods.find_hierarchical_heavy_hitters(packets_df, HOST, min_share=0.3).drop(
            "bucket_start"
        ),
        expected,
    )


def test_episode_max_gap_is_inclusive(spark):
    scores = {0: 3.0, 30: 4.0, 45: 0.0, 61: 2.0}
    rows = [(at(second), 10, score) for second, score in scores.items()]
    scored_df = make_df(
        spark, rows, "bucket_start timestamp_ntz, packets long, score double"
    )
    expected = [(at(0), at(30), 2, 20, 4.0), (at(61), at(61), 1, 10, 2.0)]
    assert_rows_equal(group_anomaly_episodes(scored_df, flagged_share=0.75), expected)


def test_ewma_matches_recurrence_over_long_series(spark):
    rng, level, expected = random.Random(4), None, []
    for minute in range(700):
        value, previous_level = rng.uniform(0, 20), level
        level = value if level is None else 0.8 * level + 0.2 * value
        expected.append(
            (HOST, at(60 * minute), value, level, previous_level, minute == 699)
        )
    schema = "host_ip string, bucket_start timestamp_ntz, entropy double"
    series_df = make_df(spark, [row[:3] for row in reversed(expected)], schema)
    assert_rows_equal(add_ewma_levels(series_df, 0.2), expected)


def test_ceil_fraction_avoids_floating_point_error():
    assert [
        ceil_fraction(100, 0.07),
        ceil_fraction(101, 0.07),
        ceil_fraction(1, 0.01),
    ] == [7, 8, 1]


def test_site_residuals_are_empty_for_single_minute(spark):
    packets_df = make_packet_df(spark, [packet(0), packet(59)])
    assert (
        network.compute_site_residuals(packets_df, make_hosts_df(spark, HOST)).collect()
        == []
    )


def test_label_attacks_flags_minutes_overlapping_an_attack(spark):
    packets_df = make_packet_df(spark, map(packet, range(0, 480, 60)))
    attacks = [(59.9, 120, "x"), (70, 71, "y")]
    ignored_incidents = [
        (185, 184, "x"),
        (240, None, "x"),
        (300, 301, "benign"),
        (360, 361, None),
    ]
    profile_df = build_host_profile(packets_df, make_hosts_df(spark, HOST))
    labelled_df = incidents.label_attacks(
        profile_df, make_incidents_df(spark, *attacks, *ignored_incidents)
    )
    assert_rows_equal(
        labelled_df.filter("is_attack").select("bucket_start"),
        [(at(0),), (at(60),), (at(120),)],
    )


def test_detectors_are_listed_even_without_traffic(spark):
    profile_df = build_host_profile(
        make_packet_df(spark, []), make_hosts_df(spark, HOST)
    )
    expected = [
        (name, 0, 0, None) for name in ("origin", "centred", "residual", "volume")
    ]
    assert_rows_equal(
        incidents.compare_detectors(profile_df, make_incidents_df(spark, (0, 9, "x"))),
        expected,
    )


def test_packet_sample_is_order_independent_and_preserves_fields(spark):
    packets = [packet(seq / 10, seq=seq) for seq in range(2_000)]
    sample = estimates.packet_sample(make_packet_df(spark, packets)).collect()
    reordered_sample_df = estimates.packet_sample(
        make_packet_df(spark, packets[::-1] * 2).repartition(5)
    )
    assert_rows_equal(reordered_sample_df, sample)
    assert 140 < len(sample) < 260
    assert all(row.asDict() == packets[row.seq] for row in sample)


def test_sample_entropy_uses_only_sampled_packets(spark):
    packets = [packet(0, source) for source in ("a", "a", "b", None)] + [packet(60)]
    packets_df = make_packet_df(spark, packets)
    actual_df = estimates.measure_sampling_effect(
        packets_df.union(packets_df), packets_df.filter("seq IN (2, 4)")
    )
    assert_rows_equal(
        actual_df,
        [(at(0), 4, entropy_of("aabc"), 2, math.log(2)), (at(60), 1, 0.0, 0, 0.0)],
    )


@pytest.fixture
def scans_and_calm(spark):
    """Build 20 minutes of alternating benign and port scan traffic, with one incident per minute."""
    packets, intervals = [], []
    for minute in range(20):
        is_scan = minute % 2 == 1
        packets += [
            packet(minute * 60 + n, dst_port=str(n) if is_scan else None)
            for n in range(9)
        ]
        intervals.append(
            (minute * 60, minute * 60 + 30, "port_scan" if is_scan else "benign")
        )
    return make_packet_df(spark, packets), intervals


def test_incident_type_prediction_has_no_label_leakage(spark, scans_and_calm):
    packets_df, intervals = scans_and_calm
    holdout = [
        (1_080, 1_110, "port_scan"),
        (1_140, None, "benign"),
        (1_140, 0, None),
        (90_000, 90_000, "new"),
    ]
    predictions_df = learning.predict_incident_types(
        packets_df, make_incidents_df(spark, *intervals[:18], *holdout), at(1_080)
    )
    predictions = dict(predictions_df.select("incident_id", "predicted_kind").collect())
    assert predictions.pop(21) in ("benign", "port_scan")
    assert predictions == {18: "benign", 19: "port_scan", 20: "port_scan"}


def test_incident_type_prediction_handles_zero_or_one_training_example(
    spark, scans_and_calm
):
    packets_df, intervals = scans_and_calm
    for cutoff, expected in ((0, []), (1, [("benign", 1.0)])):
        predictions_df = learning.predict_incident_types(
            packets_df, make_incidents_df(spark, *intervals), at(cutoff)
        )
        assert_rows_equal(
            predictions_df.select("predicted_kind", "confidence").distinct(), expected
        )


def test_attack_prediction_detects_unlabelled_attack_minutes(spark, scans_and_calm):
    packets_df, intervals = scans_and_calm
    input_dfs = (
        packets_df,
        make_hosts_df(spark, HOST),
        make_incidents_df(spark, *intervals[:16]),
    )
    predictions_df = learning.predict_attack_minutes(*input_dfs, at(960))
    flagged_df = predictions_df.filter("attack_probability > 0.5").select(
        "bucket_start", "is_attack"
    )
    assert_rows_equal(flagged_df, [(at(1_020), False), (at(1_140), False)])
    untrained_predictions_df = learning.predict_attack_minutes(*input_dfs, at(0))
    assert_rows_equal(
        untrained_predictions_df.groupBy("attack_probability").count(), [(0.0, 20)]
    )


def test_overlapping_incidents_do_not_duplicate_packets(spark):
    times = [n / 4 for n in range(600)]
    intervals = [
        (HOST, at(n % 40 * 1.5), at(60 + n // 40 * 2.25)) for n in range(1_000)
    ]
    closed_incidents_df = make_df(
        spark,
        intervals,
        "host_ip string, started_at timestamp_ntz, ended_at timestamp_ntz",
    )
    segments = TicketPieces.of(
        make_packet_df(spark, map(packet, times)), closed_incidents_df
    )
    assert segments.packets.count() <= len(times)
    expected = [
        (*interval, sum(interval[1] <= at(time) <= interval[2] for time in times))
        for interval in intervals
    ]
    assert_rows_equal(
        segments.per_span(segments.packets.groupBy(*HOST_INTERVAL_KEYS).count()),
        expected,
    )


def test_mean_size_distinguishes_jumbo_frames_from_standard_mtu(spark):
    packets_df = tag_direction(
        make_packet_df(spark, [packet(0, bytes=n) for n in (1_500, 9_000)]), HOST
    )
    sizes_df = aggregate_traffic_totals(packets_df, ["seq"]).select("in_mean_size")
    assert_rows_equal(sizes_df, [(math.log(1_501),), (math.log(9_001),)])
