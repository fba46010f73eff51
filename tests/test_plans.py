"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tapsift.analyses import entropies, sensors, triage, volume
from tapsift.analyses.profiles import bucket_usable_packets, build_host_profile
from tapsift.operators.directions import tag_direction
from tapsift.operators.profiles import entropy_profile
from tapsift.plans.detection import detect_in_packets
from tapsift.sources.tables import read_hosts, read_packets
from tests.support import (
    HOST,
    at,
    make_df,
    packet,
    make_packet_df,
    get_physical_plan,
    settings,
)


@pytest.fixture
def packets(spark, sample_dir):
    return read_packets(spark, sample_dir)


def test_profile_uses_one_pruned_scan_two_shuffles_and_no_python_udfs(packets):
    plan = get_physical_plan(
        entropy_profile(
            tag_direction(bucket_usable_packets(packets), HOST), ["bucket_start"]
        )
    )
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (1, 2)
    assert "IsNotNull(packet_time), IsNotNull(bytes)" in plan
    assert not re.search("tcp_flag|loaded_at|Python|Pandas", plan)


def test_sliding_windows_add_no_shuffles_over_tumbling_windows(packets):
    assert (
        get_physical_plan(entropies.compute_sliding_entropy(packets, HOST)).count(
            "Exchange"
        )
        == 2
    )


def test_entropy_by_width_adds_only_one_shuffle(packets):
    assert (
        get_physical_plan(entropies.compute_entropy_by_width(packets, HOST)).count(
            "Exchange"
        )
        == 3
    )


def test_entropy_by_width_preaggregates_before_shuffle(packets):
    plan = get_physical_plan(entropies.compute_entropy_by_width(packets, HOST))
    assert not re.search("Exchange.*field_name", plan)
    assert "partial_count" in plan.rpartition("Exchange")[2]


def test_entropy_by_width_partition_count_scales_with_input_size(spark):
    def get_partition_count(packet_count):
        packets = spark.range(packet_count).crossJoin(
            make_packet_df(spark, [packet(0)])
        )
        plan = get_physical_plan(entropies.compute_entropy_by_width(packets, HOST))
        return int(
            re.search(r"hashpartitioning\(period.*, (\d+)\), REPARTITION_BY_NUM", plan)[
                1
            ]
        )

    base_count = 1_000_000 * spark.sparkContext.defaultParallelism
    assert get_partition_count(10 * base_count) == 10 * get_partition_count(base_count)


def test_top_buckets_avoid_global_sort(packets):
    plan = get_physical_plan(detect_in_packets(packets, HOST).top)
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


def test_top_talkers_apply_group_limit_before_shuffle(packets):
    assert re.search(
        "WindowGroupLimit.*Partial", get_physical_plan(volume.find_top_talkers(packets))
    )


def test_monitored_hosts_are_broadcast_only_within_threshold(
    spark, sample_dir, packets, request
):
    assert "BroadcastHashJoin" in get_physical_plan(
        build_host_profile(packets, read_hosts(spark, sample_dir))
    )
    request.getfixturevalue("large_scale_plans")
    plan = get_physical_plan(build_host_profile(packets, read_hosts(spark, sample_dir)))
    assert "Broadcast" not in plan
    assert plan.index("Join") < plan.index("HashAggregate")


@pytest.mark.parametrize("explain", [triage.contributors, triage.surrounding_packets])
def test_triage_pushes_down_time_range_filters(spark, packets, explain):
    rows = [(1, at(100), 5), (2, at(9_000), 5)]
    anomalies = make_df(
        spark, rows, "place int, bucket_start timestamp_ntz, packets long"
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(explain(packets, anomalies))
    pushed_filters = "".join(re.findall(r"PushedFilters: \[.*?\]", plan))
    assert pushed_filters.count("GreaterThanOrEqual(packet_time,") == 2
    assert pushed_filters.count("LessThan(packet_time,") == 2


def test_sensor_runs_shuffle_packets_once_and_materialize_only_runs(
    packets, monkeypatch
):
    writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path):
        original_write(writer, path)
        writes.append(
            (
                get_physical_plan(writer._df),
                packets.sparkSession.read.parquet(path).count(),
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    run_count = sensors.compute_sensor_runs(packets).count()
    (packet_plan,) = (plan for plan, _ in writes if "packet_time" in plan)
    assert packet_plan.count("Exchange") == 1
    assert max(row_count for _, row_count in writes) < 1.01 * run_count
