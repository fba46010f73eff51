"""Tests for splitting a stored packet table into batches for streaming replay."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from tapsift.queries import streams
from tapsift.sources.replay import replay_packets
from tapsift.sources.tables import PACKET_SCHEMA
from tapsift.streaming.job import StreamJob
from tests.support import (
    HOST,
    packet,
    make_packet_df,
    make_packet_table,
    get_physical_plan,
    make_hosts_df,
)

STREAMING_QUERIES = [
    streams.stream_anomaly_scores,
    streams.stream_entropy_profile,
    streams.stream_host_alerts,
    streams.stream_packet_archive,
    streams.stream_top_refresh,
    streams.stream_traffic_volume,
]


@pytest.mark.parametrize("query", STREAMING_QUERIES)
def test_replay_writes_batches_without_sort_or_shuffle(
    spark, tmp_path, monkeypatch, query
):
    batch_sizes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, **write_options):
        original_write(writer, path, **write_options)
        if set(PACKET_SCHEMA.names) <= set(writer._df.columns):
            # Partitioned writes add a sort that does not appear in the DataFrame's plan.
            assert not write_options
            assert not any(
                node in get_physical_plan(writer._df) for node in ("Sort", "Exchange")
            )
            batch_df = spark.read.parquet(path)
            assert batch_df.columns == PACKET_SCHEMA.names
            batch_sizes.append(batch_df.count())

    pq.write_table(
        make_packet_table(map(packet, range(300))), tmp_path / "packets.parquet"
    )
    make_hosts_df(spark, HOST).write.parquet(str(tmp_path / "monitored_hosts.parquet"))
    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    monkeypatch.setattr(StreamJob, "reprocess", lambda job, replay: job.results())
    query(spark, str(tmp_path))
    assert (len(batch_sizes), sum(batch_sizes)) == (3, 300)


def test_large_batch_is_split_into_files_for_parallel_reads(spark, tmp_path):
    packets = spark.range(300_000, numPartitions=1).crossJoin(
        make_packet_df(spark, [packet(0)])
    )
    replay_packets(packets.drop("id"), str(tmp_path), batches=3)
    row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    ]
    assert sorted(row_counts) == [50_000, 250_000]


@pytest.mark.parametrize(
    ("arrivals", "expected"),
    [
        ([], []),
        ([None], [[1]]),
        ([5, 5, 5], [[1, 2, 3]]),
        ([9, None, 5, 5, 5, 5, 5], [[3, 4, 5, 6, 7], [1], [2]]),
    ],
)
def test_equal_arrival_times_share_a_batch_and_nulls_come_last(
    spark, tmp_path, arrivals, expected
):
    packets = [
        packet(second) if second else packet(0, loaded_at=None) for second in arrivals
    ]
    replay_packets(make_packet_df(spark, packets), str(tmp_path), batches=3)
    batch_dirs = sorted(tmp_path.glob("waiting/delivery=*"))
    assert [
        sorted(pq.read_table(path)["seq"].to_pylist()) for path in batch_dirs
    ] == expected


def test_replay_propagates_batch_write_failure(spark, tmp_path):
    (tmp_path / "waiting/delivery=1").mkdir(parents=True)
    with pytest.raises(AnalysisException, match="already exists"):
        replay_packets(
            make_packet_df(spark, map(packet, range(9))), str(tmp_path), batches=3
        )
