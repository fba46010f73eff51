"""Streaming queries. Each replays the stored ``packets`` table in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from tapsift.queries.settings import (
    get_main_host,
    get_model_cutoff,
    get_replay_batch_count,
)
from tapsift.sources.replay import Replay, replay_packets
from tapsift.sources.tables import read_hosts, read_packets
from tapsift.streaming.archive import PacketArchive, summarise_archive
from tapsift.streaming.scoring import HourlyTopAnomalies, SensorScores
from tapsift.streaming.settled import HostAlerts, LiveEntropyProfile
from tapsift.streaming.volume import LiveVolume
from tapsift.workspace import new_output_path, new_scratch_path


def stream_packet_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and archive the packet stream, then summarise the archive by sensor and hour."""
    job = PacketArchive(spark, new_output_path(spark, "packet-archive"))
    return summarise_archive(job.reprocess(_create_packet_replay(spark, data_dir)))


def stream_traffic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a per-second traffic table, updating buckets as late packets arrive."""
    return LiveVolume(spark, new_output_path(spark, "live-volume")).reprocess(
        _create_packet_replay(spark, data_dir)
    )


def stream_entropy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each second's eight entropy features once, allowing five minutes for late packets."""
    job = LiveEntropyProfile(
        spark, new_output_path(spark, "live-profile"), get_main_host(spark)
    )
    return job.reprocess(_create_packet_replay(spark, data_dir))


def stream_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream per sensor and minute with a pre-trained model and raise alerts."""
    output_path = new_output_path(spark, "sensor-scores")
    job = SensorScores(
        spark, output_path, get_main_host(spark), get_model_cutoff(spark)
    )
    job.train(read_packets(spark, data_dir))
    return job.reprocess(_create_packet_replay(spark, data_dir))


def stream_host_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a monitored host's source entropy deviates from its exponential moving average."""
    job = HostAlerts(
        spark, new_output_path(spark, "host-alerts"), read_hosts(spark, data_dir)
    )
    return job.reprocess(_create_packet_replay(spark, data_dir))


def stream_top_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the model at each hour boundary and publish the five most anomalous seconds so far."""
    job = HourlyTopAnomalies(
        spark, new_output_path(spark, "hourly-top"), get_main_host(spark)
    )
    return job.reprocess(_create_packet_replay(spark, data_dir))


def _create_packet_replay(spark: SparkSession, data_dir: str) -> Replay:
    return replay_packets(
        read_packets(spark, data_dir),
        new_scratch_path(spark),
        get_replay_batch_count(spark),
    )
