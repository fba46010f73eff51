"""Indicators of host compromise: periodic beaconing and bulk data exfiltration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapsift.analyses.profiles import bucket_usable_packets
from tapsift.functions.network import size_bin
from tapsift.functions.statistics import shannon_entropy
from tapsift.functions.text import parse_int
from tapsift.functions.time import MICROS_PER_SECOND, MINUTE, epoch_micros, floor_div
from tapsift.operators.directions import filter_monitored_hosts
from tapsift.operators.histograms import build_histogram
from tapsift.operators.profiles import traffic_volume

# The range from which operating systems assign client ports.
_EPHEMERAL_PORT_RANGE = (32_768, 65_535)
_LARGE_PACKET_BYTES = 1_000


def detect_beaconing(
    packets: DataFrame,
    min_gap_seconds: int = 10,
    min_gaps: int = 20,
    max_entropy: float = 1,
) -> DataFrame:
    """Return address pairs whose idle gaps, rounded to whole seconds, are nearly constant.

    A qualifying gap cannot fit inside a time bucket one second narrower than ``min_gap_seconds``,
    so packets are pre-aggregated into such buckets and only the buckets are sorted.
    """
    pair_keys = ["src_ip", "dst_ip"]
    gap_micros = F.col("first") - F.lag("last").over(
        Window.partitionBy(*pair_keys).orderBy("first")
    )
    gaps = (
        bucket_usable_packets(packets.dropna(subset=pair_keys), min_gap_seconds - 1)
        .groupBy(*pair_keys, "bucket_start")
        .agg(
            epoch_micros(F.min("packet_time")).alias("first"),
            epoch_micros(F.max("packet_time")).alias("last"),
        )
        .withColumn(
            "pause", floor_div(gap_micros + MICROS_PER_SECOND // 2, MICROS_PER_SECOND)
        )
        .filter(F.col("pause") >= min_gap_seconds)
    )
    return (
        build_histogram(gaps, pair_keys, "pause")
        .groupBy(*pair_keys)
        .agg(
            F.sum("n").alias("pauses"),
            F.min_by("pause", F.struct(-F.col("n"), "pause")).alias("period_seconds"),
            shannon_entropy(F.col("n")).alias("pause_entropy"),
        )
        .filter((F.col("pauses") >= min_gaps) & (F.col("pause_entropy") < max_entropy))
    )


def detect_large_uploads(
    packets: DataFrame, hosts: DataFrame, min_large_packets: int = 10
) -> DataFrame:
    """Return minutes where a monitored host, as a client, sends mostly large packets to one peer.

    Servers respond from their service ports, so ordinary downloads from them are excluded. A
    ``size_entropy`` near 0 indicates a sender that fills every packet.
    """
    keys = ["host_ip", "dst_ip", "bucket_start"]
    client_packets = (
        bucket_usable_packets(packets.dropna(subset="dst_ip"), MINUTE)
        .filter(parse_int(F.col("src_port")).between(*_EPHEMERAL_PORT_RANGE))
        .withColumns({"host_ip": F.col("src_ip"), "size_bin": size_bin(F.col("bytes"))})
    )
    packet_count = F.col("packets")
    large_count = F.col("large_packets")
    is_large = F.col("size_bin") > _LARGE_PACKET_BYTES
    return (
        traffic_volume(
            filter_monitored_hosts(client_packets, hosts), [*keys, "size_bin"]
        )
        .groupBy(*keys)
        .agg(
            F.sum(packet_count).alias("packets"),
            F.sum(F.when(is_large, packet_count)).alias("large_packets"),
            F.sum("total_bytes").alias("total_bytes"),
            shannon_entropy(packet_count).alias("size_entropy"),
        )
        .filter((large_count >= min_large_packets) & (2 * large_count > packet_count))
    )
