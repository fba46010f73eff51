"""Detect scans and brute-force attacks from the entropy of each source's connection attempts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapsift.analyses.profiles import bucket_usable_packets
from tapsift.functions.network import SYN
from tapsift.functions.statistics import shannon_entropy
from tapsift.functions.time import MINUTE
from tapsift.operators.components import connected_components
from tapsift.operators.histograms import (
    count_for_field,
    entropy,
    build_field_histograms,
)
from tapsift.operators.joins import lookup_join
from tapsift.workspace import materialize

# Roughly the entropy of a uniform distribution over twelve values.
MIN_SCAN_ENTROPY = 2.5

_SOURCE_MINUTE_KEYS = ("src_ip", "bucket_start")


def detect_scanners(
    packets: DataFrame, min_entropy: float = MIN_SCAN_ENTROPY
) -> DataFrame:
    """Find minutes in which a source's connection attempts have high host or port entropy."""
    host_counts = count_for_field("dst_ip")
    port_counts = count_for_field("dst_port")
    high_host_entropy = F.col("host_entropy") > min_entropy
    high_port_entropy = F.col("port_entropy") > min_entropy
    scan_type = F.when(~high_port_entropy, "host_sweep").when(
        ~high_host_entropy, "port_scan"
    )
    return (
        build_field_histograms(
            _get_connection_attempts(packets),
            _SOURCE_MINUTE_KEYS,
            ("dst_ip", "dst_port"),
        )
        .groupBy(*_SOURCE_MINUTE_KEYS)
        .agg(
            F.sum(host_counts).alias("probes"),
            F.count(host_counts).alias("hosts"),
            F.count(port_counts).alias("ports"),
            shannon_entropy(host_counts).alias("host_entropy"),
            shannon_entropy(port_counts).alias("port_entropy"),
        )
        .filter(high_host_entropy | high_port_entropy)
        .withColumn("scan_type", scan_type.otherwise("block_scan"))
    )


def group_scan_campaigns(
    packets: DataFrame, min_entropy: float = MIN_SCAN_ENTROPY
) -> DataFrame:
    """Group scanners and their targets into campaigns, each identified by its lowest address.

    A campaign is a connected component of the scanner-target graph, so scanners are linked
    transitively through shared targets or through targets that are scanners themselves.
    """
    scans = materialize(
        detect_scanners(packets, min_entropy).select(*_SOURCE_MINUTE_KEYS)
    )
    scan_probes = lookup_join(
        _get_connection_attempts(packets), scans, _SOURCE_MINUTE_KEYS, "left_semi"
    )
    edges = materialize(scan_probes.select("src_ip", "dst_ip").distinct())
    scanners = scans.select(
        F.col("src_ip").alias("node"), F.lit(True).alias("scans")
    ).distinct()
    members = materialize(
        connected_components(edges, "src_ip", "dst_ip").join(scanners, "node", "left")
    )
    campaign_sizes = members.groupBy("component").agg(
        F.count("*").alias("campaign_size")
    )
    return lookup_join(members, campaign_sizes, ["component"]).select(
        F.col("node").alias("address"),
        F.col("component").alias("campaign"),
        "campaign_size",
        F.col("scans").isNotNull().alias("is_scanner"),
    )


def detect_brute_force(packets: DataFrame, min_entropy: float = 2) -> DataFrame:
    """Find minutes in which a source opens many connections to one service, as in password guessing.

    Detection uses source port entropy. Each new connection has a new source port, whereas
    retransmitted attempts reuse theirs and so do not count as new connections.
    """
    keys = ["src_ip", "dst_ip", "dst_port", "bucket_start"]
    port_entropies = entropy(
        _get_connection_attempts(packets).dropna(subset="src_port"), keys, "src_port"
    )
    column_mapping = {
        "row_count": "attempts",
        "distinct_values": "connections",
        "entropy": "port_entropy",
    }
    return port_entropies.filter(F.col("entropy") > min_entropy).withColumnsRenamed(
        column_mapping
    )


def _get_connection_attempts(packets: DataFrame) -> DataFrame:
    """Return SYN packets with a non-null source, destination and port, bucketed by minute."""
    attempts = packets.filter(F.col("tcp_flag") == SYN)
    return bucket_usable_packets(
        attempts.dropna(subset=["src_ip", "dst_ip", "dst_port"]), MINUTE
    )
