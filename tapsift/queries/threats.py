"""Threat detection queries: scans, floods, indicators of compromise and heavy-hitter prefixes."""

from pyspark.sql import DataFrame, SparkSession

from tapsift.analyses import compromise, floods, scans
from tapsift.queries.settings import get_main_host
from tapsift.sources.tables import read_hosts, read_packets


def scanning_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sources that attempt connections to many hosts or ports within a minute."""
    return scans.detect_scanners(read_packets(spark, data_dir))


def scan_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group scanners and their targets into campaigns by connected component."""
    return scans.group_scan_campaigns(read_packets(spark, data_dir))


def brute_force_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sources that open many connections to one service within a minute."""
    return scans.detect_brute_force(read_packets(spark, data_dir))


def flood_victims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect SYN flood victims: services with incomplete handshakes from many different sources."""
    return floods.detect_syn_floods(read_packets(spark, data_dir))


def amplification_victims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect IP addresses that receive unsolicited UDP responses from many servers."""
    return floods.detect_reflection_attacks(read_packets(spark, data_dir))


def bulk_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect monitored hosts that act as clients and send mostly large packets to a peer."""
    return compromise.detect_large_uploads(
        read_packets(spark, data_dir), read_hosts(spark, data_dir)
    )


def beaconing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect IP address pairs that communicate at highly regular intervals."""
    return compromise.detect_beaconing(read_packets(spark, data_dir))


def heavy_source_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hierarchical heavy hitters among each hour's inbound source prefixes."""
    prefixes = floods.find_hierarchical_heavy_hitters(
        read_packets(spark, data_dir), get_main_host(spark)
    )
    return prefixes.withColumnRenamed("bucket_start", "hour_start")
