"""Histogram, entropy and divergence queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapsift.analyses import divergence, entropies
from tapsift.analyses.profiles import (
    HOST_BUCKET_KEYS,
    bucket_usable_packets,
    build_capture_profile,
    build_host_profile,
)
from tapsift.functions.time import MINUTE
from tapsift.operators import profiles
from tapsift.operators.directions import tag_direction
from tapsift.operators.histograms import entropy
from tapsift.operators.profiles import ALL_FEATURES
from tapsift.queries.settings import get_main_host
from tapsift.sources.tables import read_hosts, read_packets, read_table
from tapsift.workspace import new_output_path, materialise_to_parquet


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write exact per-minute value counts for the eight directional features."""
    packets = bucket_usable_packets(read_packets(spark, data_dir), MINUTE)
    counts = profiles.feature_histograms(
        tag_direction(packets, get_main_host(spark)), ["bucket_start"]
    )
    renames = {"field_name": "feature", "field_value": "feature_value", "n": "packets"}
    return materialise_to_parquet(
        counts.drop("bytes").withColumnsRenamed(renames),
        new_output_path(spark, "histograms"),
    )


def entropy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all eight directional entropies for each closed one-second bucket."""
    return _load_full_profile(spark, data_dir).select("bucket_start", *ALL_FEATURES)


def entropy_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the eight entropies and the packet count for feature selection."""
    return entropies.compute_correlations(
        _load_full_profile(spark, data_dir), ["packets", *ALL_FEATURES]
    )


def grouped_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy of user IDs per day and application event type."""
    events = read_table(spark, data_dir, "events").dropna(subset="ts")
    dated_events = events.withColumn("event_date", F.col("ts").cast("date"))
    renames = {"row_count": "event_count", "distinct_values": "distinct_users"}
    return entropy(
        dated_events, ["event_date", "event_type"], "user_id"
    ).withColumnsRenamed(renames)


def host_entropy_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic volume and all eight entropies per monitored host and minute."""
    packets = read_packets(spark, data_dir)
    hosts = read_hosts(spark, data_dir)
    profile = build_host_profile(packets, hosts, features=ALL_FEATURES)
    return profile.select(
        *HOST_BUCKET_KEYS, "out_packets", "in_packets", "total_bytes", *ALL_FEATURES
    )


def multi_resolution_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inbound entropy report at five bucket widths, from one second to one hour."""
    return entropies.compute_entropy_by_width(
        read_packets(spark, data_dir), get_main_host(spark)
    )


def sliding_window_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inbound entropies over one-minute windows that slide every five seconds."""
    return entropies.compute_sliding_entropy(
        read_packets(spark, data_dir), get_main_host(spark)
    )


def generalized_entropies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normalised, higher-order and byte-weighted IP and port entropies per minute."""
    return entropies.compute_entropy_variants(read_packets(spark, data_dir))


def source_service_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute mutual information between inbound source IPs and destination ports."""
    return entropies.compute_source_port_mutual_information(
        read_packets(spark, data_dir), get_main_host(spark)
    )


def subnet_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute inbound source entropy at four subnet prefix lengths."""
    return entropies.compute_prefix_entropy(
        read_packets(spark, data_dir), get_main_host(spark)
    )


def flow_entropy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute entropies over flows, so that a bulk transfer counts only once."""
    return entropies.compute_flow_entropies(read_packets(spark, data_dir))


def baseline_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each minute's KL divergence from the full capture and its top contributing value."""
    return divergence.compute_kl_divergence(read_packets(spark, data_dir))


def source_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new sources per minute and measure source divergence from the previous minute."""
    return divergence.compute_source_churn(
        read_packets(spark, data_dir), get_main_host(spark)
    )


def _load_full_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_capture_profile(
        read_packets(spark, data_dir), get_main_host(spark), features=ALL_FEATURES
    )
