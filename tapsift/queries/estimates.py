"""Approximate queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from tapsift.analyses import estimates
from tapsift.operators.sketches import estimate_entropy
from tapsift.queries.settings import get_main_host
from tapsift.sources.tables import read_hosts, read_packets
from tapsift.workspace import new_output_path, materialise_to_parquet


def approx_source_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a bounded-size sketch of inbound sources per minute and estimate their entropy."""
    sketches = estimates.build_source_entropy_sketches(
        read_packets(spark, data_dir), get_main_host(spark)
    )
    stored_sketches = materialise_to_parquet(
        sketches, new_output_path(spark, "entropy-sketches")
    )
    return estimate_entropy(stored_sketches, ["bucket_start"]).withColumnRenamed(
        "row_count", "packets"
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-minute sketches and estimate distinct IP and port counts at up to daily grain."""
    sketches = estimates.distinct_sketches(read_packets(spark, data_dir))
    return estimates.estimate_distinct_counts(
        materialise_to_parquet(sketches, new_output_path(spark, "distinct-sketches"))
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IP addresses and ports that occur in at least 1% of an hour's packets."""
    column_mapping = {"bucket_start": "hour_start", "packets": "hour_packets"}
    return estimates.find_heavy_hitters(
        read_packets(spark, data_dir)
    ).withColumnsRenamed(column_mapping)


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate packet size quartiles and tail quantiles per monitored host and direction."""
    return estimates.estimate_size_quantiles(
        read_packets(spark, data_dir), read_hosts(spark, data_dir)
    )


def sampled_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% packet sample and measure the effect of sampling on per-minute source entropy."""
    packets = read_packets(spark, data_dir)
    sample = materialise_to_parquet(
        estimates.packet_sample(packets), new_output_path(spark, "packet-sample")
    )
    return estimates.measure_sampling_effect(packets, sample)
