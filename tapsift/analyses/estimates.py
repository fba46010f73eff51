"""Bounded-size sketches and sampling for traffic whose cardinality makes exact counts costly."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapsift.analyses.profiles import bucket_usable_packets
from tapsift.functions.statistics import shannon_entropy
from tapsift.functions.time import DAY, HOUR, MINUTE, explode_time_buckets
from tapsift.operators.buckets import assign_time_buckets
from tapsift.operators.directions import (
    explode_endpoints,
    filter_inbound_packets,
    filter_monitored_hosts,
    filter_usable_packets,
)
from tapsift.operators.sketches import entropy_sketch, value_hash
from tapsift.sources.tables import ENDPOINT_FIELDS

# 2^14 registers: 8 KiB per sketch and a relative standard error of 0.8%.
_HLL_PRECISION = 14
_PERCENTILES = (25, 50, 75, 99)


def build_source_entropy_sketches(
    packets: DataFrame, host: str, width_seconds: int = MINUTE
) -> DataFrame:
    """Build an entropy sketch of the inbound source IPs in each bucket."""
    inbound = assign_time_buckets(filter_inbound_packets(packets, host), width_seconds)
    return entropy_sketch(inbound, ["bucket_start"], "src_ip")


def distinct_sketches(packets: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` per minute and address or port field."""
    sketches = (
        F.hll_sketch_agg(value_hash(F.col(name)), _HLL_PRECISION).alias(name)
        for name in ENDPOINT_FIELDS
    )
    minute_sketches = (
        bucket_usable_packets(packets, MINUTE).groupBy("bucket_start").agg(*sketches)
    )
    return minute_sketches.unpivot(
        "bucket_start", list(ENDPOINT_FIELDS), "field_name", "sketch"
    )


def estimate_distinct_counts(
    sketches: DataFrame, widths: Sequence[int] = (MINUTE, HOUR, DAY)
) -> DataFrame:
    """Merge :func:`distinct_sketches` into buckets of each width and estimate distinct counts."""
    if any(width % MINUTE for width in widths):
        raise ValueError("per-minute sketches can only answer for whole minutes")
    return (
        sketches.select(
            explode_time_buckets(F.col("bucket_start"), widths), "field_name", "sketch"
        )
        .groupBy("width_seconds", "bucket_start", "field_name")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate")
        )
    )


def find_heavy_hitters(
    packets: DataFrame, min_share: float = 0.01, width_seconds: int = HOUR
) -> DataFrame:
    """Return the addresses and ports that occur in at least ``min_share`` of a bucket's packets.

    The frequent-items sketches are sized to keep the error below a quarter of ``min_share``, and
    the reporting threshold is three quarters of it. This guarantees no false negatives, and no
    false positives below half of ``min_share``.
    """
    top_k = F.lit(math.ceil(2 / min_share))
    max_items_tracked = F.lit(math.ceil(16 / min_share))
    top_k_aggs = (
        F.call_function("approx_top_k", F.col(name), top_k, max_items_tracked).alias(
            name
        )
        for name in ENDPOINT_FIELDS
    )
    return (
        bucket_usable_packets(packets, width_seconds)
        .groupBy("bucket_start")
        .agg(F.count("*").alias("packets"), *top_k_aggs)
        .unpivot(
            ["bucket_start", "packets"], list(ENDPOINT_FIELDS), "field_name", "top"
        )
        .select(
            "bucket_start",
            "field_name",
            F.inline("top").alias("field_value", "packets_estimate"),
            "packets",
        )
        .filter(F.col("packets_estimate") >= 0.75 * min_share * F.col("packets"))
    )


def estimate_size_quantiles(
    packets: DataFrame, hosts: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate packet size quartiles and the 99th percentile per monitored host and direction."""
    probabilities = [percent / 100 for percent in _PERCENTILES]
    quantiles = F.percentile_approx("bytes", probabilities, math.ceil(1 / rank_error))
    return (
        filter_monitored_hosts(explode_endpoints(filter_usable_packets(packets)), hosts)
        .groupBy("host_ip", "direction")
        .agg(
            F.count("*").alias("packets"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(_PERCENTILES)
            ),
        )
    )


def packet_sample(packets: DataFrame, one_in: int = 10, seed: int = 0) -> DataFrame:
    """Sample and deduplicate usable packets, hashing ``seq`` to make the sample deterministic."""
    is_sampled = F.pmod(F.xxhash64("seq", F.lit(seed)), F.lit(one_in)) == 0
    return filter_usable_packets(packets).filter(is_sampled).distinct()


def measure_sampling_effect(
    packets: DataFrame, sample: DataFrame, width_seconds: int = MINUTE
) -> DataFrame:
    """Compare per-bucket counts and source entropy of the deduplicated packets and a sample."""
    source_keys = ("bucket_start", "src_ip")
    deduplicated = (
        bucket_usable_packets(packets, width_seconds)
        .select("seq", *source_keys)
        .distinct()
    )
    combined = deduplicated.select(
        *source_keys, F.lit(False).alias("sampled")
    ).unionByName(
        bucket_usable_packets(sample, width_seconds).select(
            *source_keys, F.lit(True).alias("sampled")
        )
    )
    return (
        combined.groupBy(*source_keys)
        .agg(
            F.count_if(~F.col("sampled")).alias("n"),
            F.count_if("sampled").alias("kept"),
        )
        .groupBy("bucket_start")
        .agg(
            F.sum("n").alias("packets"),
            shannon_entropy(F.col("n")).alias("full_entropy"),
            F.sum("kept").alias("sampled_packets"),
            shannon_entropy(F.nullif("kept", F.lit(0))).alias("sample_entropy"),
        )
    )
