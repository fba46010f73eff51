"""Entropy variants: multiple time scales, Renyi orders, and byte, prefix and flow granularity."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapsift.analyses.profiles import bucket_usable_packets
from tapsift.functions.network import ipv4_network, ipv4_number
from tapsift.functions.statistics import clip_to_non_negative, shannon_entropy
from tapsift.functions.time import (
    MINUTE,
    explode_time_buckets,
    floor_div,
    seconds,
    time_bucket_index,
    time_bucket_start,
)
from tapsift.operators.buckets import assign_time_buckets
from tapsift.operators.directions import filter_inbound_packets
from tapsift.operators.histograms import (
    FIELD_VALUE_COLUMNS,
    entropy_columns,
    compute_field_entropies,
    build_field_histograms,
    explode_fields,
    build_histogram,
    compute_histogram_entropy,
    merge_histograms,
)
from tapsift.operators.pca import covariance_matrix
from tapsift.sources.tables import ENDPOINT_FIELDS

# Maps each entropy report column to the inbound packet field it measures.
REPORTED_FIELDS = {
    "entropy_srcip": "src_ip",
    "entropy_srcport": "src_port",
    "entropy_dstport": "dst_port",
}

_PACKETS_PER_MERGE_GROUP = 200_000
_WINDOWS_PER_ROW = 16
_CONSTANT_TOLERANCE = 1e-9


def compute_entropy_by_width(
    packets: DataFrame, host: str, widths: Sequence[int] = (1, 10, 60, 600, 3600)
) -> DataFrame:
    """Compute the entropy report at several bucket widths, given in seconds.

    Histograms are additive, unlike entropies. One fine-grained histogram is partitioned by value
    and by a period that is a multiple of every width, so all widths merge without further shuffles.
    Counting before repartitioning avoids skew from frequent values. The histogram is therefore
    shuffled twice, so it is kept compact by pivoting it and using integer bucket indices.

    Rows are exploded per width after those shuffles, so shuffle size is a poor estimate of the
    memory needed for the merge. The partition count is derived from the packet count instead.
    """
    parallelism = packets.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(packets.count() / _PACKETS_PER_MERGE_GROUP)
    )
    bucket_start = F.col("bucket_start")
    bucket_index = F.col("slot")
    keys = ["width_seconds", "bucket_start"]
    base_width = math.gcd(*widths)
    fields = list(REPORTED_FIELDS)
    inbound = assign_time_buckets(filter_inbound_packets(packets, host), base_width)
    indexed = inbound.withColumn("slot", time_bucket_index(bucket_start, base_width))
    exploded = (
        build_field_histograms(indexed, ["slot"], REPORTED_FIELDS, pivoted=True)
        .select(
            floor_div(bucket_index, math.lcm(*widths) // base_width).alias("period"),
            "*",
        )
        .repartition(num_partitions, "period", "field_value")
        .withColumn("bucket_start", time_bucket_start(bucket_index, base_width))
        .select(
            "period", explode_time_buckets(bucket_start, widths), "field_value", *fields
        )
    )
    merged = merge_histograms(exploded, ["period", *keys], fields)
    counts = merged.unpivot(keys, fields, "field_name", "n").filter(F.col("n") > 0)
    return aggregate_report_entropies(counts, keys)


def compute_sliding_entropy(
    packets: DataFrame, host: str, length_seconds: int = 60, slide_seconds: int = 5
) -> DataFrame:
    """Compute the entropy report over sliding windows that start every ``slide_seconds``.

    Exploding each packet into all of its windows would multiply the shuffle size by the number of
    overlapping windows. Instead, each histogram row holds the counts for a block of adjacent
    windows, and these are exploded only after the shuffle.
    """
    windows_per_packet, remainder = divmod(length_seconds, slide_seconds)
    if remainder or windows_per_packet < 1:
        raise ValueError("the length of a window must be a multiple of its slide")
    block_size = min(windows_per_packet, _WINDOWS_PER_ROW)
    last_window = F.col("last_window")
    first_window = F.col("last_window") - (windows_per_packet - 1)
    blocks = F.sequence(
        floor_div(first_window, block_size), floor_div(last_window, block_size)
    )
    block_start = F.col("block") * block_size
    counts = (
        F.count_if((block_start + offset).between(first_window, last_window))
        for offset in range(block_size)
    )
    histograms = (
        filter_inbound_packets(packets, host)
        .withColumn(
            "last_window", time_bucket_index(F.col("packet_time"), slide_seconds)
        )
        .withColumn("block", F.explode(blocks))
        .select("block", "last_window", explode_fields(REPORTED_FIELDS))
        .groupBy("block", *FIELD_VALUE_COLUMNS)
        .agg(F.array(*counts).alias("counts"))
        .select("block", "field_name", F.posexplode("counts").alias("lane", "n"))
        .filter(F.col("n") > 0)
        .withColumn("window_start", block_start + F.col("lane"))
    )
    report = aggregate_report_entropies(histograms, ["window_start"])
    return report.withColumn(
        "window_start", time_bucket_start(F.col("window_start"), slide_seconds)
    )


def aggregate_report_entropies(histograms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate :data:`REPORTED_FIELDS` histograms into ``packets`` and the three entropies."""
    entropies = compute_field_entropies(histograms, keys, REPORTED_FIELDS)
    return entropies.withColumnRenamed("row_count", "packets")


def compute_entropy_variants(
    packets: DataFrame, width_seconds: int = MINUTE
) -> DataFrame:
    """Compute Shannon entropy and four related measures per bucket and address or port field.

    ``normalized`` is Shannon entropy divided by its maximum for the number of distinct values.
    ``renyi_two`` and ``min_entropy`` give progressively more weight to the most frequent values.
    ``byte_weighted`` counts bytes instead of packets and ignores non-positive sizes.
    """
    size = F.col("bytes")
    n = F.col("n").cast("double")
    distinct_count, total = F.count("*"), F.sum(n)

    def zero_if_single_value(measure: Column) -> Column:
        return F.when(distinct_count > 1, measure).otherwise(0.0)

    return (
        bucket_usable_packets(packets, width_seconds)
        .select("bucket_start", "bytes", explode_fields(ENDPOINT_FIELDS))
        .groupBy("bucket_start", *FIELD_VALUE_COLUMNS)
        .agg(F.count("*").alias("n"), F.sum(F.when(size > 0, size)).alias("weight"))
        .groupBy("bucket_start", "field_name")
        .agg(
            distinct_count.alias("distinct_values"),
            shannon_entropy(n).alias("shannon"),
            zero_if_single_value(
                F.try_divide(shannon_entropy(n), F.log(distinct_count))
            ).alias("normalized"),
            zero_if_single_value(-F.log(F.sum(n * n) / (total * total))).alias(
                "renyi_two"
            ),
            zero_if_single_value(-F.log(F.max(n) / total)).alias("min_entropy"),
            shannon_entropy(F.col("weight")).alias("byte_weighted"),
        )
    )


def compute_source_port_mutual_information(
    packets: DataFrame, host: str, width_seconds: int = MINUTE
) -> DataFrame:
    """Compute the mutual information of inbound source IP and destination port per bucket."""
    keys = ("bucket_start",)
    grouping_sets = {
        "joint": (*keys, "src_ip", "dst_port"),
        "source": (*keys, "src_ip"),
        "port": (*keys, "dst_port"),
    }
    grouping_label = (
        F.when(F.grouping("src_ip") == 1, "port")
        .when(F.grouping("dst_port") == 1, "source")
        .otherwise("joint")
    )
    joint_entropy, source_entropy, port_entropy = (
        shannon_entropy(F.when(F.col("view") == name, F.col("n")))
        for name in grouping_sets
    )
    return (
        assign_time_buckets(filter_inbound_packets(packets, host), width_seconds)
        .groupingSets(list(grouping_sets.values()), *grouping_sets["joint"])
        .agg(grouping_label.alias("view"), F.count("*").alias("n"))
        .groupBy(*keys)
        .agg(
            joint_entropy.alias("joint_entropy"),
            clip_to_non_negative(joint_entropy - source_entropy).alias(
                "port_given_source"
            ),
            clip_to_non_negative(joint_entropy - port_entropy).alias(
                "source_given_port"
            ),
            clip_to_non_negative(source_entropy + port_entropy - joint_entropy).alias(
                "mutual_information"
            ),
        )
    )


def count_source_prefixes(
    packets: DataFrame, host: str, prefix_lengths: Sequence[int], width_seconds: int
) -> DataFrame:
    """Count inbound IPv4 packets as ``n`` per bucket, ``prefix_length`` and source ``network``."""
    inbound = assign_time_buckets(filter_inbound_packets(packets, host), width_seconds)
    # An address filter would be pushed below the aggregation and parse every packet's source IP.
    lengths = F.when(F.col("address").isNotNull(), F.lit(list(prefix_lengths)))
    return (
        build_histogram(inbound, ["bucket_start"], "src_ip")
        .withColumn("address", ipv4_number(F.col("src_ip")))
        .withColumn("prefix_length", F.explode(lengths))
        .withColumn("network", ipv4_network(F.col("address"), F.col("prefix_length")))
        .groupBy("bucket_start", "prefix_length", "network")
        .agg(F.sum("n").alias("n"))
    )


def compute_prefix_entropy(
    packets: DataFrame,
    host: str,
    prefix_lengths: Sequence[int] = (8, 16, 24, 32),
    width_seconds: int = MINUTE,
) -> DataFrame:
    """Compute the entropy of inbound IPv4 source networks at each prefix length.

    Spoofed addresses have high entropy even at short prefixes, unlike a legitimate flash crowd.
    """
    keys = ["bucket_start", "prefix_length"]
    counts = count_source_prefixes(packets, host, prefix_lengths, width_seconds)
    return compute_histogram_entropy(counts, keys).select(
        *keys, F.col("distinct_values").alias("prefixes"), "entropy"
    )


def flows(packets: DataFrame, idle_seconds: int = 60) -> DataFrame:
    """Sessionize packets into unidirectional flows, keyed by both addresses and ports.

    Each flow has a start time, ``started``, and a packet count, ``length``. It ends after more than
    ``idle_seconds`` of inactivity. Such a gap cannot fit inside a time bucket of that width, so
    packets are pre-aggregated into buckets and only the buckets are sorted.
    """
    flow_window = Window.partitionBy(*ENDPOINT_FIELDS).orderBy("first")
    is_same_flow = F.col("first") <= F.lag("last").over(flow_window) + seconds(
        idle_seconds
    )
    return (
        bucket_usable_packets(packets, idle_seconds)
        .groupBy(*ENDPOINT_FIELDS, "bucket_start")
        .agg(
            F.min("packet_time").alias("first"),
            F.max("packet_time").alias("last"),
            F.count("*").alias("packets"),
        )
        .withColumn("opened", F.when(is_same_flow, None).otherwise(F.col("first")))
        .withColumn("started", F.max("opened").over(flow_window))
        .groupBy(*ENDPOINT_FIELDS, "started")
        .agg(F.sum("packets").alias("length"))
    )


def compute_flow_entropies(
    packets: DataFrame, width_seconds: int = MINUTE
) -> DataFrame:
    """Compute flow-level entropies, counting each flow once in the bucket of its first packet."""
    fields = {
        f"{name}_entropy": name for name in ("src_ip", "dst_ip", "dst_port", "length")
    }
    is_length_field = F.col("field_name") == "length_entropy"
    return (
        assign_time_buckets(flows(packets), width_seconds, time="started")
        .select("bucket_start", "length", explode_fields(fields))
        .groupBy("bucket_start", *FIELD_VALUE_COLUMNS)
        .agg(F.count("*").alias("n"), F.sum("length").alias("packets"))
        .groupBy("bucket_start")
        .agg(
            F.sum(F.when(is_length_field, F.col("n"))).alias("flows"),
            F.sum(F.when(is_length_field, F.col("packets"))).alias("packets"),
            *entropy_columns(fields),
        )
    )


def compute_correlations(profile: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each pair of ``measures``; null if either is constant."""
    names = sorted(measures)

    def covariance(i: int, j: int) -> Column:
        return F.col("covariances")[i * len(names) + j]

    def correlation_struct(i: int, j: int) -> Column:
        stddev_i = F.sqrt(covariance(i, i))
        stddev_j = F.sqrt(covariance(j, j))
        has_variance = F.least(stddev_i, stddev_j) >= _CONSTANT_TOLERANCE
        correlation = F.when(
            has_variance, F.try_divide(covariance(i, j), stddev_i * stddev_j)
        )
        return F.struct(
            F.lit(names[i]).alias("measure_a"),
            F.lit(names[j]).alias("measure_b"),
            correlation.alias("correlation"),
        )

    pairs = F.array(
        *(correlation_struct(i, j) for i, j in combinations(range(len(names)), 2))
    )
    return profile.agg(covariance_matrix(names).alias("covariances")).select(
        F.inline(pairs)
    )
