"""Flood detection: SYN floods, UDP reflection attacks and heavy-hitter source prefixes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapsift.analyses.entropies import count_source_prefixes
from tapsift.analyses.profiles import bucket_usable_packets
from tapsift.analyses.scans import MIN_SCAN_ENTROPY
from tapsift.functions.network import ACK, SYN, ipv4_network, ipv4_text
from tapsift.functions.statistics import shannon_entropy
from tapsift.functions.time import HOUR, MINUTE, seconds, time_bucket_index
from tapsift.operators.buckets import assign_time_buckets
from tapsift.operators.directions import filter_usable_packets
from tapsift.operators.joins import lookup_join
from tapsift.operators.profiles import traffic_volume
from tapsift.sources.tables import ENDPOINT_FIELDS
from tapsift.workspace import materialize


def match_tcp_handshakes(packets: DataFrame, timeout_seconds: int = 5) -> DataFrame:
    """Count SYN ``attempts`` per connection and ``packet_time``, and flag them as ``finished``.

    An attempt is finished if an ACK with the same addresses and ports follows within the timeout.
    With time buckets as wide as the timeout, only the last ACK in the attempt's bucket and the
    first ACK in the next need checking. This avoids a many-to-many join of SYNs and ACKs.
    """
    join_keys = [*ENDPOINT_FIELDS, "cell"]
    packet_time = F.col("packet_time")
    valid_packets = filter_usable_packets(packets).dropna(subset=list(ENDPOINT_FIELDS))
    bucketed = valid_packets.withColumn(
        "cell", time_bucket_index(packet_time, timeout_seconds)
    )
    attempts = (
        bucketed.filter(F.col("tcp_flag") == SYN)
        .groupBy(*join_keys, "packet_time")
        .agg(F.count("*").alias("attempts"))
    )
    acks = (
        bucketed.filter(F.col("tcp_flag") == ACK)
        .withColumn("ahead", F.explode(F.lit([0, 1])))
        .withColumn("cell", F.col("cell") - F.col("ahead"))
        .groupBy(*join_keys)
        .agg(
            F.max(F.when(F.col("ahead") == 0, packet_time)).alias("last_here"),
            F.min(F.when(F.col("ahead") == 1, packet_time)).alias("first_next"),
        )
    )
    deadline = packet_time + seconds(timeout_seconds)
    is_acked = (F.col("last_here") >= packet_time) | (F.col("first_next") <= deadline)
    return attempts.join(acks, join_keys, "left").select(
        *ENDPOINT_FIELDS,
        "packet_time",
        "attempts",
        F.coalesce(is_acked, F.lit(False)).alias("finished"),
    )


def detect_syn_floods(
    packets: DataFrame, min_entropy: float = MIN_SCAN_ENTROPY
) -> DataFrame:
    """Return minutes where a service's incomplete handshakes have high source entropy.

    A legitimate flash crowd has equally high source entropy, but completes its handshakes.
    """
    service_keys = ("dst_ip", "dst_port", "bucket_start")
    unfinished_attempts = F.when(~F.col("finished"), F.col("attempts"))
    return (
        assign_time_buckets(match_tcp_handshakes(packets), MINUTE)
        .groupBy(*service_keys, "src_ip")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum(unfinished_attempts).alias("unfinished"),
        )
        .groupBy(*service_keys)
        .agg(
            F.sum("attempts").alias("attempts"),
            F.coalesce(F.sum("unfinished"), F.lit(0)).alias("unfinished"),
            shannon_entropy(F.col("unfinished")).alias("source_entropy"),
        )
        .filter(F.col("source_entropy") > min_entropy)
    )


def detect_reflection_attacks(
    packets: DataFrame, min_entropy: float = 1.5
) -> DataFrame:
    """Return minutes where many servers of one UDP service send an address unsolicited responses.

    The attacker spoofs the victim's address so that the large responses go to the victim. A
    response is solicited if the address sent a packet to that server and port in the same or the
    previous minute.
    """
    udp_packets = packets.filter(F.col("tcp_flag").isNull()).dropna(
        subset=list(ENDPOINT_FIELDS)
    )
    datagrams = bucket_usable_packets(udp_packets, MINUTE)
    victim_keys = ["dst_ip", "src_port", "bucket_start"]
    bucket_start = F.col("bucket_start")
    expected_responses = datagrams.select(
        F.col("src_ip").alias("dst_ip"),
        F.col("dst_port").alias("src_port"),
        F.explode(F.array(bucket_start, bucket_start + seconds(MINUTE))).alias(
            "bucket_start"
        ),
        F.col("dst_ip").alias("src_ip"),
    )
    return (
        traffic_volume(datagrams, expected_responses.columns)
        .join(expected_responses.distinct(), expected_responses.columns, "left_anti")
        .groupBy(*victim_keys)
        .agg(
            F.count("*").alias("reflectors"),
            F.sum("packets").alias("packets"),
            F.sum("total_bytes").alias("total_bytes"),
            shannon_entropy(F.col("packets")).alias("reflector_entropy"),
        )
        .filter(F.col("reflector_entropy") > min_entropy)
    )


def find_hierarchical_heavy_hitters(
    packets: DataFrame, host: str, min_share: float = 0.01, width_seconds: int = HOUR
) -> DataFrame:
    """Find each bucket's hierarchical heavy hitters among inbound IPv4 sources, in 4-bit steps.

    A prefix is heavy if its ``own_packets``, which exclude packets under longer heavy prefixes,
    reach ``min_share``. Only prefixes whose total reaches that share are candidates, and there are
    at most ``1 / min_share`` per prefix length, so a bucket's candidates fit in a single array.
    """
    counts = materialize(
        count_source_prefixes(packets, host, range(32, -1, -4), width_seconds)
    )
    totals = counts.filter(F.col("prefix_length") == 0).select(
        "bucket_start", F.col("n").alias("total")
    )

    def is_heavy(count: Column) -> Column:
        return count / F.col("total") >= min_share

    def append_if_heavy(heavy_hitters: Column, prefix: Column) -> Column:
        descendants = F.filter(
            heavy_hitters,
            lambda hitter: ipv4_network(hitter.network, prefix.prefix_length)
            == prefix.network,
        )
        own_packets = F.aggregate(
            descendants, prefix.packets, lambda acc, hitter: acc - hitter.own_packets
        )
        appended = F.array_append(
            heavy_hitters, prefix.withField("own_packets", own_packets)
        )
        return F.when(is_heavy(own_packets), appended).otherwise(heavy_hitters)

    n = F.col("n")
    candidate = F.struct(
        "prefix_length", "network", n.alias("own_packets"), n.alias("packets")
    )
    empty_array = F.array().cast(
        "array<struct<prefix_length: int, network: bigint, own_packets: bigint, packets: bigint>>"
    )
    return (
        lookup_join(counts, totals, ["bucket_start"])
        .filter(is_heavy(n))
        .groupBy("bucket_start", "total")
        .agg(F.sort_array(F.collect_list(candidate), asc=False).alias("longest_first"))
        .select(
            "bucket_start",
            F.inline(F.aggregate("longest_first", empty_array, append_if_heavy)),
        )
        .withColumn("network", ipv4_text(F.col("network")))
        .select("bucket_start", "network", "prefix_length", "own_packets", "packets")
    )
