"""Traffic volume and the eight directional entropy features for each bucket of packets.

All operators expect packets with a ``direction`` column and ``keys`` that identify their bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapsift.functions.network import size_bin
from tapsift.operators.directions import is_outbound
from tapsift.operators.histograms import (
    FIELD_VALUE_COLUMNS,
    count_for_field,
    entropy_columns,
)

OUTBOUND_FEATURES = ("out_dst_port", "out_dst_ip", "out_src_port", "out_size")
INBOUND_FEATURES = ("in_dst_port", "in_src_ip", "in_src_port", "in_size")
ALL_FEATURES = OUTBOUND_FEATURES + INBOUND_FEATURES

# Entropy features used by the anomaly model, in the order of its loadings.
MODEL_FEATURES = ("out_size", "in_size", "in_src_ip", "in_src_port", "in_dst_port")

# Every packet has exactly one of these, so their histograms also give a bucket's volume.
_SIZE_FEATURES = ("out_size", "in_size")


def traffic_volume(packets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``packets`` and 64-bit ``total_bytes`` per bucket, across both directions."""
    return packets.groupBy(*keys).agg(*volume_columns())


def volume_columns() -> list[Column]:
    """Return the aggregate expressions for ``packets`` and ``total_bytes``."""
    return [F.count("*").alias("packets"), F.sum("bytes").alias("total_bytes")]


def count_packets_by_direction(
    packets: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Count ``out_packets`` and ``in_packets`` per bucket, followed by any extra ``aggs``."""
    return packets.groupBy(*keys).agg(
        F.count_if(is_outbound()).alias("out_packets"),
        F.count_if(~is_outbound()).alias("in_packets"),
        *aggs,
    )


def explode_packet_features(packets: DataFrame) -> DataFrame:
    """Explode each packet into one (``field_name``, ``field_value``) row per feature.

    Each direction has four features: destination port, peer address, source port and size bin.
    """
    peer_ip = F.when(is_outbound(), F.col("dst_ip")).otherwise(F.col("src_ip"))
    values = (F.col("dst_port"), peer_ip, F.col("src_port"), size_bin(F.col("bytes")))
    exprs = []
    for outbound, inbound, value in zip(
        OUTBOUND_FEATURES, INBOUND_FEATURES, values, strict=True
    ):
        exprs += [
            F.when(is_outbound(), outbound).otherwise(inbound),
            value.cast("string"),
        ]
    return packets.select(
        "*", F.stack(F.lit(len(values)), *exprs).alias(*FIELD_VALUE_COLUMNS)
    )


def feature_histograms(
    packets: DataFrame,
    keys: Sequence[Column | str],
    features: Sequence[str] = ALL_FEATURES,
) -> DataFrame:
    """Compute the packet count ``n`` and total ``bytes`` per bucket, feature and value.

    The size features are always included. Other unrequested features are filtered out before the
    shuffle.
    """
    if unknown := set(features) - set(ALL_FEATURES):
        raise ValueError(f"unknown features: {sorted(unknown)}")
    exploded = explode_packet_features(packets)
    if excluded := set(ALL_FEATURES) - {*features, *_SIZE_FEATURES}:
        exploded = exploded.filter(~F.col("field_name").isin(sorted(excluded)))
    return exploded.groupBy(*keys, *FIELD_VALUE_COLUMNS).agg(
        F.count("*").alias("n"), F.sum("bytes").alias("bytes")
    )


def build_profile_from_histograms(
    histograms: DataFrame, keys: Sequence[str], features: Sequence[str] = ALL_FEATURES
) -> DataFrame:
    """Aggregate :func:`feature_histograms` to one row per bucket; see :func:`entropy_profile`."""
    is_size_feature = F.col("field_name").isin(*_SIZE_FEATURES)
    return histograms.groupBy(*keys).agg(
        F.sum(F.when(is_size_feature, F.col("n"))).alias("packets"),
        F.sum(F.when(is_size_feature, F.col("bytes"))).alias("total_bytes"),
        F.coalesce(F.sum(count_for_field("out_size")), F.lit(0)).alias("out_packets"),
        F.coalesce(F.sum(count_for_field("in_size")), F.lit(0)).alias("in_packets"),
        *entropy_columns(features),
    )


def entropy_profile(
    packets: DataFrame, keys: Sequence[str], features: Sequence[str] = ALL_FEATURES
) -> DataFrame:
    """Compute traffic volume and feature entropies per bucket.

    Returns ``packets``, ``total_bytes``, ``out_packets``, ``in_packets`` and the entropies. A
    direction with no packets has entropy 0. The plan is one scan and two shuffles, both
    pre-aggregated.
    """
    return build_profile_from_histograms(
        feature_histograms(packets, keys, features), keys, features
    )


def select_model_features(
    profile: DataFrame, keys: Sequence[str], features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Select a profile's keys and model features, in the order the model expects."""
    return profile.select(*keys, *features)
