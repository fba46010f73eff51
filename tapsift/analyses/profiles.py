"""Build entropy profiles for packet tables, packet logs, monitored hosts and event logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapsift.functions.text import trim_control
from tapsift.functions.time import HOUR, MINUTE, SECOND
from tapsift.operators.buckets import closed_buckets, assign_time_buckets
from tapsift.operators.directions import (
    explode_endpoints,
    aggregate_monitored_hosts,
    add_destination_host,
    tag_direction,
    filter_usable_packets,
)
from tapsift.operators.histograms import (
    entropy,
    compute_field_entropies,
    build_field_histograms,
)
from tapsift.operators.profiles import MODEL_FEATURES, entropy_profile, traffic_volume
from tapsift.sources.packet_log import PacketLog
from tapsift.workspace import materialize

HOST_BUCKET_KEYS = ("host_ip", "bucket_start")
LOG_BUCKET_KEYS = ("bucket", "packet_time")
EVENT_FEATURES = ("user_id", "event_type", "props", "value_bin")


def bucket_usable_packets(packets: DataFrame, width_seconds: int = SECOND) -> DataFrame:
    """Filter to usable packets and add their ``bucket_start``."""
    return assign_time_buckets(filter_usable_packets(packets), width_seconds)


def build_capture_profile(
    packets: DataFrame,
    host: str,
    width_seconds: int = SECOND,
    features: Sequence[str] = MODEL_FEATURES,
    drop_last: bool = True,
) -> DataFrame:
    """Compute and materialize the volume and entropies of a packet table's non-empty buckets."""
    bucketed = tag_direction(bucket_usable_packets(packets, width_seconds), host)
    profile = entropy_profile(bucketed, ["bucket_start"], features)
    return closed_buckets(profile) if drop_last else materialize(profile)


def compute_log_volume(log: PacketLog) -> DataFrame:
    """Compute the volume of each closed log ``bucket``, labelled by its trimmed ``packet_time``."""
    return finalize_log_buckets(
        traffic_volume(log.packets(), [*log.by, *LOG_BUCKET_KEYS])
    )


def build_log_profile(
    log: PacketLog,
    host: str,
    features: Sequence[str] = MODEL_FEATURES,
    drop_last: bool = True,
) -> DataFrame:
    """Compute volume and entropies per log ``bucket``, labelled by its trimmed ``packet_time``."""
    packets = tag_direction(log.packets(drop_last), host)
    return finalize_log_buckets(
        entropy_profile(packets, [*log.by, *LOG_BUCKET_KEYS], features)
    )


def finalize_log_buckets(buckets: DataFrame) -> DataFrame:
    """Trim the bucket labels, now that they are no longer compared, and materialize the result."""
    return materialize(
        buckets.withColumn("packet_time", trim_control(F.col("packet_time")))
    )


def build_host_profile(
    packets: DataFrame,
    hosts: DataFrame,
    width_seconds: int = MINUTE,
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Compute volume and entropies per monitored host and non-empty bucket in a single pass."""
    host_packets = explode_endpoints(bucket_usable_packets(packets, width_seconds))
    return aggregate_monitored_hosts(
        host_packets, hosts, entropy_profile, HOST_BUCKET_KEYS, features
    )


def compute_source_entropy_series(
    packets: DataFrame, hosts: DataFrame, width_seconds: int = MINUTE
) -> DataFrame:
    """Compute the source IP ``entropy`` of inbound packets per monitored host and bucket."""
    inbound_packets = add_destination_host(
        bucket_usable_packets(packets, width_seconds)
    )
    return aggregate_monitored_hosts(
        inbound_packets, hosts, entropy, HOST_BUCKET_KEYS, "src_ip"
    )


def build_event_profile(
    events: DataFrame, width_seconds: int = HOUR, bin_width: float = 10
) -> DataFrame:
    """Compute ``row_count`` and :data:`EVENT_FEATURES` entropies per closed bucket of an event log.

    Values are binned by truncating toward zero. Null and non-finite values share a separate bin.
    """
    scaled = F.col("value") / bin_width
    # Truncate in floating point so that values beyond the 64-bit integer range keep distinct bins.
    value_bin = F.when(F.abs(scaled) < float("inf"), scaled - scaled % 1)
    binned = assign_time_buckets(events, width_seconds, time="ts").withColumn(
        "value_bin", value_bin
    )
    histograms = build_field_histograms(binned, ["bucket_start"], EVENT_FEATURES)
    return closed_buckets(
        compute_field_entropies(histograms, ["bucket_start"], EVENT_FEATURES)
    )
