"""Packet filtering and direction tagging relative to a monitored host."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapsift.functions.network import is_usable
from tapsift.operators.joins import fits_broadcast, lookup_join

OUT, IN = "out", "in"


def filter_usable_packets(packets: DataFrame) -> DataFrame:
    """Keep the packets that have a timestamp and a size."""
    return packets.filter(is_usable())


def is_outbound() -> Column:
    """Return whether a packet was sent by the host. Requires the ``direction`` column."""
    return F.col("direction") == OUT


def tag_direction(packets: DataFrame, host: str | Column) -> DataFrame:
    """Add ``direction``: ``out`` if ``host`` is the source, else ``in``.

    The destination is not checked, so third-party traffic captured by the tap counts as inbound.
    """
    return packets.withColumn(
        "direction", F.when(F.col("src_ip") == host, OUT).otherwise(IN)
    )


def filter_inbound_packets(packets: DataFrame, host: str) -> DataFrame:
    """Keep the usable packets that :func:`tag_direction` classifies as inbound."""
    return filter_usable_packets(packets).filter(~F.col("src_ip").eqNullSafe(host))


def explode_endpoints(packets: DataFrame) -> DataFrame:
    """Explode each packet into one row per endpoint, adding ``host_ip`` and its ``direction``.

    A packet that a host sends to itself appears once, as outbound.
    """
    inbound_host = F.when(~F.col("dst_ip").eqNullSafe(F.col("src_ip")), F.col("dst_ip"))
    endpoints = F.stack(F.lit(2), "src_ip", F.lit(OUT), inbound_host, F.lit(IN))
    return packets.select("*", endpoints.alias("host_ip", "direction")).dropna(
        subset="host_ip"
    )


def add_destination_host(packets: DataFrame) -> DataFrame:
    """Add each packet's destination as its ``host_ip``."""
    return packets.withColumn("host_ip", F.col("dst_ip"))


def filter_monitored_hosts(df: DataFrame, hosts: DataFrame) -> DataFrame:
    """Keep the rows whose ``host_ip`` is on the watch list."""
    return lookup_join(df, hosts.select("host_ip"), ["host_ip"], "left_semi")


def aggregate_monitored_hosts(
    df: DataFrame, hosts: DataFrame, agg_func: Callable[..., DataFrame], *args
) -> DataFrame:
    """Apply ``agg_func(df, *args)``, an aggregation by ``host_ip``, to the monitored hosts.

    If the watch list can be broadcast, rows are filtered before aggregation. Otherwise the
    aggregated result is filtered, which avoids shuffling unaggregated rows.
    """
    host_ips = hosts.select("host_ip")
    if fits_broadcast(host_ips):
        return agg_func(filter_monitored_hosts(df, host_ips), *args)
    return agg_func(df, *args).join(host_ips, "host_ip", "left_semi")
