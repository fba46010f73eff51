"""Traffic volume analyses: totals by direction, packet sizes, top talkers and outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapsift.analyses.profiles import bucket_usable_packets
from tapsift.functions.network import SIZE_BIN_BYTES, size_bin
from tapsift.functions.time import MINUTE, SECOND
from tapsift.operators.buckets import closed_buckets
from tapsift.operators.directions import (
    is_outbound,
    tag_direction,
    filter_usable_packets,
)
from tapsift.operators.joins import lookup_join
from tapsift.operators.ordering import OrderedRows, top_k_per_group
from tapsift.operators.profiles import (
    count_packets_by_direction,
    traffic_volume,
    volume_columns,
)


def compute_volume_by_direction(
    packets: DataFrame, host: str, width_seconds: int = SECOND
) -> DataFrame:
    """Count packets and bytes per closed bucket, in total and by direction.

    ``third_party_packets`` counts the inbound packets that are not addressed to the host.
    """
    outbound, size = is_outbound(), F.col("bytes")
    counts = count_packets_by_direction(
        tag_direction(bucket_usable_packets(packets, width_seconds), host),
        ["bucket_start"],
        *volume_columns(),
        F.sum(F.when(outbound, size).otherwise(0)).alias("out_bytes"),
        F.sum(F.when(outbound, 0).otherwise(size)).alias("in_bytes"),
        F.count_if(~outbound & ~F.col("dst_ip").eqNullSafe(host)).alias(
            "third_party_packets"
        ),
    )
    direction_cols = (
        "out_packets",
        "out_bytes",
        "in_packets",
        "in_bytes",
        "third_party_packets",
    )
    return closed_buckets(counts).select(
        "bucket_start", "packets", "total_bytes", *direction_cols
    )


def compute_size_distribution(
    packets: DataFrame, host: str, bin_bytes: int = SIZE_BIN_BYTES
) -> DataFrame:
    """Compute the volume, packet share and inclusive cumulative share per direction and size bin."""
    tagged = tag_direction(filter_usable_packets(packets), host)
    binned = tagged.withColumn("size_bin", size_bin(F.col("bytes"), bin_bytes))
    bins = traffic_volume(binned, ["direction", "size_bin"])
    ordered = OrderedRows.of(bins, ["size_bin"], by=["direction"])
    totals = (
        ordered.rows().groupBy("direction").agg(F.sum("packets").alias("all_packets"))
    )
    cumulative = ordered.total_before("smaller", F.col("packets")).rows()
    return lookup_join(cumulative, totals, ["direction"]).select(
        *bins.columns,
        (F.col("packets") / F.col("all_packets")).alias("packet_share"),
        ((F.col("smaller") + F.col("packets")) / F.col("all_packets")).alias(
            "cumulative_share"
        ),
    )


def find_top_talkers(
    packets: DataFrame, k: int = 10, width_seconds: int = MINUTE
) -> DataFrame:
    """Return each bucket's top ``k`` sources by bytes, with their distinct destination counts."""
    source_keys = ("bucket_start", "src_ip")
    source_totals = (
        traffic_volume(
            bucket_usable_packets(packets, width_seconds), [*source_keys, "dst_ip"]
        )
        .groupBy(*source_keys)
        .agg(
            F.sum("total_bytes").alias("total_bytes"),
            F.sum("packets").alias("packets"),
            F.count("*").alias("destinations"),
        )
    )
    sort_order = [F.desc("total_bytes"), F.desc("packets"), F.asc_nulls_first("src_ip")]
    return top_k_per_group(source_totals, sort_order, k, by=["bucket_start"]).select(
        "bucket_start", "place", "src_ip", "total_bytes", "packets", "destinations"
    )


def detect_volume_outliers(
    packets: DataFrame, deviations: float = 10, min_minutes: int = 10
) -> DataFrame:
    """Find minutes in which a destination receives far more packets or bytes than its median.

    The threshold is ``deviations`` times the median absolute deviation (``mad``, floored at 1)
    above the median. Unlike the standard deviation, MAD is not inflated by the outliers themselves.
    """
    bucketed = bucket_usable_packets(packets, MINUTE).dropna(subset="dst_ip")
    minute_volumes = (
        traffic_volume(bucketed, ["dst_ip", "bucket_start"])
        .withColumn("minutes", F.count("*").over(Window.partitionBy("dst_ip")))
        .filter(F.col("minutes") >= min_minutes)
    )
    # Unlike unpivot, stack preserves the partitioning by destination for the windows below.
    stacked_measures = F.stack(
        F.lit(2), F.lit("packets"), "packets", F.lit("bytes"), "total_bytes"
    )
    series_window = Window.partitionBy("dst_ip", "measure_name")
    deviation_from_median = F.col("amount") - F.col("median_amount")
    return (
        minute_volumes.select(
            "dst_ip", "bucket_start", stacked_measures.alias("measure_name", "amount")
        )
        .withColumn("median_amount", F.percentile("amount", 0.5).over(series_window))
        .withColumn(
            "mad", F.percentile(F.abs(deviation_from_median), 0.5).over(series_window)
        )
        .filter(deviation_from_median > deviations * F.greatest("mad", F.lit(1.0)))
        .select(
            "dst_ip", "measure_name", "bucket_start", "amount", "median_amount", "mad"
        )
    )
