"""Ordering and completeness checks for each sensor's feed.

There are few sensors and each has many packets, so these checks avoid sorting a whole sensor's
packets in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapsift.analyses.profiles import bucket_usable_packets
from tapsift.functions.network import is_late, is_usable
from tapsift.functions.time import MICROS_PER_SECOND, SECOND, epoch_micros, floor_div
from tapsift.operators.buckets import (
    POSITIONS_PER_BLOCK,
    closed_buckets,
    aggregate_runs,
)
from tapsift.operators.joins import lookup_join
from tapsift.operators.ordering import OrderedRows
from tapsift.workspace import materialize

_GAP_BUCKET_MICROS = 10 * MICROS_PER_SECOND


def compute_sensor_runs(packets: DataFrame, width_seconds: int = SECOND) -> DataFrame:
    """Aggregate each sensor's closed runs of consecutive packets in the same time bucket.

    An out-of-order packet from another bucket starts a new run.
    """
    volume_cols = {"packets": F.lit(1), "total_bytes": F.col("bytes")}
    bucketed = bucket_usable_packets(packets, width_seconds).withColumns(volume_cols)
    runs = aggregate_runs(
        bucketed, "bucket_start", "seq", ["sensor_id"], list(volume_cols)
    )
    return closed_buckets(runs, "bucket", by=["sensor_id"])


def compute_sensor_health(
    packets: DataFrame, block_positions: int = POSITIONS_PER_BLOCK
) -> DataFrame:
    """Report duplicate, unusable, out-of-order and late packets and the longest gap per sensor.

    Only ``received_rows`` includes redelivered duplicates. A packet is out of order if its
    timestamp is earlier than the maximum timestamp of the packets sent before it.
    """
    annotated = packets.withColumns(
        {
            "block": floor_div(F.col("seq"), block_positions),
            "usable": is_usable(),
            "late": is_late(),
        }
    )
    block_keys = ["sensor_id", "block"]
    block_max_times = annotated.groupBy(*block_keys).agg(
        F.max("packet_time").alias("block_end")
    )
    preceding_max_times = (
        OrderedRows.of(block_max_times, ["block"], by=["sensor_id"])
        .max_before("inherited", F.col("block_end"))
        .rows()
    )
    preceding_window = (
        Window.partitionBy(*block_keys)
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = (
        annotated.groupBy(*block_keys, "seq", "packet_time", "usable", "late")
        .agg(F.count("*").alias("copies"))
        .withColumn("reached", F.max("packet_time").over(preceding_window))
        .join(preceding_max_times, block_keys)
        .groupBy("sensor_id")
        .agg(
            F.sum("copies").alias("received_rows"),
            F.count("*").alias("packets"),
            F.count_if(~F.col("usable")).alias("unusable"),
            F.count_if(F.col("packet_time") < F.greatest("reached", "inherited")).alias(
                "out_of_order"
            ),
            F.count_if("late").alias("late"),
        )
    )
    return counts.join(compute_max_packet_gaps(packets), "sensor_id", "left")


def compute_max_packet_gaps(packets: DataFrame) -> DataFrame:
    """Compute each sensor's longest gap between consecutive packet timestamps, in microseconds.

    Gaps between ten-second buckets come from each bucket's minimum and maximum timestamp. The
    packets within a bucket are sorted only if they span more than the longest of those gaps.
    """
    bucket_keys = ["sensor_id", "cell"]
    timestamps = (
        packets.dropna(subset="packet_time")
        .select("sensor_id", "seq", epoch_micros(F.col("packet_time")).alias("micros"))
        .withColumn("cell", floor_div(F.col("micros"), _GAP_BUCKET_MICROS))
    )
    sensor_window = Window.partitionBy("sensor_id")
    inter_bucket_gap = F.col("first") - F.lag("last").over(
        sensor_window.orderBy("cell")
    )
    bucket_stats = materialize(
        timestamps.groupBy(*bucket_keys)
        .agg(
            F.min("micros").alias("first"),
            F.max("micros").alias("last"),
            (F.min("seq") < F.max("seq")).alias("several"),
        )
        .withColumn("gap", F.greatest(inter_bucket_gap, F.when(F.col("several"), 0)))
        .withColumn("longest", F.max("gap").over(sensor_window))
    )
    candidate_buckets = bucket_stats.filter(
        F.col("last") - F.col("first") > F.col("longest")
    ).select(*bucket_keys)
    intra_bucket_gap = F.col("micros") - F.lag("micros").over(
        Window.partitionBy(*bucket_keys).orderBy("micros")
    )
    candidate_gaps = (
        lookup_join(timestamps.drop("seq"), candidate_buckets, bucket_keys, "left_semi")
        .distinct()
        .select("sensor_id", intra_bucket_gap.alias("gap"))
    )
    gaps = bucket_stats.select("sensor_id", "gap").unionByName(candidate_gaps)
    return gaps.groupBy("sensor_id").agg(F.max("gap").alias("longest_silence_us"))
