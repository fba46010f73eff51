"""Divergence measures for distribution shifts that entropy alone cannot detect."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapsift.analyses.profiles import bucket_usable_packets
from tapsift.functions.statistics import comparable, clip_to_non_negative
from tapsift.functions.time import MINUTE
from tapsift.operators.buckets import assign_time_buckets
from tapsift.operators.directions import filter_inbound_packets
from tapsift.operators.histograms import (
    FIELD_VALUE_COLUMNS,
    build_field_histograms,
    build_histogram,
)
from tapsift.operators.joins import lookup_join
from tapsift.operators.ordering import OrderedRows
from tapsift.sources.tables import ENDPOINT_FIELDS
from tapsift.workspace import materialize


def compute_kl_divergence(packets: DataFrame, width_seconds: int = MINUTE) -> DataFrame:
    """Compute the KL divergence ``sum(p ln(p/q))`` from the whole capture, per bucket and field.

    ``top_value`` is the value with the largest term, ``top_term``. Ties are broken by ascending
    value, nulls first.
    """
    bucketed = bucket_usable_packets(packets, width_seconds)
    bucket_totals = materialize(
        bucketed.groupBy("bucket_start").agg(F.count("*").alias("packets"))
    )
    counts = build_field_histograms(bucketed, ["bucket_start"], ENDPOINT_FIELDS)

    share = F.col("n") / F.col("packets")
    overall_count = F.sum("n").over(Window.partitionBy(*FIELD_VALUE_COLUMNS))
    overall_share = F.col("overall") / bucket_totals.select(F.sum("packets")).scalar()
    sort_key = F.struct(
        (-comparable(F.col("term"))).alias("rank"), "field_value", "term"
    )
    return (
        lookup_join(counts, bucket_totals, ["bucket_start"])
        .withColumn("overall", overall_count)
        .withColumn("term", share * F.log(share / overall_share))
        .groupBy("bucket_start", "field_name")
        .agg(
            clip_to_non_negative(F.sum("term")).alias("divergence"),
            F.min(sort_key).alias("top"),
        )
        .withColumns(
            {"top_value": F.col("top.field_value"), "top_term": F.col("top.term")}
        )
        .drop("top")
    )


def compute_source_churn(
    packets: DataFrame, host: str, width_seconds: int = MINUTE
) -> DataFrame:
    """Compute each bucket's total and new inbound sources and divergence from the previous bucket.

    The Jensen-Shannon divergence is ``ln 2`` minus a term for each source present in both buckets,
    so each source only needs to be compared with its own previous occurrence.
    """
    inbound = assign_time_buckets(filter_inbound_packets(packets, host), width_seconds)
    bucket_totals = inbound.groupBy("bucket_start").agg(F.count("*").alias("packets"))
    buckets = materialize(
        OrderedRows.of(bucket_totals, ["bucket_start"])
        .previous("previous_start", F.col("bucket_start"))
        .rows()
    )
    source_window = Window.partitionBy("src_ip").orderBy("bucket_start")
    p, q = F.col("share"), F.col("last_share")
    shared_term = (p * F.log(p / (p + q)) + q * F.log(q / (p + q))) / 2
    in_both_buckets = F.col("last_seen") == F.col("previous_start")
    divergence = clip_to_non_negative(
        math.log(2) + F.sum(F.when(in_both_buckets, shared_term).otherwise(0.0))
    )
    return (
        lookup_join(
            build_histogram(inbound, ["bucket_start"], "src_ip"),
            buckets,
            ["bucket_start"],
        )
        .withColumn("share", F.col("n") / F.col("packets"))
        .withColumn("last_seen", F.lag("bucket_start").over(source_window))
        .withColumn("last_share", F.lag("share").over(source_window))
        .groupBy("bucket_start", "previous_start")
        .agg(
            F.count("*").alias("sources"),
            F.count_if(F.col("last_seen").isNull()).alias("new_sources"),
            F.when(F.col("previous_start").isNotNull(), divergence).alias("divergence"),
        )
        .select(
            "bucket_start", "sources", "new_sources", "previous_start", "divergence"
        )
    )
