"""Turn scored buckets into triage reports: episodes, top contributors and surrounding packets."""

import operator
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapsift.analyses.profiles import bucket_usable_packets
from tapsift.analyses.subspace import ceil_fraction
from tapsift.functions.time import SECOND, seconds, timestamp_ntz_literal
from tapsift.operators.histograms import build_field_histograms
from tapsift.operators.joins import lookup_join
from tapsift.operators.ordering import OrderedRows, top_k_per_group
from tapsift.operators.ranking import rank_by_score
from tapsift.sources.packet_log import LOG_FIELDS
from tapsift.sources.tables import ENDPOINT_FIELDS
from tapsift.workspace import materialize

_MAX_TIME_RANGES = 100


def group_anomaly_episodes(
    scored: DataFrame, flagged_share: float = 0.01, gap_seconds: int = 30
) -> DataFrame:
    """Sessionize the highest-scoring buckets into episodes, so that each attack is reported once.

    Flagged buckets that start at most ``gap_seconds`` apart belong to the same episode.
    """
    ranked = rank_by_score(scored.select("bucket_start", "packets", "score"))
    flagged = ranked.filter(
        F.col("place") <= ceil_fraction(scored.count(), flagged_share)
    )
    start = F.col("bucket_start")
    new_episode_start = F.when(
        start <= F.col("before") + seconds(gap_seconds), None
    ).otherwise(start)
    return (
        OrderedRows.of(flagged, ["bucket_start"])
        .previous("before", start)
        .max_before("opened", new_episode_start)
        .rows()
        .groupBy(F.coalesce(new_episode_start, "opened").alias("first_bucket"))
        .agg(
            F.max("bucket_start").alias("last_bucket"),
            F.count("*").alias("flagged_buckets"),
            F.sum("packets").alias("packets"),
            F.max("score").alias("peak_score"),
        )
    )


def contributors(
    packets: DataFrame, anomalies: DataFrame, k: int = 3, width_seconds: int = SECOND
) -> DataFrame:
    """Return the top ``k`` addresses and ports of each anomalous bucket, with their packet shares.

    ``anomalies`` must have ``bucket_start`` and ``packets`` columns.
    """
    anomaly_buckets = anomalies.select("bucket_start", "packets")
    candidate_packets = packets.filter(
        _build_time_range_filter(anomalies, 0, width_seconds)
    )
    matched_packets = lookup_join(
        bucket_usable_packets(candidate_packets, width_seconds),
        anomaly_buckets,
        ["bucket_start"],
    )
    histograms = build_field_histograms(
        matched_packets, ["bucket_start", "packets"], ENDPOINT_FIELDS
    )
    sort_order = [F.desc("n"), F.asc_nulls_first("field_value")]
    return top_k_per_group(
        histograms, sort_order, k, by=["bucket_start", "field_name"]
    ).select(
        "bucket_start",
        "field_name",
        "place",
        "field_value",
        F.col("n").alias("packets"),
        (F.col("n") / F.col("packets")).alias("packet_share"),
    )


def surrounding_packets(
    packets: DataFrame,
    anomalies: DataFrame,
    margin_buckets: int = 2,
    width_seconds: int = SECOND,
) -> DataFrame:
    """Return the packets within ``margin_buckets`` of each anomaly, once per matching anomaly.

    ``anomalies`` must have ``place`` and ``bucket_start`` columns.
    """
    start = F.col("bucket_start")
    margin = seconds(margin_buckets * width_seconds)
    context_buckets = anomalies.select(
        "place",
        "bucket_start",
        F.explode(
            F.sequence(start - margin, start + margin, seconds(width_seconds))
        ).alias("near"),
    )
    candidate_packets = packets.filter(
        _build_time_range_filter(anomalies, margin_buckets, width_seconds)
    )
    bucketed = bucket_usable_packets(
        candidate_packets, width_seconds
    ).withColumnRenamed("bucket_start", "near")
    matched_packets = lookup_join(bucketed, materialize(context_buckets), ["near"])
    return matched_packets.select("place", "bucket_start", "seq", *LOG_FIELDS)


def _build_time_range_filter(
    anomalies: DataFrame, margin_buckets: int, width_seconds: int
) -> Column:
    """Build literal ``packet_time`` ranges around the buckets, so pushdown can skip row groups.

    Beyond ``_MAX_TIME_RANGES`` buckets, the last range is extended to cover all remaining ones.
    """
    bucket_starts = anomalies.select("bucket_start")
    first_buckets = [
        row.bucket_start
        for row in bucket_starts.orderBy("bucket_start").take(_MAX_TIME_RANGES)
    ]
    last_buckets = first_buckets.copy()
    if len(first_buckets) == _MAX_TIME_RANGES:
        last_buckets[-1] = bucket_starts.agg(F.max("bucket_start")).first()[0]
    width = timedelta(seconds=width_seconds)
    packet_time = F.col("packet_time")
    margin = margin_buckets * width
    predicates = (
        (packet_time >= timestamp_ntz_literal(first - margin))
        & (packet_time < timestamp_ntz_literal(last + margin + width))
        for first, last in zip(first_buckets, last_buckets, strict=True)
    )
    return reduce(operator.or_, predicates, F.lit(False))
