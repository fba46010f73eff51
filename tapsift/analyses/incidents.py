"""Join traffic to incident tickets for labelling, detector evaluation and similarity search."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapsift.analyses.profiles import HOST_BUCKET_KEYS, bucket_usable_packets
from tapsift.errors import TooFewBucketsError
from tapsift.functions.arrays import binary_search_floor
from tapsift.functions.statistics import comparable
from tapsift.functions.time import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    epoch_micros,
    time_bucket_index,
    time_bucket_start,
)
from tapsift.operators.directions import explode_endpoints
from tapsift.operators.histograms import FIELD_VALUE_COLUMNS
from tapsift.operators.joins import lookup_join
from tapsift.operators.neighbours import find_nearest_neighbours
from tapsift.operators.ordering import OrderedRows
from tapsift.operators.pca import fit_pca
from tapsift.operators.profiles import (
    MODEL_FEATURES,
    feature_histograms,
    build_profile_from_histograms,
)
from tapsift.workspace import materialize

FALSE_ALARM_LABEL = "benign"
INCIDENT_SPAN_COLUMNS = ("host_ip", "started_at", "ended_at")
HOST_INTERVAL_KEYS = ("host_ip", "piece")


@dataclass(frozen=True)
class TicketPieces:
    """Disjoint time intervals per host, split at minute boundaries and closed incidents' bounds.

    A packet falls in one interval per host (:data:`HOST_INTERVAL_KEYS`), even if incidents overlap.
    ``packets``, tagged with their ``direction`` relative to the host, can therefore be aggregated
    once per interval, and only the aggregates are joined to incidents. Incidents with the same
    :data:`INCIDENT_SPAN_COLUMNS` share the same aggregates.
    """

    packets: DataFrame
    _spans: DataFrame

    @classmethod
    def of(cls, packets: DataFrame, incidents: DataFrame) -> "TicketPieces":
        """Assign packets to intervals. Both ``started_at`` and ``ended_at`` are inclusive."""
        bucketed = bucket_usable_packets(packets, MINUTE)
        minute_start = epoch_micros(F.col("bucket_start"))
        overlap_start = F.greatest(epoch_micros(F.col("started_at")), minute_start)
        overlap_end = F.least(
            epoch_micros(F.col("ended_at")) + 1,
            minute_start + MINUTE * MICROS_PER_SECOND,
        )
        incident_minutes = _explode_to_minutes(incidents, bucketed).withColumns(
            {"first": overlap_start, "end": overlap_end}
        )
        boundaries = materialize(
            incident_minutes.select(
                *HOST_BUCKET_KEYS,
                F.explode(F.array(minute_start, "first", "end")).alias("cut")
            )
            .groupBy(*HOST_BUCKET_KEYS)
            .agg(F.sort_array(F.collect_set("cut")).alias("cuts"))
        )
        interval_start = binary_search_floor(
            F.col("cuts"), epoch_micros(F.col("packet_time"))
        )
        matched_packets = lookup_join(
            explode_endpoints(bucketed), boundaries, HOST_BUCKET_KEYS
        )
        covered_intervals = F.filter(
            "cuts",
            lambda boundary: (boundary >= F.col("first")) & (boundary < F.col("end")),
        )
        minutes_with_boundaries = incident_minutes.join(
            boundaries, list(HOST_BUCKET_KEYS)
        )
        spans = minutes_with_boundaries.select(
            *INCIDENT_SPAN_COLUMNS, F.explode(covered_intervals).alias("piece")
        )
        return cls(
            matched_packets.withColumn("piece", interval_start).drop("cuts"),
            materialize(spans),
        )

    def per_span(self, counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Sum the non-key columns of per-interval ``counts``, grouped by incident span and ``by``."""
        sums = (
            F.sum(name).alias(name)
            for name in counts.drop(*HOST_INTERVAL_KEYS, *by).columns
        )
        return (
            materialize(counts)
            .join(self._spans, list(HOST_INTERVAL_KEYS))
            .groupBy(*INCIDENT_SPAN_COLUMNS, *by)
            .agg(*sums)
        )


def label_attacks(host_minutes: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``is_attack``: whether the minute overlaps a closed incident labelled as a real attack."""
    attack_minutes = _explode_to_minutes(
        incidents.filter(F.col("kind") != FALSE_ALARM_LABEL), host_minutes
    )
    labels = attack_minutes.select(
        *HOST_BUCKET_KEYS, F.lit(True).alias("is_attack")
    ).distinct()
    return host_minutes.join(labels, list(HOST_BUCKET_KEYS), "left").fillna(
        False, "is_attack"
    )


def find_similar_incidents(
    packets: DataFrame, incidents: DataFrame, k: int = 3
) -> DataFrame:
    """Find the ``k`` nearest neighbours, by entropy profile, of each closed incident with packets."""
    intervals = TicketPieces.of(packets, incidents)
    histograms = feature_histograms(
        intervals.packets, HOST_INTERVAL_KEYS, MODEL_FEATURES
    )
    profile = build_profile_from_histograms(
        intervals.per_span(histograms, FIELD_VALUE_COLUMNS),
        INCIDENT_SPAN_COLUMNS,
        MODEL_FEATURES,
    )
    incident_profiles = lookup_join(incidents, profile, INCIDENT_SPAN_COLUMNS)
    neighbours = find_nearest_neighbours(
        incident_profiles, "incident_id", MODEL_FEATURES, k
    )
    return neighbours.withColumnRenamed("neighbour", "similar_id")


def compare_detectors(host_minutes: DataFrame, incidents: DataFrame) -> DataFrame:
    """Compute the ROC AUC of four attack detectors on a materialized host profile.

    ``origin`` and ``centred`` are projection norms in a PCA subspace fitted to all hosts,
    ``residual`` is the distance from that subspace, and ``volume`` is the packet count.
    """
    try:
        model = fit_pca(host_minutes, MODEL_FEATURES)
        pca_scores = (
            model.score(),
            model.score(centred=True),
            F.sqrt(model.residual_energy()),
        )
    except TooFewBucketsError:
        pca_scores = (F.lit(0.0),) * 3
    detectors = dict(zip(("origin", "centred", "residual"), pca_scores, strict=True))
    detectors["volume"] = F.col("packets").cast("double")
    scores = (
        label_attacks(host_minutes, incidents)
        .withColumns(detectors)
        .unpivot("is_attack", list(detectors), "detector", "score")
    )
    detector_names = scores.sparkSession.range(1).select(
        F.explode(F.lit(list(detectors))).alias("detector")
    )
    metrics = compute_roc_auc(scores, "detector", "is_attack")
    return detector_names.join(metrics, "detector", "left").fillna(
        0, ["positives", "negatives"]
    )


def compute_roc_auc(scored: DataFrame, by: str, label: str) -> DataFrame:
    """Compute the exact ``auc`` per group: the fraction of positive-negative pairs ranked correctly.

    Ties in ``score`` count as half. Pairs are counted with a cumulative sum over the distinct
    scores, which avoids a cross join.
    """
    score_counts = scored.groupBy(by, comparable(F.col("score")).alias("level")).agg(
        F.count_if(label).alias("positives"),
        F.count_if(~F.col(label)).alias("negatives"),
    )
    cumulative = OrderedRows.of(score_counts, ["level"], [by]).total_before(
        "lower", F.col("negatives")
    )
    u_statistic = F.sum(F.col("positives") * (F.col("lower") + F.col("negatives") / 2))
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return (
        cumulative.rows()
        .groupBy(by)
        .agg(
            positives.alias("positives"),
            negatives.alias("negatives"),
            F.try_divide(u_statistic, positives.cast("double") * negatives).alias(
                "auc"
            ),
        )
    )


def _explode_to_minutes(incidents: DataFrame, observed: DataFrame) -> DataFrame:
    """Explode each closed span into one row per minute, turning a range join into an equi-join.

    Minutes outside the ``observed`` time range cannot match. If any incident lasts over a day,
    spans are clamped to that range so that a mistyped year does not generate millions of rows.
    Otherwise the range is not computed.
    """
    first = time_bucket_index(F.col("started_at"), MINUTE)
    last = time_bucket_index(F.col("ended_at"), MINUTE)
    if not incidents.filter(last - first > DAY // MINUTE).isEmpty():
        bounds = (
            time_bucket_index(agg_func("bucket_start"), MINUTE)
            for agg_func in (F.min, F.max)
        )
        earliest, latest = observed.agg(*bounds).first()
        first = F.greatest(first, F.lit(earliest or 0))
        last = F.least(last, F.lit(latest or 0))
    return materialize(
        incidents.select(*INCIDENT_SPAN_COLUMNS)
        .distinct()
        .filter((F.col("ended_at") >= F.col("started_at")) & (first <= last))
        .withColumn("bucket_start", F.explode(F.sequence(first, last)))
        .withColumn("bucket_start", time_bucket_start(F.col("bucket_start"), MINUTE))
    )
