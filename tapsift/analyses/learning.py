"""Random forest classifiers trained on incident labels, using only packet-derived features."""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapsift.analyses.incidents import (
    HOST_INTERVAL_KEYS,
    INCIDENT_SPAN_COLUMNS,
    TicketPieces,
    label_attacks,
)
from tapsift.analyses.profiles import HOST_BUCKET_KEYS, bucket_usable_packets
from tapsift.functions.time import MINUTE, seconds, timestamp_ntz_literal
from tapsift.operators.directions import (
    IN,
    OUT,
    explode_endpoints,
    filter_monitored_hosts,
)
from tapsift.operators.histograms import (
    FIELD_VALUE_COLUMNS,
    count_for_field,
    entropy_columns,
)
from tapsift.operators.joins import lookup_join
from tapsift.operators.profiles import ALL_FEATURES, feature_histograms
from tapsift.sources.packet_log import LOG_FIELDS
from tapsift.workspace import estimate_size_bytes, materialize

_TCP_FLAG_GROUPS = {
    "syn": ["S"],
    "accept": ["SA"],
    "ack": ["A"],
    "data": ["PA"],
    "reset": ["R", "RA"],
}
_MIN_CLIENT_PORT = 1_024
_FEWEST_BYTES_PER_TASK = 2 << 20
_MOST_BYTES_PER_TASK = 48 << 20

# Per-minute features that are also expressed as a difference from the host's baseline.
_HOST_RELATIVE_FEATURES = (
    "in_volume",
    "out_volume",
    "in_mean_size",
    "out_mean_size",
    *ALL_FEATURES,
)


def aggregate_traffic_totals(packets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute additive totals per direction: packet count, log size, and flag and port indicators."""
    sums = (
        F.sum(F.when(F.col("direction") == direction, value)).alias(
            f"{direction}_{name}"
        )
        for direction in (IN, OUT)
        for name, value in {"packets": F.lit(1), **_packet_feature_columns()}.items()
    )
    return packets.groupBy(*keys).agg(*sums)


def build_traffic_features(
    histograms: DataFrame, totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build about fifty numeric features per packet group from its histograms and totals.

    Each of the eight fields contributes its entropy, distinct values per packet and top value's
    share. Each direction contributes its volume, mean log size, and flag and port range shares.
    """
    counts = {name: count_for_field(name) for name in ALL_FEATURES}
    distribution_features = histograms.groupBy(*keys).agg(
        *entropy_columns(ALL_FEATURES),
        *(
            (F.count(n) / F.sum(n)).alias(f"{name}_variety")
            for name, n in counts.items()
        ),
        *(
            (F.max(n) / F.sum(n)).alias(f"{name}_top_share")
            for name, n in counts.items()
        ),
    )
    packet_counts = {
        direction: F.coalesce(f"{direction}_packets", F.lit(0))
        for direction in (IN, OUT)
    }
    denominators = {
        f"{direction}_{name}": count
        for direction, count in packet_counts.items()
        for name in _packet_feature_columns()
    }
    direction_features = totals.select(
        *keys,
        (packet_counts[IN] / (packet_counts[IN] + packet_counts[OUT])).alias(
            "in_share"
        ),
        *(
            F.log1p(count).alias(f"{direction}_volume")
            for direction, count in packet_counts.items()
        ),
        *(
            F.try_divide(name, count).alias(name)
            for name, count in denominators.items()
        ),
    )
    return distribution_features.join(direction_features, list(keys)).fillna(0.0)


def predict_incident_types(
    packets: DataFrame, incidents: DataFrame, trained_until: datetime, seed: int = 0
) -> DataFrame:
    """Train on labelled incidents from before ``trained_until`` and predict the kind of the rest.

    Incidents with a missing or invalid end time use their first minute. ``confidence`` is the
    model's probability for ``predicted_kind``. The result is empty if there is no training data.
    """
    start = F.col("started_at")
    end = F.col("ended_at")
    spans = incidents.withColumn(
        "ended_at", F.when(end >= start, end).otherwise(start + seconds(MINUTE))
    )
    intervals = TicketPieces.of(packets, spans)
    interval_packets = materialize(
        intervals.packets.select(*HOST_INTERVAL_KEYS, "direction", *LOG_FIELDS[1:])
    )
    histograms = intervals.per_span(
        feature_histograms(interval_packets, HOST_INTERVAL_KEYS), FIELD_VALUE_COLUMNS
    )
    totals = intervals.per_span(
        aggregate_traffic_totals(interval_packets, HOST_INTERVAL_KEYS)
    )
    features_df = build_traffic_features(histograms, totals, INCIDENT_SPAN_COLUMNS)
    feature_cols = features_df.drop(*INCIDENT_SPAN_COLUMNS).columns
    is_training = F.col("kind").isNotNull() & (
        start < timestamp_ntz_literal(trained_until)
    )
    dataset = materialize(
        lookup_join(spans, features_df, INCIDENT_SPAN_COLUMNS, "left")
        .select("incident_id", "kind", is_training.alias("training"), *feature_cols)
        .fillna(0.0, feature_cols)
        .sortWithinPartitions("incident_id")
    )
    train_df = dataset.filter("training")
    inference_df = dataset.filter(~F.col("training"))
    if train_df.isEmpty():
        placeholder_cols = {"predicted_kind": F.col("kind"), "confidence": F.lit(0.0)}
        return train_df.select("incident_id", "kind").withColumns(placeholder_cols)

    label_indexer = StringIndexer(inputCol="kind", outputCol="label").fit(train_df)
    assembled_df = _assemble_features(label_indexer.transform(train_df), feature_cols)
    model = _build_random_forest(trees=100, min_leaf=1, seed=seed).fit(assembled_df)
    return model.transform(_assemble_features(inference_df, feature_cols)).select(
        "incident_id",
        "kind",
        F.lit(list(label_indexer.labelsArray[0]))[
            F.col("prediction").cast("int")
        ].alias("predicted_kind"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def predict_attack_minutes(
    packets: DataFrame,
    hosts: DataFrame,
    incidents: DataFrame,
    trained_until: datetime,
    seed: int = 0,
) -> DataFrame:
    """Predict an ``attack_probability`` for each host and minute from ``trained_until`` onwards.

    Earlier minutes form the training set and define each host's baseline. If they all belong to
    one class, every probability equals that class's label (0 or 1).
    """
    host_packets = filter_monitored_hosts(
        explode_endpoints(bucket_usable_packets(packets, MINUTE)), hosts
    )
    histograms = feature_histograms(host_packets, HOST_BUCKET_KEYS)
    totals = aggregate_traffic_totals(host_packets, HOST_BUCKET_KEYS)
    features_df = materialize(
        build_traffic_features(histograms, totals, HOST_BUCKET_KEYS), dictionary=False
    )
    is_training = F.col("bucket_start") < timestamp_ntz_literal(trained_until)
    baselines = features_df.filter(is_training).groupBy("host_ip")
    baselines = baselines.agg(
        F.struct(*(F.avg(name).alias(name) for name in _HOST_RELATIVE_FEATURES)).alias(
            "usual"
        )
    )
    deltas = {
        f"{name}_change": F.coalesce(F.col(name) - F.col(f"usual.{name}"), F.lit(0.0))
        for name in _HOST_RELATIVE_FEATURES
    }
    with_baselines = lookup_join(
        label_attacks(features_df, incidents), baselines, ["host_ip"], "left"
    )
    repartitioned = _repartition_evenly(
        with_baselines.withColumns(deltas).drop("usual"),
        estimate_size_bytes(features_df),
    )
    dataset = materialize(
        repartitioned.sortWithinPartitions(*HOST_BUCKET_KEYS), dictionary=False
    )
    feature_cols = dataset.drop(*HOST_BUCKET_KEYS, "is_attack").columns

    train_df = dataset.filter(is_training).withColumn(
        "label", F.col("is_attack").cast("double")
    )
    inference_df = dataset.filter(~is_training)
    base_rate = train_df.agg(F.avg("label")).first()[0] or 0.0
    if base_rate in (0.0, 1.0):
        probability = F.lit(base_rate)
    else:
        model = _build_random_forest(trees=60, min_leaf=3, seed=seed).fit(
            _assemble_features(train_df, feature_cols)
        )
        inference_df = model.transform(_assemble_features(inference_df, feature_cols))
        probability = vector_to_array(F.col("probability"))[1]
    return inference_df.select(
        *HOST_BUCKET_KEYS, "is_attack", probability.alias("attack_probability")
    )


def _packet_feature_columns() -> dict[str, Column]:
    """Return the per-packet expressions that are averaged into per-direction features."""
    flag = F.col("tcp_flag")
    indicators = {name: flag.isin(flags) for name, flags in _TCP_FLAG_GROUPS.items()}
    indicators["flagless"] = flag.isNull()
    for port in ("src_port", "dst_port"):
        indicators[f"low_{port}"] = F.col(port).try_cast("int") < _MIN_CLIENT_PORT
    # A log scale keeps jumbo frames distinguishable without letting one outlier dominate the mean.
    log_size = F.log1p(F.greatest("bytes", F.lit(0)))
    return {"mean_size": log_size} | {
        f"{name}_share": condition.cast("int") for name, condition in indicators.items()
    }


def _repartition_evenly(host_minutes: DataFrame, size_bytes: int) -> DataFrame:
    """Repartition a large table evenly, using a multiple of the core count as the partition count.

    Random forest training makes about ten passes over the data, and each waits for its last task.
    With one more partition than there are cores, every pass would take twice as long.
    """
    cores = host_minutes.sparkSession.sparkContext.defaultParallelism
    if size_bytes < cores * _FEWEST_BYTES_PER_TASK:
        return host_minutes
    partitions_per_core = math.ceil(size_bytes / (cores * _MOST_BYTES_PER_TASK))
    return host_minutes.repartition(cores * partitions_per_core, *HOST_BUCKET_KEYS)


def _assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector, kept dense so that trees can index it in constant time."""
    return df.withColumn("features", array_to_vector(F.array(*feature_cols)))


def _build_random_forest(
    trees: int, min_leaf: int, seed: int
) -> RandomForestClassifier:
    return RandomForestClassifier(
        numTrees=trees, maxDepth=8, minInstancesPerNode=min_leaf, seed=seed
    )
