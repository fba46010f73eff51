"""Queries that fit PCA models to entropy features, then score and explain anomalies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapsift.analyses import network, subspace, triage
from tapsift.analyses.profiles import build_capture_profile
from tapsift.functions.time import timestamp_ntz_literal
from tapsift.operators.pca import fit_pca
from tapsift.operators.profiles import MODEL_FEATURES, select_model_features
from tapsift.operators.ranking import rank_by_score, sort_by_score
from tapsift.plans import detection, evidence, saved_model
from tapsift.queries.settings import create_folder_sink, get_main_host, get_model_cutoff
from tapsift.sources.tables import read_hosts, read_packets, read_table
from tapsift.workspace import new_output_path


def detect_table_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the packet table's five most anomalous seconds and append the four typed reports."""
    packets = read_packets(spark, data_dir)
    sink = create_folder_sink(spark, "table-detection")
    top_k = detection.run_table_detection(packets, get_main_host(spark), sink).top
    measures = ("pca_d1", "pca_d2", "score", "packets", "total_bytes")
    return top_k.select("place", "bucket_start", *measures)


def host_top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each monitored host's five most anomalous minutes, using one model per host."""
    packets = read_packets(spark, data_dir)
    hosts = read_hosts(spark, data_dir)
    top_k = detection.run_detection_per_host(
        packets, hosts, create_folder_sink(spark, "host-detection")
    )
    return top_k.select("host_ip", "place", "bucket_start", "score")


def event_log_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most anomalous hours in the application event log."""
    return detection.detect_in_events(read_table(spark, data_dir, "events"))


def pca_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature loadings and explained variance of the two principal components."""
    return subspace.describe_model(
        spark, fit_pca(_load_second_profile(spark, data_dir), MODEL_FEATURES)
    )


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project closed one-second buckets onto two components, sorted by distance from the origin."""
    scored = detection.score_profile(
        select_model_features(_load_second_profile(spark, data_dir), ["bucket_start"])
    )
    return sort_by_score(scored).select("bucket_start", "pca_d1", "pca_d2", "score")


def anomaly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank closed one-second buckets by anomaly score and include their five model features."""
    scored = detection.score_profile(_load_second_profile(spark, data_dir))
    ranked = rank_by_score(select_model_features(scored, ["bucket_start", "score"]))
    return select_model_features(ranked, ["bucket_start", "place", "score"]).orderBy(
        "place"
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on buckets before the cutoff, then reload it to score the rest."""
    profile = _load_second_profile(spark, data_dir)
    path = new_output_path(spark, "model")
    is_training = F.col("bucket_start") < timestamp_ntz_literal(get_model_cutoff(spark))
    saved_model.train_and_save(profile.filter(is_training), path)
    scored = saved_model.load_model(spark, path).score(profile.filter(~is_training))
    return scored.select("bucket_start", "pca_d1", "pca_d2", "score", "training_share")


def centred_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank one-second buckets by their distance from the mean instead of from the origin."""
    return subspace.compute_centred_scores(_load_second_profile(spark, data_dir))


def residual_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the seconds with the highest reconstruction error and the top contributing feature."""
    return subspace.detect_residual_anomalies(_load_second_profile(spark, data_dir))


def trimmed_pca_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit PCA ten times, trimming the 5% of buckets with the largest residuals after each fit."""
    return subspace.fit_trimmed_pca(_load_second_profile(spark, data_dir))


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hourly drift of the principal subspace to show when the model needs refitting."""
    return subspace.compute_hourly_drift(_load_second_profile(spark, data_dir))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the highest-scoring 1% of one-second buckets into episodes."""
    return triage.group_anomaly_episodes(
        detection.score_profile(_load_second_profile(spark, data_dir))
    )


def anomaly_top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top IP addresses and ports by packet count in the five most anomalous seconds."""
    packets = read_packets(spark, data_dir)
    return triage.contributors(
        packets, detection.detect_in_packets(packets, get_main_host(spark)).top
    )


def anomaly_packet_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the packets in and around each of the five most anomalous seconds."""
    packets = read_packets(spark, data_dir)
    top_k = detection.detect_in_packets(packets, get_main_host(spark)).top
    return evidence.export_evidence(packets, top_k, new_output_path(spark, "evidence"))


def network_wide_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each minute with a network-wide model and find the site with the largest residual."""
    return network.compute_site_residuals(
        read_packets(spark, data_dir), read_hosts(spark, data_dir)
    )


def low_rank_sparse_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose all hosts' source entropy series into a low-rank baseline and sparse anomalies."""
    return network.decompose_source_entropy(
        read_packets(spark, data_dir), read_hosts(spark, data_dir)
    )


def _load_second_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_capture_profile(read_packets(spark, data_dir), get_main_host(spark))
