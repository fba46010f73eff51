"""Alerts, change points and forecasts based on each host's history."""

from pyspark.sql import DataFrame, SparkSession

from tapsift.analyses import baselines
from tapsift.analyses.profiles import compute_source_entropy_series
from tapsift.queries.settings import get_learning_cutoff
from tapsift.sources.tables import read_hosts, read_packets, read_table


def rolling_entropy_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes where a host's inbound entropy deviates from its 30-minute rolling baseline."""
    return baselines.detect_rolling_baseline_anomalies(
        read_packets(spark, data_dir), read_hosts(spark, data_dir)
    )


def history_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes where a host's source entropy deviates from its historical reports."""
    history = read_table(spark, data_dir, "entropy_history")
    return baselines.detect_historical_baseline_anomalies(
        read_packets(spark, data_dir), history
    )


def entropy_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each host's source entropy series into piecewise-constant segments."""
    series = compute_source_entropy_series(
        read_packets(spark, data_dir), read_hosts(spark, data_dir)
    )
    return baselines.segment_entropy_series(series)


def forecast_host_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each host's five-minute traffic volume and source entropy with a fitted forecast."""
    packets = read_packets(spark, data_dir)
    hosts = read_hosts(spark, data_dir)
    return baselines.forecast_host_traffic(packets, hosts, get_learning_cutoff(spark))
