"""Traffic volume, packet size and sensor health queries."""

from pyspark.sql import DataFrame, SparkSession

from tapsift.analyses import sensors, volume
from tapsift.queries.settings import get_main_host
from tapsift.sources.tables import read_packets


def direction_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute byte and packet counts by direction for each closed one-second bucket."""
    return volume.compute_volume_by_direction(
        read_packets(spark, data_dir), get_main_host(spark)
    )


def packet_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a packet size histogram per direction, using 100-byte bins."""
    return volume.compute_size_distribution(
        read_packets(spark, data_dir), get_main_host(spark)
    )


def top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sources by bytes sent in each minute."""
    return volume.find_top_talkers(read_packets(spark, data_dir))


def robust_volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect volume spikes relative to each destination's median per-minute volume."""
    return volume.detect_volume_outliers(read_packets(spark, data_dir))


def run_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's closed runs of consecutive same-second packets, based on send order."""
    return sensors.compute_sensor_runs(read_packets(spark, data_dir))


def capture_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, invalid, out-of-order and late packets and the longest gap per sensor."""
    return sensors.compute_sensor_health(read_packets(spark, data_dir))
