"""Per-host baselines: rolling windows, historical reports, EWMA, segmentation and forecasts."""

from datetime import datetime
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapsift.analyses.profiles import (
    HOST_BUCKET_KEYS,
    bucket_usable_packets,
    compute_source_entropy_series,
)
from tapsift.functions.statistics import comparable, dot
from tapsift.functions.text import parse_entropy
from tapsift.functions.time import MINUTE, time_bucket_index, timestamp_ntz_literal
from tapsift.operators.directions import aggregate_monitored_hosts, add_destination_host
from tapsift.operators.histograms import entropy_by_field
from tapsift.operators.joins import lookup_join
from tapsift.operators.kernels import find_segment_starts
from tapsift.operators.ordering import add_global_row_number
from tapsift.operators.regression import fit_ridge_by_group
from tapsift.workspace import materialize

_SERIES_KEYS = ("host_ip", "measure_name")


def detect_rolling_baseline_anomalies(
    packets: DataFrame,
    hosts: DataFrame,
    lookback_minutes: int = 30,
    min_minutes: int = 5,
    min_stddev: float = 0.1,
    z_threshold: float = 3,
) -> DataFrame:
    """Return minutes where a host's inbound field entropy deviates from its rolling baseline.

    The baseline covers the host's non-empty minutes in the lookback window. Its standard deviation
    is floored at ``min_stddev`` so that very stable hosts do not alert on minor fluctuations.
    """
    inbound = add_destination_host(bucket_usable_packets(packets, MINUTE))
    fields = ("src_ip", "src_port", "dst_port")
    series = aggregate_monitored_hosts(
        inbound, hosts, entropy_by_field, HOST_BUCKET_KEYS, fields
    )
    keys = ["host_ip", "field_name", "bucket_start"]
    lookback_window = (
        Window.partitionBy("host_ip", "field_name")
        .orderBy(time_bucket_index(F.col("bucket_start"), MINUTE))
        .rangeBetween(-lookback_minutes, -1)
    )
    with_baseline = series.withColumns(
        {
            "minutes": F.count("*").over(lookback_window),
            "baseline_mean": F.avg("entropy").over(lookback_window),
            "spread": F.stddev_samp("entropy").over(lookback_window),
        }
    )
    return _filter_baseline_outliers(
        with_baseline.where(F.col("minutes") >= min_minutes),
        keys,
        min_stddev,
        z_threshold,
    )


def detect_historical_baseline_anomalies(
    packets: DataFrame,
    entropy_history: DataFrame,
    min_rows: int = 20,
    min_stddev: float = 0.25,
    z_threshold: float = 3,
) -> DataFrame:
    """Return minutes where a host's source entropy deviates from its historical reports.

    Reruns produce duplicate rows, so the history is deduplicated by host, time label and value.
    Unparseable values are ignored.
    """
    baselines = materialize(
        entropy_history.select("host_ip", "entropy_time", "entropy_srcip")
        .distinct()
        .withColumn("stored", parse_entropy(F.col("entropy_srcip")))
        .groupBy("host_ip")
        .agg(
            F.count("stored").alias("rows"),
            F.avg("stored").alias("baseline_mean"),
            F.stddev_samp("stored").alias("spread"),
        )
        .where(F.col("rows") >= min_rows)
    )
    with_baseline = compute_source_entropy_series(packets, baselines).join(
        baselines, "host_ip"
    )
    return _filter_baseline_outliers(
        with_baseline, list(HOST_BUCKET_KEYS), min_stddev, z_threshold
    )


def add_ewma_levels(series: DataFrame, smoothing: float) -> DataFrame:
    """Add the exponentially weighted moving average of each host's ``entropy`` as ``level``.

    The average is initialized to the first value and weights each new value by ``smoothing``.
    ``expected`` is the previous row's level, and ``is_latest`` marks the host's last row.
    """
    if not 0 < smoothing < 1:
        raise ValueError("smoothing must lie between 0 and 1")

    def update_level(level: float, value: float) -> float:
        return (1 - smoothing) * level + smoothing * value

    @F.pandas_udf("array<double>")
    def compute_levels(values: pd.Series) -> pd.Series:
        return values.map(
            lambda host_values: list(accumulate(host_values.tolist(), update_level))
        )

    def with_levels(point: Column, index: Column) -> Column:
        return F.struct(
            point["bucket_start"],
            point["entropy"],
            F.get("levels", index),
            F.get("levels", index - 1),
            index == F.size("levels") - 1,
        )

    output_columns = ("bucket_start", "entropy", "level", "expected", "is_latest")
    return (
        _collect_series(series)
        .withColumn("levels", compute_levels.asNondeterministic()("series.entropy"))
        .select(
            "host_ip",
            F.inline(F.transform("series", with_levels)).alias(*output_columns),
        )
    )


def segment_entropy_series(
    series: DataFrame, min_gain: float = 2, min_points: int = 2
) -> DataFrame:
    """Split each host's ``entropy`` series into constant-mean segments by binary segmentation.

    Each segment is split at the point that most reduces the sum of squared deviations, until no
    split reduces it by more than ``min_gain``.
    """

    @F.pandas_udf("array<int>")
    def find_starts(values: pd.Series) -> pd.Series:
        return values.map(
            lambda host_values: find_segment_starts(host_values, min_gain, min_points)
        )

    def slice_segment(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get("starts", index + 1), F.size("series"))
        return F.slice("series", start + 1, end - start)

    point_count = F.size("stretch").cast("long")
    entropy_sum = F.aggregate(
        "stretch.entropy", F.lit(0.0), lambda acc, value: acc + value
    )
    return (
        _collect_series(series)
        .withColumn("starts", find_starts("series.entropy"))
        .select(
            "host_ip", F.explode(F.transform("starts", slice_segment)).alias("stretch")
        )
        .select(
            "host_ip",
            F.array_min("stretch.bucket_start").alias("first_bucket"),
            F.array_max("stretch.bucket_start").alias("last_bucket"),
            point_count.alias("points"),
            (entropy_sum / point_count).alias("mean_entropy"),
        )
    )


def forecast_host_traffic(
    packets: DataFrame,
    hosts: DataFrame,
    trained_until: datetime,
    width_seconds: int = 5 * MINUTE,
    lags: int = 3,
) -> DataFrame:
    """Forecast each host's volume and source entropy one bucket ahead, from ``trained_until`` on.

    A separate ridge-regularized autoregressive model is fitted to each series' earlier buckets.
    """
    series_window = Window.partitionBy(*_SERIES_KEYS).orderBy("step")
    features = {
        f"lag_{lag}": F.lag("actual", lag).over(series_window)
        for lag in range(1, lags + 1)
    }
    features["constant"] = F.lit(1.0)
    series = _build_zero_filled_series(packets, hosts, width_seconds)
    lagged = materialize(series.withColumns(features).where(F.col("step") > lags))

    is_training = F.col("bucket_start") < timestamp_ntz_literal(trained_until)
    models = fit_ridge_by_group(
        lagged.where(is_training), _SERIES_KEYS, list(features), "actual"
    )
    weights = [F.col("weights")[index] for index in range(len(features))]
    return (
        lagged.where(~is_training)
        .join(models, list(_SERIES_KEYS), "left")
        .withColumn(
            "forecast", F.coalesce(dot(map(F.col, features), weights), F.lit(0.0))
        )
        .withColumn("surprise", F.col("actual") - F.col("forecast"))
        .select(*_SERIES_KEYS, "bucket_start", "actual", "forecast", "surprise")
    )


def _collect_series(series: DataFrame) -> DataFrame:
    """Collect each host's points into a sorted array, which grows with time, not traffic volume."""
    points = F.sort_array(F.collect_list(F.struct("bucket_start", "entropy")))
    return series.groupBy("host_ip").agg(points.alias("series"))


def _build_zero_filled_series(
    packets: DataFrame, hosts: DataFrame, width_seconds: int
) -> DataFrame:
    """Return volume and entropy for every host and time ``step``, with 0 for no traffic."""
    non_empty_buckets = (
        bucket_usable_packets(packets, width_seconds).select("bucket_start").distinct()
    )
    time_axis = materialize(
        add_global_row_number(non_empty_buckets, ["bucket_start"], "step")
    )
    steps = F.explode(
        F.sequence(F.lit(1), F.lit(max(time_axis.count(), 1)).cast("long"))
    )
    # The host list is one small file, so repartition it to avoid building the grid in one task.
    num_partitions = int(hosts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_hosts = hosts.select("host_ip").repartition(num_partitions, "host_ip")
    grid = lookup_join(partitioned_hosts.withColumn("step", steps), time_axis, ["step"])
    return (
        grid.join(
            compute_source_entropy_series(packets, hosts, width_seconds),
            list(HOST_BUCKET_KEYS),
            "left",
        )
        .withColumn("volume", F.log1p("row_count"))
        .fillna(0.0, ["volume", "entropy"])
        .unpivot(
            [*HOST_BUCKET_KEYS, "step"], ["volume", "entropy"], "measure_name", "actual"
        )
    )


def _filter_baseline_outliers(
    with_baseline: DataFrame, keys: list[str], min_stddev: float, z_threshold: float
) -> DataFrame:
    """Keep rows where the absolute z-score of ``entropy`` exceeds ``z_threshold``."""
    deviation = F.col("entropy") - F.col("baseline_mean")
    z_score = deviation / F.greatest("spread", F.lit(min_stddev))
    scored = with_baseline.select(
        *keys, "entropy", "baseline_mean", z_score.alias("z_score")
    )
    return scored.where(F.abs(comparable(F.col("z_score"))) > z_threshold)
