"""Streaming jobs that emit each time bucket once, after a fixed allowed lateness."""

from abc import abstractmethod
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tapsift.analyses.baselines import add_ewma_levels
from tapsift.analyses.profiles import HOST_BUCKET_KEYS
from tapsift.functions.network import ALLOWED_DELAY_SECONDS, is_late
from tapsift.functions.statistics import shannon_entropy
from tapsift.functions.time import (
    MICROS_PER_SECOND,
    MINUTE,
    SECOND,
    epoch_micros,
    from_epoch_micros,
)
from tapsift.operators.buckets import assign_time_buckets
from tapsift.operators.directions import (
    filter_monitored_hosts,
    add_destination_host,
    tag_direction,
    filter_usable_packets,
)
from tapsift.operators.histograms import FIELD_VALUE_COLUMNS, entropy_columns
from tapsift.operators.joins import fits_broadcast
from tapsift.operators.profiles import ALL_FEATURES, explode_packet_features
from tapsift.sources.commits import CommitLog, PendingCommit
from tapsift.streaming.job import StreamJob
from tapsift.streaming.split import split
from tapsift.workspace import materialize

_MIN_TIMESTAMP_MICROS = -62_135_596_800 * MICROS_PER_SECOND


@dataclass(frozen=True)
class _Watermarks:
    """The latest arrival time and the latest on-time packet's event time, in epoch microseconds."""

    arrival: int = _MIN_TIMESTAMP_MICROS
    capture: int = _MIN_TIMESTAMP_MICROS
    at_end: bool = False


class FinalisedBucketJob(StreamJob):
    """Counts values per time bucket and emits each bucket's aggregates once it is finalised.

    A bucket is finalised once ingestion time passes its allowed lateness and a later packet has
    arrived, so a sensor whose clock runs ahead cannot close buckets early. Every usable packet is
    either counted or written to a side output, which holds packets that exceed the allowed lateness
    and out-of-order packets for finalised buckets. A Spark watermark would silently drop the
    latter, so the counts of the open buckets are persisted with each commit instead.

    Counts are keyed by bucket and value, which spreads a traffic flood across all partitions.
    """

    _keys: tuple[str, ...]
    _counted: tuple[str, ...]
    _open_schema: str

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        width_seconds: int,
        wait_seconds: int,
    ):
        super().__init__(spark, destination)
        self._width_seconds = width_seconds
        self._wait_seconds = wait_seconds
        self._commits = CommitLog(spark, self.folder.child("output"))

    def late_packets(self) -> DataFrame:
        """Return the usable packets that arrived too late to be counted."""
        commit_ids = self._commits.numbers()
        is_flushed = bool(commit_ids) and self._commits.note(commit_ids[-1])["at_end"]
        return self._commits.read(
            "late_packets", commit_ids[:-1] if is_flushed else commit_ids
        )

    @abstractmethod
    def _observe(self, packets: DataFrame) -> DataFrame:
        """Convert packets to the rows to count, with the ``_keys`` and ``_counted`` columns."""

    @abstractmethod
    def _summary(self) -> list[Column]:
        """Return the aggregate expressions over a finalised bucket's counts ``n``."""

    @abstractmethod
    def _publish(
        self, finalised: DataFrame, commit: PendingCommit, latest_bucket: Column
    ) -> None:
        """Write the results for finalised buckets, given their ``_keys`` and aggregate columns."""

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self._commits:
            return
        prev_watermarks = _Watermarks(**self._commits.note(batch_id - 1))
        is_on_time = ~is_late(self._wait_seconds) & (
            F.col("packet_time") >= self._horizon(prev_watermarks)
        )
        packets = filter_usable_packets(batch_df)
        observation = Observation()
        observed = packets.observe(
            observation,
            F.max(epoch_micros(F.col("loaded_at"))).alias("arrival"),
            F.max(F.when(is_on_time, epoch_micros(F.col("packet_time")))).alias(
                "capture"
            ),
        )
        with self._commits.commit(batch_id) as commit:
            commit.write(
                "late_packets", observed.filter(~F.coalesce(is_on_time, F.lit(False)))
            )
            max_times = {
                name: micros
                for name, micros in observation.get.items()
                if micros is not None
            }
            watermarks = replace(
                prev_watermarks,
                **{
                    name: max(max_times[name], vars(prev_watermarks)[name])
                    for name in max_times
                },
            )
            bucketed = assign_time_buckets(
                packets.filter(is_on_time), self._width_seconds
            )
            partial_counts = self._observe(bucketed).select(
                *self._keys, *self._counted, F.lit(1).alias("n")
            )
            if batch_id > 0:
                partial_counts = partial_counts.unionByName(
                    self._open_counts(batch_id - 1)
                )
            counts = partial_counts.groupBy(*self._keys, *self._counted).agg(
                F.sum("n").alias("n")
            )
            self._settle(counts, commit, watermarks)

    def _flush(self) -> None:
        commit_id = self._commits.next_number()
        watermarks = _Watermarks(**self._commits.note(commit_id - 1))
        if commit_id > 0 and not watermarks.at_end:
            finalised = (
                self._open_counts(commit_id - 1)
                .groupBy(*self._keys)
                .agg(*self._summary())
            )
            with self._commits.commit(commit_id) as commit:
                self._publish(finalised, commit, self._bucket_of(watermarks.capture))
                commit.note = asdict(replace(watermarks, at_end=True))

    def _settle(
        self, counts: DataFrame, commit: PendingCommit, watermarks: _Watermarks
    ) -> None:
        """Aggregate each finalised bucket to one row and persist the open counts, in one pass.

        The two are stored separately so that only the next batch reads the open counts, which span
        the full allowed lateness regardless of batch size.
        """
        is_open = F.col("bucket_start") >= self._horizon(watermarks)
        open_value = F.when(is_open, F.struct(*self._counted)).alias("open_value")
        grouped = counts.groupBy(*self._keys, open_value)
        aggregated = grouped.agg(*self._summary(), F.sum("n").alias("n"))
        with split(aggregated, is_open, commit) as (open_output, finalised_output):
            open_output.keep_as("buckets")
            finalised = finalised_output.rows.drop("open_value", "n")
            self._publish(finalised, commit, self._bucket_of(watermarks.capture))
        commit.note = asdict(watermarks)

    def _open_counts(self, commit_id: int) -> DataFrame:
        """Read a commit's open counts. The explicit schema avoids an inference job per batch."""
        path = self._commits.path(commit_id, "buckets")
        state = (
            self.spark.read.schema(self._open_schema)
            .parquet(path)
            .dropna(subset="open_value")
        )
        return state.select(*self._keys, "open_value.*", "n")

    def _horizon(self, watermarks: _Watermarks) -> Column:
        """Return the start of the earliest bucket that is still open."""
        lateness_cutoff = watermarks.arrival - self._wait_seconds * MICROS_PER_SECOND
        return self._bucket_of(min(lateness_cutoff, watermarks.capture))

    def _bucket_of(self, micros: int) -> Column:
        start = micros - micros % (self._width_seconds * MICROS_PER_SECOND)
        return from_epoch_micros(F.lit(start).cast("long"))


class LiveEntropyProfile(FinalisedBucketJob):
    """Appends each bucket's eight entropy features once. The latest bucket is never emitted."""

    result_schema = "bucket_start timestamp_ntz, " + ", ".join(
        f"{feature} double" for feature in ALL_FEATURES
    )
    _keys, _counted = ("bucket_start",), FIELD_VALUE_COLUMNS
    _open_schema = (
        "bucket_start timestamp_ntz, "
        "open_value struct<field_name: string, field_value: string>, n bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        host: str,
        width_seconds: int = SECOND,
        wait_seconds: int = ALLOWED_DELAY_SECONDS,
    ):
        super().__init__(spark, destination, width_seconds, wait_seconds)
        self._host = host

    def _read_results(self) -> DataFrame:
        return self._commits.read("profile")

    def _observe(self, packets: DataFrame) -> DataFrame:
        return explode_packet_features(tag_direction(packets, self._host))

    def _summary(self) -> list[Column]:
        return entropy_columns(ALL_FEATURES)

    def _publish(
        self, finalised: DataFrame, commit: PendingCommit, latest_bucket: Column
    ) -> None:
        commit.write("profile", finalised.filter(F.col("bucket_start") < latest_bucket))


class HostAlerts(FinalisedBucketJob):
    """Alerts when a monitored host's source IP entropy is more than ``tolerance`` from its EWMA.

    The exponentially weighted moving average (EWMA) is initialised from the host's first minute
    and updated with weight ``smoothing`` for each later minute, including those that alert.
    ``expected`` is the EWMA just before the alerting minute.
    """

    result_schema = (
        "host_ip string, bucket_start timestamp_ntz, entropy double, expected double"
    )
    _keys, _counted = HOST_BUCKET_KEYS, ("src_ip",)
    _open_schema = "host_ip string, bucket_start timestamp_ntz, open_value struct<src_ip: string>, n bigint"

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        hosts: DataFrame,
        smoothing: float = 0.2,
        tolerance: float = 1.5,
        wait_seconds: int = ALLOWED_DELAY_SECONDS,
    ):
        super().__init__(spark, destination, MINUTE, wait_seconds)
        self._hosts = hosts.select("host_ip")
        self._smoothing = smoothing
        self._tolerance = tolerance

    def _read_results(self) -> DataFrame:
        return self._commits.read("alerts")

    def _observe(self, packets: DataFrame) -> DataFrame:
        inbound = add_destination_host(packets)
        # If the host list is too large to broadcast, filter only the finalised buckets instead.
        return (
            filter_monitored_hosts(inbound, self._hosts)
            if fits_broadcast(self._hosts)
            else inbound
        )

    def _summary(self) -> list[Column]:
        return [shannon_entropy(F.col("n")).alias("entropy")]

    def _publish(
        self, finalised: DataFrame, commit: PendingCommit, latest_bucket: Column
    ) -> None:
        series = finalised.join(self._hosts, "host_ip", "left_semi")
        if commit.number > 0:
            # Seed the EWMA with the stored level as the host's first minute, which never alerts.
            prev_levels = self._commits.read("levels", [commit.number - 1])
            series = series.unionByName(
                prev_levels.withColumnRenamed("level", "entropy")
            )
        with_ewma = materialize(add_ewma_levels(series, self._smoothing))
        alerts = with_ewma.filter(
            F.abs(F.col("entropy") - F.col("expected")) > self._tolerance
        )
        commit.write("alerts", alerts.select(*HOST_BUCKET_KEYS, "entropy", "expected"))
        commit.write(
            "levels", with_ewma.filter("is_latest").select(*HOST_BUCKET_KEYS, "level")
        )
