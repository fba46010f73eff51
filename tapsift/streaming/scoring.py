"""Streaming anomaly scoring with either a fixed model or one that is refitted every hour."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapsift.analyses.profiles import bucket_usable_packets
from tapsift.errors import TooFewBucketsError
from tapsift.functions.statistics import comparable
from tapsift.functions.time import (
    HOUR,
    MINUTE,
    time_bucket_index,
    time_bucket_start,
    timestamp_ntz_literal,
)
from tapsift.operators.buckets import closed_buckets
from tapsift.operators.directions import tag_direction
from tapsift.operators.joins import lookup_join
from tapsift.operators.pca import fit_pca
from tapsift.operators.profiles import (
    MODEL_FEATURES,
    entropy_profile,
    feature_histograms,
)
from tapsift.operators.ranking import DEFAULT_TOP_K, top_anomalies
from tapsift.plans.saved_model import load_model, train_and_save
from tapsift.sources.commits import CommitLog, KeyedTable
from tapsift.streaming.backlog import HistogramBacklog
from tapsift.streaming.job import StreamJob
from tapsift.workspace import materialize

_SENSOR_BUCKET_KEYS = ("sensor_id", "bucket_start")


class SensorScores(StreamJob):
    """Upserts a score and an alert flag per sensor and minute, starting at ``trained_until``.

    Call :meth:`train` once before the stream starts. A minute is rescored whenever more of its
    packets arrive, however late. It raises an alert if its score exceeds the sensor's maximum
    training score; ``alert`` is null for sensors with no training scores.
    """

    result_schema = (
        "sensor_id bigint, bucket_start timestamp_ntz, score double, alert boolean"
    )

    def __init__(
        self, spark: SparkSession, destination: str, host: str, trained_until: datetime
    ):
        super().__init__(spark, destination)
        self._host = host
        self._is_training = F.col("bucket_start") < timestamp_ntz_literal(trained_until)
        self._model_path = self.folder.child("model")
        self._thresholds = KeyedTable(
            spark, self.folder.child("thresholds"), ["sensor_id"]
        )
        self._backlog = HistogramBacklog(
            spark, self.folder.child("histograms"), _SENSOR_BUCKET_KEYS
        )
        self._scores = KeyedTable(
            spark, self.folder.child("scores"), _SENSOR_BUCKET_KEYS
        )

    def is_trained(self) -> bool:
        """Return whether the model and the thresholds have been saved."""
        return self._thresholds.exists()

    def train(self, packets: DataFrame) -> None:
        """Fit one model on all sensors' training data; save it and the per-sensor thresholds."""
        if self.is_trained():
            raise RuntimeError(
                "this job is trained, and another model would change its scale"
            )
        training_packets = self._minutes(packets).filter(self._is_training)
        profile = materialize(
            entropy_profile(training_packets, _SENSOR_BUCKET_KEYS, MODEL_FEATURES)
        )
        train_and_save(profile, self._model_path)
        scores = load_model(self.spark, self._model_path).training_scores
        self._thresholds.upsert(
            scores.groupBy("sensor_id").agg(F.max("score").alias("threshold"))
        )

    def _read_results(self) -> DataFrame:
        return self._scores.read()

    def _minutes(self, packets: DataFrame) -> DataFrame:
        return tag_direction(bucket_usable_packets(packets, MINUTE), self._host)

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        if not self.is_trained():
            raise RuntimeError("train the job before starting it")
        return stream_df

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        packets = self._minutes(batch_df).filter(~self._is_training)
        self._backlog.add(
            feature_histograms(packets, _SENSOR_BUCKET_KEYS, MODEL_FEATURES), batch_id
        )
        updated_profile = self._backlog.revised_profile(
            self._backlog.read([batch_id]), batch_id
        )
        scored = updated_profile.withColumn(
            "score", load_model(self.spark, self._model_path).model.score()
        )
        joined = lookup_join(scored, self._thresholds.read(), ["sensor_id"], "left")
        is_alert = comparable(F.col("score")) > comparable(F.col("threshold"))
        self._scores.upsert(
            joined.select(*_SENSOR_BUCKET_KEYS, "score", is_alert.alias("alert")),
            batch_id,
        )


class HourlyTopAnomalies(StreamJob):
    """Refits after each hour of ingestion time and publishes the most anomalous seconds so far.

    Published rankings are immutable, but late packets update earlier buckets for later fits. Only
    the one-second buckets affected by an hour's packets are recomputed. The ranking is empty if
    there are fewer than ``k`` closed buckets.
    """

    result_schema = (
        "as_of timestamp_ntz, place int, bucket_start timestamp_ntz, score double"
    )

    def __init__(
        self, spark: SparkSession, destination: str, host: str, k: int = DEFAULT_TOP_K
    ):
        super().__init__(spark, destination)
        self._host, self._k = host, k
        self._backlog = HistogramBacklog(
            spark, self.folder.child("histograms"), ["bucket_start"]
        )
        self._profile = KeyedTable(
            spark, self.folder.child("profile"), ["bucket_start"]
        )
        self._lists = CommitLog(spark, self.folder.child("lists"))
        self._progress = CommitLog(spark, self.folder.child("progress"))

    def _read_results(self) -> DataFrame:
        return self._lists.read("top")

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self._progress:
            return
        prev_progress = self._progress.note(batch_id - 1)
        # Out-of-order packets from an already closed hour are assigned to the open hour.
        load_hour = F.greatest(
            time_bucket_index(F.col("loaded_at"), HOUR),
            F.lit(prev_progress.get("open_hour")),
        )
        packets = tag_direction(bucket_usable_packets(batch_df), self._host).withColumn(
            "hour", load_hour
        )
        histograms = feature_histograms(
            packets, ["hour", "bucket_start"], MODEL_FEATURES
        )
        self._backlog.add(histograms, batch_id)

        batch_hours = (
            self._backlog.read([batch_id]).agg(F.collect_set("hour")).first()[0]
        )
        first_batch_by_hour = dict.fromkeys(batch_hours, batch_id)
        if prev_progress:
            first_batch_by_hour[prev_progress["open_hour"]] = prev_progress["opened_in"]
        hours = sorted(first_batch_by_hour)
        for hour in hours[:-1]:
            self._publish(hour, first_batch_by_hour[hour], batch_id)
        with self._progress.commit(batch_id) as commit:
            if hours:
                commit.note.update(
                    open_hour=hours[-1], opened_in=first_batch_by_hour[hours[-1]]
                )

    def _flush(self) -> None:
        batch_id = self._progress.next_number() - 1
        if progress := self._progress.note(batch_id):
            self._publish(progress["open_hour"], progress["opened_in"], batch_id)

    def _publish(self, hour: int, first_batch_id: int, last_batch_id: int) -> None:
        """Update the profile through ``hour`` (hours since the epoch) and publish its ranking."""
        if hour in self._lists:
            return
        histograms = self._backlog.read(
            range(first_batch_id, last_batch_id + 1)
        ).filter(F.col("hour") == hour)
        updated_profile = self._backlog.revised_profile(
            histograms, last_batch_id, only=F.col("hour") <= hour
        )
        self._profile.upsert(updated_profile, version=hour)

        profile = closed_buckets(self._profile.read())
        try:
            model = fit_pca(profile, MODEL_FEATURES)
            has_enough_buckets = F.lit(model.buckets >= self._k)
            scored = profile.withColumn("score", model.score()).filter(
                has_enough_buckets
            )
        except TooFewBucketsError:
            scored = profile.withColumn("score", F.lit(0.0)).limit(0)
        as_of = time_bucket_start(F.lit(hour + 1), HOUR).alias("as_of")
        top_k = top_anomalies(scored, self._k).select(
            as_of, "place", "bucket_start", "score"
        )
        with self._lists.commit(hour) as commit:
            commit.write("top", top_k)
