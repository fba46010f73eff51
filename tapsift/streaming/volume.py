"""Streaming traffic volume per time bucket, updated as late packets arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapsift.analyses.profiles import bucket_usable_packets
from tapsift.functions.time import SECOND
from tapsift.operators.profiles import volume_columns
from tapsift.sources.commits import KeyedTable
from tapsift.streaming.job import StreamJob, materialise_batch


class LiveVolume(StreamJob):
    """Upserts the packet and byte counts of every bucket that a batch changed.

    The state is three values per bucket, regardless of traffic volume. That is small enough to
    keep without a watermark, so late packets are never dropped.
    """

    result_schema = (
        "bucket_start timestamp_ntz, packets bigint, total_bytes bigint, "
        "last_loaded_at timestamp_ntz"
    )
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, destination: str, width_seconds: int = SECOND
    ):
        super().__init__(spark, destination)
        self._width_seconds = width_seconds
        self._table = KeyedTable(spark, self.folder.child("traffic"), ["bucket_start"])

    def _read_results(self) -> DataFrame:
        return self._table.read()

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        buckets = bucket_usable_packets(stream_df, self._width_seconds).groupBy(
            "bucket_start"
        )
        return buckets.agg(
            *volume_columns(), F.max("loaded_at").alias("last_loaded_at")
        )

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._table.has_version(batch_id):
            materialise_batch(batch_df)
        else:
            self._table.upsert(batch_df, batch_id)
