"""Archive the packet feed, deduplicating packets redelivered by the collector."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tapsift.functions.network import is_usable
from tapsift.functions.time import HOUR, timestamp_ntz_literal
from tapsift.operators.buckets import assign_time_buckets
from tapsift.operators.profiles import volume_columns
from tapsift.plans.ingest import PACKETS
from tapsift.plans.reports import QUARANTINE
from tapsift.sources.tables import PACKET_SCHEMA
from tapsift.streaming.backlog import TimeIndexedCommitLog
from tapsift.streaming.job import StreamJob
from tapsift.streaming.split import split


class PacketArchive(StreamJob):
    """Archives valid packets and quarantines those missing a time or size, each exactly once.

    Duplicates within a batch are combined map-side, however many there are. Duplicates across
    batches share the same ``loaded_at``, so only that time range of the archive is searched. No
    watermark is used, so late packets are never dropped.

    A single pass over a batch writes both tables and computes its time range. A table is rewritten
    only if it duplicates a packet from an earlier batch, which is rare in an arrival-ordered feed.
    """

    result_schema = PACKET_SCHEMA

    def __init__(self, spark: SparkSession, destination: str):
        super().__init__(spark, destination)
        self._commits = TimeIndexedCommitLog(spark, self.folder.child("archive"))

    def _read_results(self) -> DataFrame:
        return self._commits.read(PACKETS)

    def quarantined(self) -> DataFrame:
        """Return the packets quarantined for a missing time or size."""
        return self._commits.read(QUARANTINE)

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self._commits:
            return
        loaded_at = F.col("loaded_at")
        time_range = Observation()
        packets = batch_df.distinct().observe(
            time_range,
            F.min(loaded_at).alias("earliest"),
            F.max(loaded_at).alias("latest"),
        )
        with self._commits.commit(batch_id) as pending, split(
            packets, is_usable(), pending
        ) as outputs:
            earliest = time_range.get["earliest"]
            latest = time_range.get["latest"]
            overlapping_commits = self._commits.reaching(earliest, batch_id)
            self._commits.note_reach(pending, latest)
            for table, output in zip((PACKETS, QUARANTINE), outputs, strict=True):
                if overlapping_commits:
                    archived_df = self._commits.read(table, overlapping_commits)
                    existing_keys = archived_df.filter(
                        loaded_at >= timestamp_ntz_literal(earliest)
                    ).select("seq")
                    if not output.rows.join(
                        existing_keys, "seq", "left_semi"
                    ).isEmpty():
                        pending.write(
                            table, output.rows.join(existing_keys, "seq", "left_anti")
                        )
                        continue
                output.keep_as(table)


def summarise_archive(archive: DataFrame) -> DataFrame:
    """Return the archived traffic volume and ``seq`` range per sensor and capture hour."""
    return (
        assign_time_buckets(archive, HOUR, name="hour_start")
        .groupBy("sensor_id", "hour_start")
        .agg(
            *volume_columns(),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq")
        )
    )
