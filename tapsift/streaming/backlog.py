"""Per-batch tables for streaming state that is too large or long-lived for a state store."""

import math
from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapsift.filesystem import Folder
from tapsift.functions.time import HOUR, time_bucket_index
from tapsift.operators.histograms import FIELD_VALUE_COLUMNS, merge_histograms
from tapsift.operators.joins import lookup_join
from tapsift.operators.profiles import MODEL_FEATURES, build_profile_from_histograms
from tapsift.sources.commits import CommitLog, PendingCommit
from tapsift.workspace import materialize

_ROWS_PER_MERGE = 500_000


class TimeIndexedCommitLog(CommitLog):
    """A log of consecutive commits, indexed by each commit's maximum timestamp.

    Each commit also stores a skip pointer to the last commit with an equal or later maximum. A
    batch can then skip irrelevant commits, so its cost scales with data lateness, not stream age.
    """

    def note_reach(self, pending: PendingCommit, latest: datetime | None) -> None:
        """Record a commit's maximum timestamp and skip pointer. Pass ``None`` if it has no rows."""
        latest = latest or datetime.min
        skip_to = next(self._latest_first(latest, pending.number), -1)
        pending.note.update(latest=latest.isoformat(), skip_to=skip_to)

    def reaching(self, earliest: datetime | None, before_id: int) -> list[int]:
        """Return the IDs of commits before ``before_id`` with rows at or after ``earliest``."""
        return list(self._latest_first(earliest, before_id)) if earliest else []

    def _latest_first(self, earliest: datetime, before_id: int) -> Iterator[int]:
        commit_id = before_id - 1
        while commit_id >= 0:
            metadata = self.note(commit_id)
            if datetime.fromisoformat(metadata["latest"]) >= earliest:
                yield commit_id
                commit_id -= 1
            else:
                commit_id = metadata["skip_to"]


class HistogramBacklog:
    """Stores every batch's feature histograms so arbitrarily late data can update a bucket.

    Histograms are partitioned by capture period, and each commit records the folders that make up
    each period. A late packet therefore only requires reading its own period. Once a period has
    ``max_parts`` folders, they are compacted into one on the next write to that period.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        period_seconds: int = HOUR,
        max_parts: int = 8,
    ):
        self._spark = spark
        self._commits = CommitLog(spark, root)
        self._keys = list(keys)
        self._period = time_bucket_index(F.col("bucket_start"), period_seconds)
        self._max_parts = max_parts

    def add(self, histograms: DataFrame, batch_id: int) -> None:
        """Store a batch's histograms, unless the batch is already committed."""
        if batch_id in self._commits:
            return
        manifest = self._commits.note(batch_id - 1).get("parts", {})
        with self._commits.commit(batch_id) as pending:
            updated_periods = self._write(pending, "histograms", histograms)
            if periods_to_compact := [
                period
                for period in updated_periods
                if len(manifest.get(period, ())) >= self._max_parts
            ]:
                keys = histograms.drop(*FIELD_VALUE_COLUMNS, "n", "bytes").columns
                stored_df = self._read_periods(periods_to_compact, batch_id - 1)
                merged_df = self._merge(stored_df, keys, stored_df.count())
                manifest |= {
                    period: [(batch_id, "merged")]
                    for period in self._write(pending, "merged", merged_df)
                }
            manifest |= {
                period: [*manifest.get(period, ()), (batch_id, "histograms")]
                for period in updated_periods
            }
            pending.note.update(parts=manifest, schema=histograms.schema.toDDL())

    def read(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the histograms stored by the given batches."""
        return self._scan(
            [self._commits.path(batch_id, "histograms") for batch_id in batch_ids],
            batch_ids[0],
        )

    def revised_profile(
        self, changes: DataFrame, batch_id: int, only: Column | None = None
    ) -> DataFrame:
        """Recompute the profile of the buckets in ``changes`` as of ``batch_id``.

        ``only`` is an optional filter on the stored histogram rows.
        """
        changed_keys = materialize(changes.select(self._keys).distinct())
        periods = changed_keys.agg(F.collect_set(self._period.cast("string"))).first()[
            0
        ]
        stored_df = self._read_periods(periods, batch_id)
        filtered_df = stored_df if only is None else stored_df.filter(only)
        matched_df = lookup_join(filtered_df, changed_keys, self._keys, "left_semi")
        merged_df = self._merge(matched_df, self._keys, stored_df.count())
        return build_profile_from_histograms(merged_df, self._keys, MODEL_FEATURES)

    def _merge(
        self, histograms: DataFrame, keys: Sequence[str], max_rows: int
    ) -> DataFrame:
        """Merge stored histograms of up to ``max_rows`` rows in partitions of bounded size.

        The rows are pre-aggregated and take only a few bytes each, so map-side aggregation would
        hold millions of rows in a scan task's memory while barely reducing the shuffle.
        """
        cores = self._spark.sparkContext.defaultParallelism
        num_partitions = max(cores, math.ceil(max_rows / _ROWS_PER_MERGE))
        return merge_histograms(
            histograms.repartition(num_partitions, *keys, *FIELD_VALUE_COLUMNS), keys
        )

    def _write(
        self, pending: PendingCommit, table: str, histograms: DataFrame
    ) -> list[str]:
        """Write histograms partitioned by period and return the periods written."""
        folder = Folder(self._spark, f"{pending.path}/{table}")
        output_df = histograms.withColumn("period", self._period)
        output_df.write.parquet(folder.path, partitionBy="period")
        return [name.removeprefix("period=") for name in folder.names()]

    def _read_periods(self, periods: Sequence[str], batch_id: int) -> DataFrame:
        manifest = self._commits.note(batch_id)["parts"]
        partitions = (
            (self._commits.path(*entry), period)
            for period in periods
            for entry in manifest[period]
        )
        return self._scan(
            [f"{table_path}/period={period}" for table_path, period in partitions],
            batch_id,
        )

    def _scan(self, paths: Sequence[str], batch_id: int) -> DataFrame:
        reader = self._spark.read.schema(self._commits.note(batch_id)["schema"])
        return reader.parquet(*paths, recursiveFileLookup=True)
