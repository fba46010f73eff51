"""Atomic Parquet table writes for jobs that may be interrupted and rerun.

A job writes its tables to a hidden staging folder, then renames it to ``commit-<number>``. Readers
see either all tables of a commit or none, and a job can skip any commit whose ID already exists.
Nothing is overwritten or deleted. Like a streaming checkpoint, this requires a single writer and a
file system with atomic folder renames.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapsift.errors import DataNotFoundError
from tapsift.filesystem import Folder
from tapsift.workspace import materialise_to_parquet

_COMMIT_PREFIX = "commit-"
_METADATA_FILE = "_note.json"


@dataclass
class PendingCommit:
    """An in-progress commit. ``note`` holds a small amount of JSON metadata to store with it."""

    number: int
    path: str
    note: dict[str, Any] = field(default_factory=dict)

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Stage a table and return a scan of it, valid only until the commit is published."""
        return materialise_to_parquet(df, f"{self.path}/{table}")


class CommitLog:
    """An append-only log of numbered commits under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._folder = Folder(spark, root)

    def __contains__(self, commit_id: int) -> bool:
        return self._folder.exists(_name(commit_id))

    def numbers(self) -> list[int]:
        """Return all commit IDs in ascending order."""
        names = (
            name for name in self._folder.names() if name.startswith(_COMMIT_PREFIX)
        )
        return sorted(int(name.removeprefix(_COMMIT_PREFIX)) for name in names)

    def next_number(self) -> int:
        """Return the highest commit ID plus one, or 0 if the log is empty."""
        return max(self.numbers(), default=-1) + 1

    @contextmanager
    def commit(self, commit_id: int) -> Iterator[PendingCommit]:
        """Yield a pending commit and publish it if the block exits without an error."""
        staging_dir = f"_drafts/{uuid.uuid4().hex}"
        pending = PendingCommit(commit_id, self._folder.child(staging_dir))
        yield pending
        self._folder.write_text(
            f"{staging_dir}/{_METADATA_FILE}", json.dumps(pending.note)
        )
        self._folder.rename(staging_dir, _name(commit_id))

    def note(self, commit_id: int) -> dict[str, Any]:
        """Return a commit's metadata, or an empty dict if the commit does not exist."""
        if commit_id not in self:
            return {}
        return json.loads(
            self._folder.read_text(f"{_name(commit_id)}/{_METADATA_FILE}")
        )

    def path(self, commit_id: int, table: str) -> str:
        """Return the path of a table within a commit."""
        return self._folder.child(f"{_name(commit_id)}/{table}")

    def read(self, table: str, commit_ids: Iterable[int] | None = None) -> DataFrame:
        """Read ``table`` from the given commits, or from all commits by default."""
        selected_ids = self.numbers() if commit_ids is None else commit_ids
        paths = [self.path(commit_id, table) for commit_id in selected_ids]
        if not paths:
            raise DataNotFoundError(
                f"nothing has been committed to {self._folder.path}"
            )
        return self._folder.spark.read.parquet(*paths)


class KeyedTable:
    """A merge-on-read table with one row per key, updated by atomic upserts.

    An upsert stores only the changed rows, and reads return the latest row per key. A full snapshot
    is written every ``snapshot_every`` versions, which caps the number of versions a read merges
    and allows versions before the latest snapshot to be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
    ):
        self._commits = CommitLog(spark, root)
        self._keys = list(keys)
        self._snapshot_every = snapshot_every

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._commits.numbers())

    def has_version(self, version: int) -> bool:
        """Return whether ``version`` has been committed."""
        return version in self._commits

    def read(self) -> DataFrame:
        """Read the current version of the table. Later upserts do not affect the result."""
        versions = self._live_versions()
        df = self._commits.read("rows", versions)
        return (df if len(versions) == 1 else self._latest(df)).drop("_version")

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert ``changes``, which must contain at most one row per key.

        Streaming jobs pass the batch ID as ``version`` to make retries idempotent.
        Versions must be increasing.
        """
        version = self._commits.next_number() if version is None else version
        if self.has_version(version):
            return
        live_versions = (
            self._commits.note(version - 1).get("live") or self._live_versions()
        )
        df = changes.withColumn("_version", F.lit(version).cast("long"))
        if len(live_versions) >= self._snapshot_every:
            df = self._latest(self._commits.read("rows", live_versions).unionByName(df))
            live_versions = []
        with self._commits.commit(version) as pending:
            pending.write("rows", df)
            pending.note["live"] = [*live_versions, version]

    def _live_versions(self) -> list[int]:
        return self._commits.note(self._commits.next_number() - 1).get("live", [])

    def _latest(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self._keys]
        latest_values = (
            F.max_by(name, "_version").alias(name) for name in value_columns
        )
        return df.groupBy(*self._keys).agg(*latest_values).select(df.columns)


def _name(commit_id: int) -> str:
    return f"{_COMMIT_PREFIX}{commit_id:010d}"
