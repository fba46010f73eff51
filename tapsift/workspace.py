"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A table written there outlives any executor, cuts the lineage of an iterative job, and has a
measured size, which is what the choice between a broadcast and a shuffle needs.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tapsift.filesystem import TemporaryFolder
from tapsift.session import is_single_process

_BYTES_PER_TASK = 16 << 20

_application_folders: dict[str, TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)
_local_roots: list[str] = []


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, or the local fallback for single-process sessions."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and _local_roots and is_single_process(spark):
        root = _local_roots[-1]
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return root.rstrip("/")


def set_local_root(path: str) -> None:
    """Set the fallback root for single-process sessions that have no checkpoint directory."""
    _local_roots.append(path)


def new_output_path(spark: SparkSession, job: str) -> str:
    """Return a unique, persistent output path for a job with no explicit destination."""
    return f"{get_shared_root(spark)}/tapsift-output/{job}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up when the enclosing scope or the application ends."""
    folder = _scope_folder.get()
    if folder is None:
        app_id = spark.sparkContext.applicationId
        if app_id not in _application_folders:
            _application_folders[app_id] = create_temporary_folder(spark)
        folder = _application_folders[app_id]
    return folder.child(uuid.uuid4().hex)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables written inside the block on exit.

    Long-running applications should wrap each unit of work in this scope. DataFrames that read
    those tables must not be used after the block.
    """
    folder = create_temporary_folder(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(
    df: DataFrame, within: DataFrame | None = None, dictionary: bool = True
) -> DataFrame:
    """Compute ``df`` once into an intermediate table and return a scan of that table.

    ``within`` is a stored table whose size is an approximate upper bound for the result. If given,
    the output is coalesced to suit that size, avoiding one small file per shuffle partition.
    For ``dictionary``, see :func:`materialise_to_parquet`.
    """
    if within is not None:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        df = df.coalesce(
            min(
                max(parallelism, estimate_size_bytes(within) // _BYTES_PER_TASK),
                1 << 30,
            )
        )
    return materialise_to_parquet(df, new_scratch_path(df.sparkSession), dictionary)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate in bytes, which is based on file sizes for a stored table."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def materialise_to_parquet(
    df: DataFrame, path: str, dictionary: bool = True
) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return a scan of it.

    Disabling ``dictionary`` encoding makes a wide numeric table larger but faster to process.
    """
    writer = (
        df.write if dictionary else df.write.option("parquet.enable.dictionary", False)
    )
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_temporary_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary folder under the shared root. The caller may remove it early."""
    return TemporaryFolder(
        spark, f"{get_shared_root(spark)}/tapsift-scratch-{uuid.uuid4().hex}"
    )
