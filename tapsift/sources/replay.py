"""Replay archived tables as log files and feeds so that any job can reprocess them.

Rows are written unchanged. A replay releases its files in sequential deliveries, and the job
catches up after each one, so ordering does not depend on file modification times.
"""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapsift.filesystem import Folder
from tapsift.functions.time import epoch_micros, from_epoch_micros
from tapsift.sources.feed import follow_packets
from tapsift.sources.packet_log import follow_packet_log

_FEWEST_LINES_PER_FILE = 25_000
_MOST_LINES_PER_FILE = 4_000_000
_MAX_PACKETS_PER_FILE = 250_000
_CONCURRENT_COPIES = 4
_BYTE_ORDER_MARK = "\ufeff"


class Replay:
    """A queue of numbered deliveries, staged next to the source folder of the ``feed`` stream."""

    def __init__(self, folder: Folder, read_stream: Callable[[str], DataFrame]):
        self._folder = folder
        self._waiting = sorted(
            folder.names("waiting"), key=lambda name: (len(name), name)
        )
        folder.create("feed")
        self.feed = read_stream(folder.child("feed"))

    def deliver_next(self) -> bool:
        """Move the next delivery, if any, into the feed and return whether more are pending."""
        if self._waiting:
            delivery = self._waiting.pop(0)
            self._folder.rename(f"waiting/{delivery}", f"feed/{delivery}")
        return bool(self._waiting)


def restore_log_files(
    lines: DataFrame, path: str, num_partitions: int | None = None
) -> str:
    """Write archived lines (``file_name``, ``line_no``, ``line``) as text logs; return ``path``.

    Each log becomes a folder of ordered part files, so large logs can be written in parallel.
    """
    _sort_log_lines(lines, num_partitions).write.partitionBy("file_name").text(path)
    return path


def replay_log(lines: DataFrame, path: str, batches: int) -> Replay:
    """Stage archived log lines under ``path`` for streaming in about ``batches`` deliveries."""
    spark = lines.sparkSession
    folder = Folder(lines.sparkSession, path)
    # Target one file per core in each delivery, unless the files would be too small or too large.
    rows_per_batch = lines.count() / batches
    cores = spark.sparkContext.defaultParallelism
    target_files = max(
        1,
        min(cores, rows_per_batch / _FEWEST_LINES_PER_FILE),
        rows_per_batch / _MOST_LINES_PER_FILE,
    )
    files_per_batch = math.ceil(target_files)
    (
        _sort_log_lines(lines, batches * files_per_batch)
        .withColumn("delivery", F.floor(F.spark_partition_id() / files_per_batch))
        .withColumn("position", F.monotonically_increasing_id())
        .sortWithinPartitions("delivery", "file_name", "position")
        .drop("position")
        .write.partitionBy("delivery", "file_name")
        .text(folder.child("waiting"))
    )
    return Replay(
        folder, lambda feed_path: follow_packet_log(spark, feed_path, unnamed_levels=1)
    )


def replay_packets(packets: DataFrame, path: str, batches: int) -> Replay:
    """Stage packets under ``path`` in about ``batches`` deliveries, split by arrival time.

    Order within a delivery does not matter, so packets are not shuffled. Each delivery uses its own
    scan, because a partitioned write would first sort all of a task's packets in memory. File sizes
    are capped so that the job can distribute each delivery evenly across tasks.
    """
    spark = packets.sparkSession
    folder = Folder(packets.sparkSession, path)

    def write_delivery(delivery_id: int, predicate: Column) -> None:
        writer = packets.filter(predicate).write.option(
            "maxRecordsPerFile", _MAX_PACKETS_PER_FILE
        )
        writer.parquet(folder.child(f"waiting/delivery={delivery_id}"))

    # Write concurrently: in a table clustered by time, one delivery keeps only a few tasks busy.
    with ThreadPoolExecutor(_CONCURRENT_COPIES) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(write_delivery), delivery_id, predicate
            )
            for delivery_id, predicate in enumerate(
                _build_batch_filters(packets, batches)
            )
        ]
    for future in futures:
        future.result()
    return Replay(folder, lambda feed_path: follow_packets(spark, feed_path))


def _build_batch_filters(packets: DataFrame, batches: int) -> list[Column]:
    """Return one predicate per non-empty arrival time range, with null arrival times last."""
    loaded_at = F.col("loaded_at")
    percentiles = [k / batches for k in range(1, batches + 1)]
    quantiles = F.percentile_approx(epoch_micros(loaded_at), percentiles, 100 * batches)
    upper_bounds, null_count = packets.agg(
        quantiles, F.count_if(loaded_at.isNull())
    ).first()
    predicates, remaining = [], loaded_at.isNotNull()
    if upper_bounds:
        for micros in sorted(set(upper_bounds))[:-1]:
            upper_bound = from_epoch_micros(F.lit(micros).cast("long"))
            predicates.append(remaining & (loaded_at <= upper_bound))
            remaining = loaded_at > upper_bound
        predicates.append(remaining)
    return [*predicates, loaded_at.isNull()] if null_count else predicates


def _sort_log_lines(lines: DataFrame, num_partitions: int | None) -> DataFrame:
    sort_keys = ("file_name", "line_no")
    line = F.col("line")
    partitioned_df = (
        lines.repartitionByRange(num_partitions, *sort_keys)
        if num_partitions
        else lines.repartitionByRange(*sort_keys)
    )
    # Readers strip one leading BOM per part file, so prepend another to preserve a line's own BOM.
    is_first_line = (F.monotonically_increasing_id() % (1 << 33) == 0) | (
        F.col("line_no") == 1
    )
    needs_extra_bom = is_first_line & line.startswith(_BYTE_ORDER_MARK)
    escaped_line = F.when(
        needs_extra_bom, F.concat(F.lit(_BYTE_ORDER_MARK), line)
    ).otherwise(line)
    return partitioned_df.sortWithinPartitions(*sort_keys).select(
        "file_name", escaped_line.alias("line")
    )
