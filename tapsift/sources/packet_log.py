"""Read and parse headerless, tab-separated packet logs.

A log is a text file, or a ``file_name=<name>`` partition folder of Spark part files. Its
``file_name`` is its path relative to the input folder, such as ``north/cap.log``. Spark cannot
read files whose names start with ``_`` or ``.``, so these hidden logs are reported as rejected.

Fields are read verbatim: nothing is trimmed or unquoted, and empty fields stay empty strings, which
rules out the CSV reader. A file's byte-order mark is skipped; invalid UTF-8 becomes U+FFFD.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapsift.errors import InvalidLogLineError
from tapsift.filesystem import Folder, TemporaryFolder
from tapsift.functions.text import parse_int, trim_control
from tapsift.operators.buckets import add_run_offsets, count_runs_in_partition
from tapsift.operators.joins import lookup_join
from tapsift.sources.feed import create_file_stream_reader
from tapsift.workspace import (
    materialize,
    materialise_to_parquet,
    create_temporary_folder,
)

_LOG = logging.getLogger(__name__)

# The fields of a line, in order. The time is an opaque label. Extra fields are ignored.
LOG_FIELDS = (
    "packet_time",
    "src_ip",
    "dst_ip",
    "src_port",
    "dst_port",
    "tcp_flag",
    "bytes",
)

REJECT_REASONS = BLANK, SHORT, BAD_BYTES = ("blank", "short", "bad_bytes")
HIDDEN_NAME = "hidden_name"

# Columns that are stored only when a job requests them.
_OPTIONAL_FIELDS = (*LOG_FIELDS[1:-1], "bytes_text")

# ``run`` numbers runs of consecutive equal time labels across all logs in name order; ``file_run``
# numbers them within each log. ``label`` uses the trimmed label as the bucket, which is cheaper and
# gives the same buckets as ``run`` as long as no label recurs in a later run.
Bucketing = Literal["run", "file_run", "label"]

_ORIGIN_COLUMNS = ("file_path", "split_start", "root_depth")

# Compact join key for a file split. The hash only needs to be unique among one task's few splits.
_SPLIT_KEYS = ("_task", "_origin_hash")


@dataclass(frozen=True)
class PacketLog:
    """Parsed logs, staged in a columnar table so each step reads only the columns it needs.

    Line order is only available while a task reads its file split, so each task numbers its own
    lines and runs. A one-row summary per split then provides the offsets for those local numbers.
    The text is therefore scanned once, and large files are read in parallel. Lines are not shuffled
    as long as the offsets, about 20 bytes per split, fit within the broadcast threshold.

    When used as a context manager, the staged table is deleted on exit, and only results that were
    materialised inside the block remain readable.
    """

    bucketing: Bucketing
    _landed: DataFrame
    _splits: DataFrame
    _folder: TemporaryFolder
    _hidden: Sequence[str] = ()

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        path: str,
        bucketing: Bucketing = "run",
        fields: Sequence[str] = _OPTIONAL_FIELDS,
    ) -> "PacketLog":
        """Read all logs at ``path``, which may be a file, a folder or a glob.

        Packet time and size are always kept; ``fields`` selects the optional columns to keep.
        """
        root = Folder(spark, path)
        raw_lines = spark.read.option("recursiveFileLookup", True).text(path)
        log = cls.of(_with_split_metadata(raw_lines, root.depth()), bucketing, fields)
        return replace(log, _hidden=_report_hidden_files(root))

    @classmethod
    def of(
        cls,
        raw_lines: DataFrame,
        bucketing: Bucketing = "run",
        fields: Sequence[str] = _OPTIONAL_FIELDS,
    ) -> "PacketLog":
        """Parse and stage one batch from :func:`follow_packet_log`."""
        if bucketing not in get_args(Bucketing):
            raise ValueError(
                f"bucketing must be one of {get_args(Bucketing)}, not {bucketing!r}"
            )
        label = F.col("packet_time")
        bucket = label if bucketing == "label" else count_runs_in_partition(label)
        position_columns = {
            "_task": F.spark_partition_id(),
            "_origin_hash": F.xxhash64(*_ORIGIN_COLUMNS),
            "_at": F.monotonically_increasing_id(),
        }
        parsed_df = parse_lines(raw_lines.withColumns(position_columns)).withColumn(
            "bucket", bucket
        )
        folder = create_temporary_folder(raw_lines.sparkSession)
        staged_df = materialise_to_parquet(
            parsed_df.drop(*set(_OPTIONAL_FIELDS) - set(fields)), folder.child("lines")
        )
        return cls(
            bucketing, staged_df, materialize(_summarise_splits(staged_df)), folder
        )

    def __enter__(self) -> "PacketLog":
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    @property
    def by(self) -> list[str]:
        """The partition columns for bucket numbering."""
        return ["file_name"] if self.bucketing == "file_run" else []

    def lines(self) -> DataFrame:
        """Return all lines with ``file_name``, ``line_no`` and the :func:`parse_lines` columns."""
        line_offsets = self._splits.select(*_SPLIT_KEYS, "file_name", "_line_shift")
        line_no = (F.col("_at") + F.col("_line_shift")).alias("line_no")
        return lookup_join(self._landed, line_offsets, _SPLIT_KEYS).select(
            "file_name",
            line_no,
            "reject_reason",
            *self._stored(*LOG_FIELDS, "bytes_text"),
            "line",
        )

    def rejected(self) -> DataFrame:
        """Return invalid lines with ``file_name``, ``line_no``, ``reject_reason`` and ``line``.

        Each skipped hidden log gets one row with null ``line_no`` and ``line``.
        """
        invalid_df = self.lines().filter(F.col("reject_reason").isNotNull())
        rejected_df = invalid_df.select("file_name", "line_no", "reject_reason", "line")
        return self._with_hidden(rejected_df).fillna(HIDDEN_NAME, "reject_reason")

    def require_valid(self) -> None:
        """Raise ``InvalidLogLineError`` with the location of the first invalid line, if any."""
        if (
            first := self.rejected()
            .drop("line")
            .orderBy("file_name", "line_no")
            .first()
        ):
            location = (
                f"{first.file_name}, line {first.line_no}"
                if first.line_no
                else first.file_name
            )
            raise InvalidLogLineError(f"{location}: {first.reject_reason}")

    def packets(self, drop_last: bool = True) -> DataFrame:
        """Return valid lines with ``file_name``, ``bucket`` and the :data:`LOG_FIELDS`.

        The bucket containing the last valid line may be incomplete, so it is dropped by default.
        """
        valid_df = self._landed.filter(F.col("bytes").isNotNull())
        if self.bucketing == "label":
            last_label_expr = trim_control(
                F.max_by("_last", F.struct("file_name", "_lines_before"))
            )
            last_label = (
                self._splits.dropna(subset="_last").select(last_label_expr).scalar()
            )
            split_lookup = self._splits.select(
                *_SPLIT_KEYS, "file_name", last_label.alias("_open")
            )
            bucketed_df = (
                lookup_join(valid_df, split_lookup, _SPLIT_KEYS)
                .withColumn("bucket", trim_control(F.col("bucket")))
                .withColumn("packet_time", F.col("bucket"))
            )
        else:
            run_offsets = self._shifts.select(
                *_SPLIT_KEYS, "file_name", "_shift", "_open"
            )
            adjusted_bucket = F.col("bucket") + F.col("_shift")
            bucketed_df = lookup_join(valid_df, run_offsets, _SPLIT_KEYS).withColumn(
                "bucket", adjusted_bucket
            )
        result_df = (
            bucketed_df.filter(F.col("bucket") != F.col("_open"))
            if drop_last
            else bucketed_df
        )
        return result_df.select("file_name", "bucket", *self._stored(*LOG_FIELDS))

    def files(self) -> DataFrame:
        """Return each log's ``line_count``, reject counts by reason, and ``first_bad_line``.

        All of these are null for a skipped hidden log.
        """
        count_columns = (
            "line_count",
            *(f"{reason}_lines" for reason in REJECT_REASONS),
        )
        file_stats = self._splits.groupBy("file_name").agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.min(F.col("_first_bad") + F.col("_line_shift")).alias("first_bad_line"),
        )
        return self._with_hidden(file_stats)

    def checksums(self) -> DataFrame:
        """Return an order-sensitive ``checksum`` per log, computed over its stored columns."""
        lines = self.lines()
        row_hash = F.xxhash64(*lines.drop("file_name").columns)
        return lines.groupBy("file_name").agg(F.bit_xor(row_hash).alias("checksum"))

    def outline(self) -> DataFrame:
        """Return ``buckets`` (the run count), ``first_label`` and ``last_label`` per :attr:`by`."""
        if self.bucketing == "label":
            raise ValueError("runs are not counted when each label is a bucket")
        return self._shifts.groupBy(*self.by).agg(
            F.coalesce(F.max("_reached"), F.lit(0)).alias("buckets"),
            F.min_by("_first", F.struct("file_name", "_lines_before")).alias(
                "first_label"
            ),
            F.max_by("_last", "_reached").alias("last_label"),
        )

    def only(self, files: DataFrame) -> "PacketLog":
        """Return a copy filtered to the logs whose ``file_name`` is in ``files``."""
        selected_splits = self._splits.join(files, "file_name", "left_semi")
        log = replace(self, _splits=selected_splits, _hidden=())
        if self.by:
            # Runs are numbered per log, so the cached offsets remain valid after filtering.
            vars(log)["_shifts"] = self._shifts.join(files, "file_name", "left_semi")
        return log

    def _stored(self, *columns: str) -> list[str]:
        return [name for name in columns if name in self._landed.columns]

    def _with_hidden(self, df: DataFrame) -> DataFrame:
        if not self._hidden:
            return df
        hidden_names = F.explode(F.lit(list(self._hidden))).alias("file_name")
        return df.unionByName(
            df.sparkSession.range(1).select(hidden_names), allowMissingColumns=True
        )

    @cached_property
    def _shifts(self) -> DataFrame:
        """The run offset (``_shift``) and last bucket (``_open``) for each split with packets."""
        run_count = F.col("_highest") - F.col("_lowest") + 1
        split_summaries = self._splits.withColumn("_runs", run_count).dropna(
            subset="_runs"
        )
        offsets = (
            add_run_offsets(split_summaries, ["file_name", "_lines_before"], self.by)
            .withColumn("_reached", F.col("_shift") + F.col("_runs"))
            .withColumn("_shift", F.col("_reached") - F.col("_highest"))
        )
        if self.by:
            return offsets.withColumn(
                "_open", F.max("_reached").over(Window.partitionBy(*self.by))
            )
        return offsets.withColumn("_open", offsets.select(F.max("_reached")).scalar())


def follow_packet_log(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    unnamed_levels: int = 0,
) -> DataFrame:
    """Stream log files from ``path``, oldest first, for :meth:`PacketLog.of` to parse.

    The first ``unnamed_levels`` folder levels under ``path`` are omitted from log names. A file
    whose name starts with ``_`` or ``.`` is treated as in progress and is read once renamed.
    """
    root = Folder(spark, path)
    _report_hidden_files(root)
    raw_lines = create_file_stream_reader(spark, files_per_batch).text(path)
    return _with_split_metadata(raw_lines, root.depth() + unnamed_levels)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column into ``reject_reason`` and the :data:`LOG_FIELDS`.

    The reason is null for valid lines, and the fields are null for rejected lines. ``bytes_text``
    holds the raw size string. ``line`` is kept only for rejected lines.
    """
    line = F.col("line")
    stripped_line = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    *text_fields, bytes_text = (
        F.get("_fields", index) for index in range(len(LOG_FIELDS))
    )
    reason = (
        F.when(line.isin("", "\r"), BLANK)
        .when(bytes_text.isNull(), SHORT)
        .when(F.col("bytes").isNull(), BAD_BYTES)
    )
    is_valid = F.col("bytes").isNotNull()
    return (
        lines.withColumn("_fields", F.split(stripped_line, "\t", len(LOG_FIELDS) + 1))
        .withColumn("bytes", parse_int(bytes_text))
        .select(
            *(name for name in lines.columns if name != "line"),
            reason.alias("reject_reason"),
            *(
                F.when(is_valid, field).alias(name)
                for name, field in zip(LOG_FIELDS, text_fields)
            ),
            "bytes",
            F.when(is_valid, bytes_text).alias("bytes_text"),
            F.when(~is_valid, line).alias("line"),
        )
    )


def _report_hidden_files(root: Folder) -> list[str]:
    if hidden_names := root.hidden_entries():
        _LOG.warning(
            "not read, because their names start with _ or a dot: %s",
            ", ".join(hidden_names),
        )
    return hidden_names


def _with_split_metadata(raw_lines: DataFrame, root_depth: int) -> DataFrame:
    return raw_lines.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.lit(root_depth).alias("root_depth"),
        F.col("value").alias("line"),
    )


def _summarise_splits(staged_df: DataFrame) -> DataFrame:
    """Return one row per file split with its log name, line count and reject counts.

    ``_lowest`` and ``_highest`` are the split's minimum and maximum task-local buckets. ``_first``
    and ``_last`` are the labels of its first run and last valid line. ``_at`` is a line's position
    within its task; adding ``_line_shift`` gives its line number within the log.
    """
    reason = F.col("reject_reason")
    line_count = F.col("n")
    bucket = F.when(reason.isNull(), F.col("bucket"))
    preceding_splits = (
        Window.partitionBy("file_name")
        .orderBy(F.length("file_path"), *_ORIGIN_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # min_by/max_by on a label forces a sort-based aggregation, so pre-aggregate lines by run.
    return (
        staged_df.groupBy(
            *_SPLIT_KEYS, *_ORIGIN_COLUMNS, "bucket", "packet_time", "reject_reason"
        )
        .agg(
            F.count("*").alias("n"),
            F.min("_at").alias("_at"),
            F.max("_at").alias("_until"),
        )
        .groupBy(*_SPLIT_KEYS, *_ORIGIN_COLUMNS)
        .agg(
            F.sum(line_count).alias("line_count"),
            *(
                F.sum(F.when(reason == code, line_count).otherwise(0)).alias(
                    f"{code}_lines"
                )
                for code in REJECT_REASONS
            ),
            F.min("_at").alias("_at"),
            F.min(F.when(reason.isNotNull(), F.col("_at"))).alias("_first_bad"),
            F.min(bucket).alias("_lowest"),
            F.max(bucket).alias("_highest"),
            F.min_by("packet_time", bucket).alias("_first"),
            F.max_by("packet_time", F.when(reason.isNull(), F.col("_until"))).alias(
                "_last"
            ),
        )
        .withColumn("file_name", _log_name(F.col("file_path"), F.col("root_depth")))
        .withColumn(
            "_lines_before",
            F.coalesce(F.sum("line_count").over(preceding_splits), F.lit(0)),
        )
        .withColumn("_line_shift", F.col("_lines_before") + 1 - F.col("_at"))
    )


def _log_name(file_uri: Column, root_depth: Column) -> Column:
    path = _percent_decode(F.regexp_replace(file_uri, "^[^:/]+:(//[^/]*)?/", ""))
    partition_pattern = "^(.*/)?file_name=([^/]+)/[^/]+$"
    parent, partition_value = (
        F.regexp_extract(path, partition_pattern, group) for group in (1, 2)
    )
    segments = F.split(
        F.when(
            partition_value != "", F.concat(parent, _percent_decode(partition_value))
        ).otherwise(path),
        "/",
    )
    return F.array_join(
        F.slice(segments, F.least(root_depth + 1, F.size(segments)), F.size(segments)),
        "/",
    )


def _percent_decode(text: Column) -> Column:
    """Percent-decode a path, preserving plus signs, which form decoding would turn into spaces."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
