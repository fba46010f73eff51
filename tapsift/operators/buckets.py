"""Time bucketing by tumbling windows or by consecutive runs of an opaque label."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapsift.functions.time import SECOND, floor_div
from tapsift.operators.joins import lookup_join
from tapsift.operators.kernels import count_runs, sum_equal_keys
from tapsift.operators.ordering import OrderedRows
from tapsift.workspace import materialize

POSITIONS_PER_BLOCK = 65_536


def assign_time_buckets(
    df: DataFrame,
    width_seconds: int = SECOND,
    time: str = "packet_time",
    name: str = "bucket_start",
) -> DataFrame:
    """Add the start of each row's epoch-aligned bucket. Rows with a null timestamp are dropped."""
    if width_seconds < 1:
        raise ValueError("a bucket must be at least one second wide")
    return df.withColumn(name, F.window(time, f"{width_seconds} seconds").start)


def assign_run_buckets(
    df: DataFrame,
    label: str,
    order: Sequence[str],
    by: Sequence[str] = (),
    block_positions: int = POSITIONS_PER_BLOCK,
) -> DataFrame:
    """Add ``bucket``, the 1-based index of each run of equal ``label`` values within a group.

    Labels A A B A produce three buckets. ``order`` must end in an integer position and be unique
    per row, such as ``("file_name", "line_no")``; gaps in the position are ignored. All named
    columns must be non-null.

    Runs are numbered within blocks of adjacent positions, then offset by the number of runs in
    preceding blocks. This distributes a single file or sensor across many tasks.
    """
    *order_prefix, position = order
    block_keys = [*by, *order_prefix, "_block"]
    numbered_df = _number_runs_within_blocks(
        df, label, block_keys, position, block_positions
    )
    offsets_df = _compute_block_offsets(numbered_df, label, block_keys, by)
    bucket = (F.col("_shift") + F.col("_run")).alias("bucket")
    return numbered_df.join(offsets_df, block_keys).select(*df.columns, bucket)


def aggregate_runs(
    df: DataFrame,
    label: str,
    position: str,
    by: Sequence[str],
    sum_cols: Sequence[str],
    block_positions: int = POSITIONS_PER_BLOCK,
) -> DataFrame:
    """Return one row per run, numbered as in :func:`assign_run_buckets`, summing ``sum_cols``.

    ``first_<position>`` and ``last_<position>`` hold the run's bounds. Rows may share a position if
    they also share the label. Input rows are shuffled once, by block, and only run-level rows are
    materialized. Duplicates are pre-aggregated map-side, so a hot key does not skew its block.
    """
    keys = [*by, position, label]
    block_keys = [*by, "_block"]
    input_df = df.select(*keys, *(F.col(name).cast("long") for name in sum_cols))
    preaggregated_df = input_df.mapInArrow(
        partial(sum_equal_keys, keys=keys), input_df.schema.toNullable()
    )
    first_col = f"first_{position}"
    last_col = f"last_{position}"
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
    partial_runs_df = materialize(
        _number_runs_within_blocks(
            preaggregated_df, label, block_keys, position, block_positions
        )
        .groupBy(*block_keys, "_run", label)
        .agg(
            F.min(position).alias(first_col),
            F.max(position).alias(last_col),
            *sum_exprs,
        )
    )
    return (
        lookup_join(
            partial_runs_df,
            _compute_block_offsets(partial_runs_df, label, block_keys, by),
            block_keys,
        )
        .groupBy(*by, (F.col("_shift") + F.col("_run")).alias("bucket"), label)
        .agg(
            F.min(first_col).alias(first_col),
            F.max(last_col).alias(last_col),
            *sum_exprs,
        )
    )


def _number_runs_within_blocks(
    df: DataFrame,
    label: str,
    block_keys: Sequence[str],
    position: str,
    block_positions: int,
) -> DataFrame:
    block_window = Window.partitionBy(*block_keys).orderBy(position)
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        df.withColumn("_block", floor_div(F.col(position), block_positions))
        .withColumn("_opens", ~F.col(label).eqNullSafe(F.lag(label).over(block_window)))
        .withColumn("_run", F.count_if("_opens").over(cumulative_window))
    )


def _compute_block_offsets(
    numbered_df: DataFrame, label: str, block_keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    block_summary_df = numbered_df.groupBy(*block_keys).agg(
        F.max("_run").alias("_runs"),
        F.min_by(label, "_run").alias("_first"),
        F.max_by(label, "_run").alias("_last"),
    )
    return add_run_offsets(
        materialize(block_summary_df), block_keys[len(by) :], by
    ).select(*block_keys, "_shift")


def add_run_offsets(
    block_summary_df: DataFrame, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``_shift``, the offset that converts block-local run numbers to group-level ones.

    ``block_summary_df`` has one row per block, with its run count (``_runs``) and its ``_first``
    and ``_last`` labels. A block starting with the previous block's last label continues that run.
    """
    continues_run = F.col("_first").eqNullSafe(F.col("_before")).cast("long")
    return (
        OrderedRows.of(block_summary_df, order, by)
        .previous("_before", F.col("_last"))
        .total_before("_earlier", F.col("_runs") - continues_run)
        .rows()
        .select(
            *block_summary_df.columns,
            (F.col("_earlier") - continues_run).alias("_shift"),
        )
    )


def count_runs_in_partition(label: Column) -> Column:
    """Return the cumulative count of runs of equal string labels, in partition row order.

    Null labels are skipped. A window function would shuffle and sort rows that are already in
    order; this only sends the label column through Arrow.
    """
    return F.arrow_udf(count_runs, "long").asNondeterministic()(label)


def closed_buckets(
    df: DataFrame, bucket: str = "bucket_start", by: Sequence[str] = ()
) -> DataFrame:
    """Drop each group's latest bucket, which may be incomplete at the end of the capture.

    ``df`` is materialized because it is read twice. Apply this after aggregating, so that the
    packets are scanned only once and the result is cheap to reuse.
    """
    df = materialize(df)
    if not by:
        # Round-trip through a string to support any bucket type without time zone conversion.
        latest = df.agg(F.max(bucket).cast("string")).first()[0]
        return df.filter(F.col(bucket) < F.lit(latest).cast(df.schema[bucket].dataType))
    latest = df.groupBy(*by).agg(F.max(bucket).alias("_latest"))
    return (
        lookup_join(df, latest, by)
        .filter(F.col(bucket) < F.col("_latest"))
        .select(df.columns)
    )
