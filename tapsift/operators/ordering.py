"""Ranks, running totals and order statistics that avoid shuffling a whole group to one task."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from tapsift.workspace import materialize

_SLICE = "_slice"
_POSITION = "_position"
_GROUP = "_group"
_CARRY = "_carry"

# Spark merges the per-partition results of ``orderBy(...).limit(n)`` in one task.
_MAX_TAKE_ORDERED_ROWS = 5_000


@dataclass(frozen=True)
class OrderedRows:
    """Distributed window functions over arbitrarily large groups or a whole table.

    Rows are sorted into range partitions, called slices, and materialized to fix the slice
    boundaries. Each function runs as an ordinary window within a slice. Only a slice's last group
    can continue into the next slice, so only one carry value per slice has to be propagated.
    """

    _rows: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
    ) -> "OrderedRows":
        """Sort ``df`` within the ``by`` groups. Many ties in ``order_by`` cause partition skew."""
        sort_keys = [*by, *order_by]
        position_cols = {
            _SLICE: F.spark_partition_id(),
            _POSITION: F.monotonically_increasing_id(),
        }
        sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        rows = materialize(sorted_df.withColumns(position_cols))
        return cls(rows.withColumn(_GROUP, F.struct(*by) if by else F.lit(0)))

    def rows(self) -> DataFrame:
        """Return the rows with the columns added so far."""
        return self._rows.drop(_SLICE, _POSITION, _GROUP)

    def row_number(self, name: str) -> "OrderedRows":
        """Add a 1-based, 64-bit row number within each group."""
        counted = self.total_before(name, F.lit(1))._rows
        return replace(self, _rows=counted.withColumn(name, F.col(name) + 1))

    def total_before(self, name: str, value: Column) -> "OrderedRows":
        """Add the sum of ``value`` over the group's preceding rows; 0 for its first row."""
        slice_sum = F.sum(value).over(_preceding_rows_window())
        running_total = F.coalesce(slice_sum, F.lit(0)) + F.coalesce(_CARRY, F.lit(0))
        return self._add(
            name, running_total, F.coalesce(F.sum(value), F.lit(0)), operator.add
        )

    def max_before(self, name: str, value: Column) -> "OrderedRows":
        """Add the maximum ``value`` over the group's preceding rows; null if there is none."""
        running_max = F.greatest(F.max(value).over(_preceding_rows_window()), _CARRY)
        return self._add(name, running_max, F.max(value), _null_safe_max)

    def previous(self, name: str, value: Column) -> "OrderedRows":
        """Add the previous row's ``value``; null for the first row of the group."""
        is_first_row = F.row_number().over(_slice_window()) == 1
        lagged = F.when(is_first_row, F.col(_CARRY)).otherwise(
            F.lag(value).over(_slice_window())
        )
        return self._add(
            name, lagged, F.max_by(value, _POSITION), lambda _, current: current
        )

    def _add(
        self,
        name: str,
        result: Column,
        slice_agg: Column,
        merge: Callable[[Any, Any], Any],
    ) -> "OrderedRows":
        if len(self._rows.inputFiles()) > 1:
            carries = F.broadcast(self._carries(slice_agg, merge))
            joined = self._rows.join(carries, [_SLICE, _GROUP], "left")
        else:
            joined = self._rows.withColumn(_CARRY, F.lit(None))
        return replace(self, _rows=joined.withColumn(name, result).drop(_CARRY))

    def _carries(
        self, slice_agg: Column, merge: Callable[[Any, Any], Any]
    ) -> DataFrame:
        """Compute the value carried over from preceding slices, at most one row per slice."""
        tails = (
            self._rows.groupBy(_SLICE, _GROUP)
            .agg(slice_agg.alias(_CARRY), F.max(_POSITION).alias(_POSITION))
            .groupBy(_SLICE)
            .agg(F.max_by(F.struct(_GROUP, _CARRY), _POSITION).alias("tail"))
            .select(_SLICE, "tail.*")
        )
        collected = tails.toArrow().sort_by(_SLICE)
        carries = []
        for tail, next_tail in pairwise(collected.to_pylist()):
            if carries and carries[-1][_GROUP] == tail[_GROUP]:
                tail = {**tail, _CARRY: merge(carries[-1][_CARRY], tail[_CARRY])}
            carries.append({**tail, _SLICE: next_tail[_SLICE]})
        table = pa.Table.from_pylist(carries, collected.schema)
        return tails.sparkSession.createDataFrame(table, tails.schema)


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str = "place"
) -> DataFrame:
    """Add a 1-based row number over the whole table, sorted by ``order_by``."""
    return OrderedRows.of(df, order_by).row_number(name).rows()


def get_nth_row(df: DataFrame, order_by: Sequence[str], n: int, row_count: int) -> Row:
    """Return the ``order_by`` columns of the ``n``-th row (1-based) in ascending order.

    Rows near either end are found without a full sort. ``row_count`` is the number of input rows.
    """
    if not 1 <= n <= row_count:
        raise ValueError(f"there is no place {n} among {row_count} rows")
    keys = df.select(*order_by)
    n_from_end = row_count - n + 1
    if min(n, n_from_end) > _MAX_TAKE_ORDERED_ROWS:
        return (
            add_global_row_number(keys, order_by)
            .filter(F.col("place") == n)
            .drop("place")
            .first()
        )
    direction, position = (F.asc, n) if n <= n_from_end else (F.desc, n_from_end)
    return keys.orderBy(*map(direction, order_by)).offset(position - 1).first()


def top_k_per_group(
    df: DataFrame, order_by: Sequence[Column | str], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Keep each group's first ``k`` rows by ``order_by`` and add their row number as ``place``.

    For ``k`` up to 1,000, Spark limits every partition to ``k`` rows per group before the
    shuffle, so group size does not matter.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if by:
        row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        return df.withColumn("place", row_number).filter(F.col("place") <= k)
    # A limit produces a single partition, so the generated IDs are consecutive from 0.
    top_rows = df.orderBy(*order_by).limit(k).sortWithinPartitions(*order_by)
    return top_rows.withColumn(
        "place", (F.monotonically_increasing_id() + 1).cast("int")
    )


def _slice_window() -> WindowSpec:
    return Window.partitionBy(_SLICE, _GROUP).orderBy(_POSITION)


def _preceding_rows_window() -> WindowSpec:
    return _slice_window().rowsBetween(Window.unboundedPreceding, -1)


def _null_safe_max(left: Any, right: Any) -> Any:
    return max((value for value in (left, right) if value is not None), default=None)
