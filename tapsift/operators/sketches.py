"""A mergeable, bounded-size entropy sketch implemented with built-in Spark aggregates.

Values are hashed into a fixed number of cells. Total entropy is the entropy across cells, computed
exactly from their counts, plus the weighted mean entropy within cells. To estimate the latter, each
cell sums a few maximally skewed stable variates that depend only on the value (Clifford and Cosma,
"A Simple Sketching Algorithm for Entropy Estimation over Streaming Data", AISTATS 2013). Per-cell
estimates are noisy, but their errors are independent and average out: the standard error stays
near or below 0.05 regardless of cardinality.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapsift.functions.statistics import sum_columns, clip_to_non_negative

NUM_CELLS = 4_096

_PROJECTIONS = [f"projection_{index}" for index in range(10)]
# The published bias of the log-mean estimator for ten projections.
_LOG_MEAN_BIAS = 0.1617
# A cell with over 32 times the mean count is assumed to be dominated by a heavy hitter.
_DOMINATED_CELL_MIN_SHARE = 32 / NUM_CELLS
# Counts of additional hash bits detect the rare collision of two heavy hitters in one cell: some
# bit then has a larger minority share than the cell's infrequent values could account for.
_BIT_COUNTS = [f"bit_{index}" for index in range(8)]
_SECOND_VALUE_MIN_SHARE = 1 / 16


def value_hash(value: Column) -> Column:
    """Return a 64-bit hash that treats null and the empty string as distinct, ordinary values."""
    return F.xxhash64(value.isNull(), value)


def entropy_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Sketch the distribution of ``value_col`` in at most :data:`NUM_CELLS` rows per group."""
    hashed = df.select(*keys, value_hash(F.col(value_col)).alias("hash"))
    row_sketches = hashed.select(
        *keys,
        F.pmod("hash", F.lit(NUM_CELLS)).cast("short").alias("cell"),
        F.lit(1).alias("n"),
        F.col("hash").alias("lowest_hash"),
        F.col("hash").alias("highest_hash"),
        *(
            _stable_variate(F.col("hash"), seed).alias(name)
            for seed, name in enumerate(_PROJECTIONS)
        ),
        *(
            F.getbit("hash", F.lit(63 - bit)).alias(name)
            for bit, name in enumerate(_BIT_COUNTS)
        ),
    )
    return merge_entropy_sketches(row_sketches, keys)


def merge_entropy_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` into one sketch per group."""
    return sketches.groupBy(*keys, "cell").agg(
        F.sum("n").alias("n"),
        F.min("lowest_hash").alias("lowest_hash"),
        F.max("highest_hash").alias("highest_hash"),
        *(F.sum(name).alias(name) for name in (*_PROJECTIONS, *_BIT_COUNTS)),
    )


def estimate_entropy(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each sketch's exact ``row_count`` and its ``entropy_estimate``.

    The estimate is clipped to ``[0, ln(row_count)]``.
    """
    n, share = F.col("n"), F.col("share")
    has_multiple_values = F.col("lowest_hash") != F.col("highest_hash")
    is_dominated = share > _DOMINATED_CELL_MIN_SHARE

    # A dominated cell has too much weight to use its noisy estimate. Model it as one or two heavy
    # hitters plus, if it has multiple values, the infrequent values of an average regular cell.
    def sum_if(condition: Column, term: Column) -> Column:
        return F.sum(F.when(condition, term).otherwise(0.0))

    cell_entropy = F.when(has_multiple_values, _estimate_cell_entropy()).otherwise(0.0)
    num_regular_cells = NUM_CELLS - F.count_if(is_dominated)
    regular_entropy = sum_if(~is_dominated, share * (cell_entropy - F.log(share)))
    mean_regular_share = sum_if(~is_dominated, share) / num_regular_cells
    estimate = (
        regular_entropy
        * (1 + F.count_if(is_dominated & has_multiple_values) / num_regular_cells)
        + sum_if(is_dominated, share * (_two_value_entropy() - F.log(share)))
        + sum_if(is_dominated & has_multiple_values, 1 + F.log(share))
        * mean_regular_share
    )
    return (
        sketches.withColumn("share", n / F.sum(n).over(Window.partitionBy(*keys)))
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("row_count"),
            F.least(clip_to_non_negative(estimate), F.log(F.sum(n))).alias(
                "entropy_estimate"
            ),
        )
    )


def _estimate_cell_entropy() -> Column:
    """Return an unbiased estimate of within-cell entropy, with a standard error of 0.6."""
    means = [F.col(name) / F.col("n") for name in _PROJECTIONS]
    max_mean = F.greatest(*means)
    log_mean = max_mean + F.log(
        sum_columns(F.exp(mean - max_mean) for mean in means) / len(means)
    )
    return -log_mean - _LOG_MEAN_BIAS


def _two_value_entropy() -> Column:
    """Return the binary entropy of a cell's two heavy hitters, or 0 if it has only one."""
    n = F.col("n")
    minor_share = (
        F.greatest(*(F.least(name, n - F.col(name)) for name in _BIT_COUNTS)) / n
    )
    entropy = -minor_share * F.log(minor_share) - (1 - minor_share) * F.log(
        1 - minor_share
    )
    return F.when(minor_share > _SECOND_VALUE_MIN_SHARE, entropy).otherwise(0.0)


def _stable_variate(hash_col: Column, seed: int) -> Column:
    """Derive a maximally skewed stable variate from the hash and seed.

    The distribution of its weighted mean over distinct values is shifted down by their entropy.
    """
    angle = math.pi * _uniform_variate(hash_col, 2 * seed)
    exponential = -F.log(_uniform_variate(hash_col, 2 * seed + 1))
    return angle / F.tan(angle) + F.log(exponential * F.sin(angle) / angle)


def _uniform_variate(hash_col: Column, seed: int) -> Column:
    """Derive a deterministic uniform variate in the open interval (0, 1) from the hash and seed."""
    return (F.shiftrightunsigned(F.xxhash64(hash_col, F.lit(seed)), 12) + 0.5) / float(
        2**52
    )
