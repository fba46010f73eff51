"""Rank buckets by anomaly ``score``. On ties, the later bucket ranks higher."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapsift.functions.statistics import comparable
from tapsift.operators.ordering import add_global_row_number, top_k_per_group

DEFAULT_TOP_K = 5


def anomaly_sort_order(bucket_col: str = "bucket_start") -> list[Column]:
    """Return the sort order for all anomaly rankings: score, then bucket, both descending."""
    return [comparable(F.col("score")).desc(), F.col(bucket_col).desc()]


def sort_by_score(df: DataFrame, bucket_col: str = "bucket_start") -> DataFrame:
    """Sort all buckets from the least to the most anomalous."""
    return df.orderBy(comparable(F.col("score")), bucket_col)


def rank_by_score(df: DataFrame, bucket_col: str = "bucket_start") -> DataFrame:
    """Add each bucket's rank as ``place``, where 1 is the most anomalous."""
    return add_global_row_number(df, anomaly_sort_order(bucket_col))


def top_anomalies(
    df: DataFrame,
    k: int = DEFAULT_TOP_K,
    bucket_col: str = "bucket_start",
    by: Sequence[str] = (),
) -> DataFrame:
    """Keep each group's ``k`` highest-scoring buckets and add their rank as ``place``.

    No minimum score is applied.
    """
    return top_k_per_group(df, anomaly_sort_order(bucket_col), k, by)
