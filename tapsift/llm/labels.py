"""Helpers for preparing training labels and selecting holdout folds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether ``crc32(doc_id as string) % num_folds`` equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one binary ``label`` (0 or 1) per ``doc_id``.

    Rows with a null id or a non-binary label are dropped, as are documents with conflicting labels.
    """
    value = F.col(label_col).cast("double")
    return (
        labels.filter(F.col("doc_id").isNotNull() & value.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(value).alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
