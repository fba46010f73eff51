"""Readers for the corpus Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, whose columns are listed in ``DOCUMENT_COLUMNS``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``labels``: ``quality`` and ``toxic`` (0 or 1) for a subset of ``doc_id`` values."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``embeddings``: ``vec_id``, an ``embedding`` array and a ``label``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")
