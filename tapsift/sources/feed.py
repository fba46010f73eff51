"""Streaming source for the collector's feed: Parquet packet files in ``loaded_at`` order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tapsift.sources.tables import PACKET_SCHEMA

# By default, Spark ignores files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "3650000d"


def follow_packets(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path``, oldest first, using the declared packet schema."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(PACKET_SCHEMA)
        .parquet(path)
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that discovers new files recursively, regardless of file age."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
