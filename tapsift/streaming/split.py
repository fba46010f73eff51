"""Write two tables in one pass over a micro-batch, since Spark rereads it for every action."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapsift.filesystem import Folder, TemporaryFolder
from tapsift.sources.commits import PendingCommit


class SplitOutput:
    """One output partition written by :func:`split`, readable through ``rows``."""

    def __init__(self, draft: PendingCommit, name: str, source_df: DataFrame):
        spark = source_df.sparkSession
        self._draft = draft
        self._name = name
        self._folder = Folder(spark, draft.path)
        self._folder.create(name)
        self.rows = spark.read.schema(source_df.schema).parquet(
            self._folder.child(name)
        )

    def keep_as(self, table_name: str) -> None:
        """Move the files into a table in the pending commit, keeping the schema even if empty."""
        if self._folder.has_data(self._name):
            self._folder.rename(self._name, table_name)
        else:
            self._draft.write(table_name, self.rows)


@contextmanager
def split(
    rows: DataFrame, condition: Column, draft: PendingCommit
) -> Iterator[list[SplitOutput]]:
    """Write ``rows`` partitioned by ``condition`` and yield the matching and remaining outputs.

    Outputs that are not saved with :meth:`SplitOutput.keep_as` are deleted on exit.
    ``rows`` must derive from a micro-batch, so that it uses the stream's cloned session.
    """
    spark = rows.sparkSession
    name = f"split-{uuid.uuid4().hex}"
    # Allow more concurrent writers than output partitions, or each task sorts its rows by side.
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", 3)
    folder = TemporaryFolder(spark, f"{draft.path}/{name}")
    try:
        tagged = rows.withColumn("side", F.when(condition, 0).otherwise(1))
        tagged.write.mode("append").partitionBy("side").parquet(folder.path)
        yield [SplitOutput(draft, f"{name}/side={side}", rows) for side in (0, 1)]
    finally:
        folder.remove()
