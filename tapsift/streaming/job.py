"""Shared lifecycle for streaming jobs: start, catch up, finalise and read results."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tapsift.errors import DataNotFoundError
from tapsift.filesystem import Folder
from tapsift.sources.replay import Replay
from tapsift.workspace import scratch_scope

_FINISHED = "_FINISHED"


class StreamJob(ABC):
    """A streaming query that stores its checkpoint, state and results under one ``destination``.

    Spark may replay the last micro-batch after a restart. Every write is therefore an atomic commit
    keyed by batch ID, so a job restarted on the same destination neither loses nor duplicates
    rows.
    """

    result_schema: StructType | str
    output_mode = "append"

    def __init__(self, spark: SparkSession, destination: str):
        self.spark = spark
        self.folder = Folder(spark, destination)
        self.checkpoint = self.folder.child("checkpoint")

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start with a trigger ``interval`` such as ``"1 minute"``, or ``availableNow`` if unset."""
        if self.folder.exists(_FINISHED):
            raise RuntimeError(
                f"the input of {self.folder.path} has been declared complete"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self._prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(self._run_batch)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(stream_df).awaitTermination()

    def finish(self, stream_df: DataFrame) -> DataFrame:
        """Catch up, mark the input complete, flush buffered output and return the results."""
        if not self.folder.exists(_FINISHED):
            self.catch_up(stream_df)
            self.folder.write_text(_FINISHED, "")
        with scratch_scope(self.spark):
            self._flush()
        return self.results()

    def reprocess(self, replay: Replay) -> DataFrame:
        """Process each delivery of an archived table in order and return the final results."""
        while replay.deliver_next():
            self.catch_up(replay.feed)
        return self.finish(replay.feed)

    def results(self) -> DataFrame:
        """Return all results committed so far, with schema ``result_schema``."""
        try:
            return self._read_results()
        except DataNotFoundError:
            return self.spark.createDataFrame([], self.result_schema)

    @abstractmethod
    def _read_results(self) -> DataFrame:
        """Read the committed result tables."""

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Must be idempotent, because Spark may replay the batch."""

    def _flush(self) -> None:
        """Emit any output still awaiting more input, exactly once. Most jobs buffer nothing."""

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self._write_batch(batch_df, batch_id)


def materialise_batch(batch_df: DataFrame) -> None:
    """Evaluate a batch with a no-op write. Spark only saves its state when its rows are consumed."""
    batch_df.write.format("noop").mode("append").save()
