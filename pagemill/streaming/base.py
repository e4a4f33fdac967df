"""Base class for streaming jobs over incoming result pages."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagemill.sinks.change_log import ChangeLog
from pagemill.sinks.reports import write_batch
from pagemill.workspace import scratch_scope


class PageStreamJob(ABC):
    """A streaming job that keeps its checkpoint and all its tables under one directory.

    A new instance on the same directory resumes from the checkpoint. Pages can arrive days late and
    duplicates at any time, so no job sets a watermark: it would silently drop such rows. Unbounded
    state does not belong in the executors, so each job persists all of its state in its tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, pages: DataFrame) -> DataFrame:
        """Transform the input stream before its micro-batches are passed to `apply`."""
        return pages

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the output tables from a micro-batch. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, pages: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` like `1 minute`, or `availableNow` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(pages)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._apply_and_tidy)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, pages: DataFrame) -> DataFrame:
        """Process all available pages, stop, and return the result."""
        self.start(pages).awaitTermination()
        return self.result()

    def _apply_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch, batch_id)

    def _publish(self, name: str, df: DataFrame, batch_id: int) -> None:
        write_batch(df, f"{self.folder}/{name}", batch_id)

    def _table(
        self, name: str, schema: str, keys: Sequence[str], bucket: Column
    ) -> ChangeLog:
        return ChangeLog(
            self.spark, f"{self.folder}/{name}", schema, tuple(keys), bucket
        )
