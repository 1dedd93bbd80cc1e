"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from formline.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class StreamingJob(ABC):
    """Base class for jobs that maintain tables under ``output``. Restart with the same folder to resume."""

    spark: SparkSession
    output: str

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the main table as of the last completed micro-batch."""

    @abstractmethod
    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by sink name."""

    def start(
        self, stream: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries, triggering every ``interval`` (e.g. ``"1 minute"``) or with ``availableNow`` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return [
            writer.option("checkpointLocation", f"{self.output}/checkpoints/{name}")
            .trigger(**trigger)
            .start()
            for name, writer in self._writers(stream).items()
        ]

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, and return the main table."""
        queries = self.start(stream)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def _table(self, name: str, *keys: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.output}/{name}", keys)


@contextmanager
def cached(batch: DataFrame, key: str) -> Iterator[DataFrame]:
    """Cache a micro-batch for reuse across multiple writes. Lost blocks are recomputed from the streaming state."""
    # Spark 4.1 fails to cache a batch that still carries its aggregation's sort order; repartitioning clears it.
    cached_df = batch.repartition(key).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()
