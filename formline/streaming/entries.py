"""Streaming jobs that process raw race entries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from formline.config import DEFAULT_CONFIG, FeatureConfig
from formline.features.cleaning import KEPT, clean_entries, with_drop_reason
from formline.features.history import horse_state
from formline.sources.tables import SCHEMAS, create_local_dataframe
from formline.streaming.base import StreamingJob


@dataclass(frozen=True)
class CleanEntriesJob(StreamingJob):
    """Appends each row exactly once: to ``entries``, partitioned by file year, or as is to ``dropped`` with a reason."""

    config: FeatureConfig = DEFAULT_CONFIG

    def read(self) -> DataFrame:
        # Use an explicit schema because the table has no files until the first valid row is written.
        schema = clean_entries(
            create_local_dataframe(self.spark, [], SCHEMAS["race_entries"])
        ).schema
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.output}/entries")
            .select(*schema.names)
        )

    def read_dropped(self) -> DataFrame:
        """Read the dropped rows, with their ``reason``."""
        return self.spark.read.schema(
            f"{SCHEMAS['race_entries']}, reason string"
        ).parquet(f"{self.output}/dropped")

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        valid_writer = clean_entries(stream, self.config).writeStream.partitionBy(
            "file_year"
        )
        dropped_writer = (
            with_drop_reason(stream, self.config)
            .where(F.col("reason") != KEPT)
            .writeStream
        )
        sinks = {"entries": valid_writer, "dropped": dropped_writer}
        return {
            name: sink.format("parquet").option("path", f"{self.output}/{name}")
            for name, sink in sinks.items()
        }


@dataclass(frozen=True)
class HorseStateJob(StreamingJob):
    """Maintains one history row per horse. State is a fixed-size aggregate, and only changed horses are upserted."""

    config: FeatureConfig = DEFAULT_CONFIG

    def read(self) -> DataFrame:
        return self._table("horses", "horse").read()

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        horses = horse_state(clean_entries(stream, self.config), self.config.bad_goings)
        return {
            "horses": horses.writeStream.outputMode("update").foreachBatch(self._store)
        }

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table("horses", "horse").update(batch_df)
