"""Streaming job that monitors logged predictions."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from formline.evaluation.predictions import daily_metrics
from formline.sources.keyed_table import KeyedTable
from formline.streaming.base import StreamingJob


class DailyMetricsJob(StreamingJob):
    """Maintains daily volume, calibration and row-level metrics per model. Late rows update their event date."""

    def read(self) -> DataFrame:
        return self._days().read()

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "days": daily_metrics(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._store)
        }

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._days().update(batch_df)

    def _days(self) -> KeyedTable:
        return self._table("days", "model_name", "score_day")
