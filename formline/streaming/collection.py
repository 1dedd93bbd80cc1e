"""Crawler streaming jobs. State tracks each race's latest page or snapshot, so stale data never overwrites it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from formline.sources import odds, race_pages
from formline.streaming.base import StreamingJob, cached


class RaceResultsJob(StreamingJob):
    """Maintains ``results`` from each race's latest page, and records races whose page failed in ``failed_pages``.

    State holds only that page's precedence key. Runners bypass the state store, and stale pages are never written.
    """

    def read(self) -> DataFrame:
        return self._table("results", "race_id").read()

    def read_failures(self) -> DataFrame:
        """Read the races that have no results because their current page failed, with the failure reason."""
        return self._table("failed_pages", "race_id").read()

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        max_precedence = stream.groupBy("race_id").agg(
            F.max(race_pages.fetch_precedence()).alias("leader")
        )
        combined = race_pages.parse_pages(stream).unionByName(
            max_precedence, allowMissingColumns=True
        )
        return {
            "results": combined.writeStream.outputMode("update").foreachBatch(
                self._store
            )
        }

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_in_batch = race_pages.get_latest_pages(
            batch_df, F.max("leader").alias("to_match")
        )
        with cached(
            latest_in_batch.where(race_pages.page_precedence() == F.col("to_match")),
            "race_id",
        ) as pages:
            results = race_pages.result_rows(pages).select(
                "race_id", "row_no", "fetch_id", *race_pages.RUNNER_COLUMNS
            )
            self._table("results", "race_id").update(results, replacing=pages)
            self._table("failed_pages", "race_id").update(
                race_pages.get_failed_pages(pages), replacing=pages
            )


class OddsBoardJob(StreamingJob):
    """Maintains each race's latest odds in ``board``. Snapshots are deduplicated by id across micro-batches."""

    def read(self) -> DataFrame:
        return self._table("board", "race_id").read()

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        latest = odds.get_latest_snapshots(
            stream.dropDuplicates(["snapshot_id"]), F.count("*").alias("snapshot_count")
        )
        return {
            "board": latest.writeStream.outputMode("update").foreachBatch(self._store)
        }

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df, "race_id") as snapshots:
            self._table("board", "race_id").update(
                odds.explode_odds(snapshots), replacing=snapshots
            )
