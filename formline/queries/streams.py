"""Streaming queries. Each processes the available data and resumes when rerun with the same output folder."""

from pyspark.sql import DataFrame, SparkSession

from formline.config import DEFAULT_CONFIG, FeatureConfig
from formline.models.boosting import BASE_SETTINGS, BoostingSettings
from formline.queries import inputs
from formline.sources.tables import stream_table
from formline.streaming.cards import CardScoresJob
from formline.streaming.collection import OddsBoardJob, RaceResultsJob
from formline.streaming.entries import CleanEntriesJob, HorseStateJob
from formline.streaming.monitoring import DailyMetricsJob


def stream_entries_clean(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Append each new raw entry to either the clean table or the dropped-entries table."""
    job = CleanEntriesJob(spark, inputs.resolve_output_folder(spark, output), config)
    return job.catch_up(stream_table(spark, data_dir, "race_entries"))


def stream_horse_state(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Update each horse's history with new results."""
    job = HorseStateJob(spark, inputs.resolve_output_folder(spark, output), config)
    return job.catch_up(stream_table(spark, data_dir, "race_entries"))


def stream_race_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replace a race's results when a newer page arrives."""
    job = RaceResultsJob(spark, inputs.resolve_output_folder(spark, output))
    return job.catch_up(stream_table(spark, data_dir, "race_pages"))


def stream_latest_odds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the latest win odds from new snapshots."""
    job = OddsBoardJob(spark, inputs.resolve_output_folder(spark, output))
    return job.catch_up(stream_table(spark, data_dir, "odds_snapshots"))


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each model's daily metrics with newly logged predictions."""
    job = DailyMetricsJob(spark, inputs.resolve_output_folder(spark, output))
    return job.catch_up(stream_table(spark, data_dir, "predictions"))


def stream_card_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
    settings: BoostingSettings = BASE_SETTINGS,
) -> DataFrame:
    """Score newly declared runners and rescore their races. The model is fitted and saved on the first run."""
    job = CardScoresJob(spark, inputs.resolve_output_folder(spark, output))
    job.prepare(inputs.raw_entries(spark, data_dir), config, settings)
    return job.catch_up(stream_table(spark, data_dir, "race_cards"))
