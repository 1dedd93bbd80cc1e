"""Queries on crawled race pages and odds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.config import DEFAULT_CONFIG, FeatureConfig
from formline.features.runners import reconcile
from formline.plans import collection
from formline.queries import inputs
from formline.sources import odds, race_pages
from formline.sources.tables import read_table


def collect_race_results(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the runners from each race's latest page to yearly CSV files, with rest days and a debut flag."""
    pages = read_table(spark, data_dir, "race_pages")
    return collection.collect_results(
        pages, config.years, inputs.resolve_output_folder(spark, output)
    )


def pages_to_entry_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Export the runners from each race's latest page as yearly entry files in the loader's input format."""
    pages = read_table(spark, data_dir, "race_pages")
    return collection.export_entry_files(
        pages, config.years, inputs.resolve_output_folder(spark, output)
    )


def collect_win_odds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest win odds for each race, one CSV row per horse number."""
    return collection.collect_odds(
        read_table(spark, data_dir, "odds_snapshots"),
        inputs.resolve_output_folder(spark, output),
    )


def page_result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per runner in each fetched page's result table."""
    runners = race_pages.result_rows(_read_parsed_fetches(spark, data_dir))
    return runners.select("fetch_id", "row_no", "race_id", *race_pages.RUNNER_COLUMNS)


def page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of runners parsed from each fetch, or the reason there were none."""
    row_count = F.size("runners").cast("bigint").alias("result_rows")
    return _read_parsed_fetches(spark, data_dir).select(
        "fetch_id", "race_id", "page_state", row_count, "first_bad_row"
    )


def crawl_frontier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write, per year, the race ids that the crawler has neither found nor ruled out."""
    return collection.write_frontier(
        read_table(spark, data_dir, "race_pages"),
        inputs.resolve_output_folder(spark, output),
    )


def reconcile_results(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Reconcile each runner's finish position and odds between result pages and entry files."""
    pages = collection.materialize_latest_pages(
        read_table(spark, data_dir, "race_pages"), config.years
    )
    return reconcile(
        race_pages.result_rows(pages), inputs.entries(spark, data_dir, config)
    )


def odds_at_prediction_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prediction to the odds as of the time it was made."""
    predictions, snapshots = (
        read_table(spark, data_dir, name) for name in ("predictions", "odds_snapshots")
    )
    return odds.join_odds_as_of_prediction(predictions, snapshots)


def _read_parsed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return race_pages.deduplicate_fetches(
        race_pages.parse_pages(read_table(spark, data_dir, "race_pages"))
    )
