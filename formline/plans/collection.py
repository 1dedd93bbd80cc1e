"""Ingest crawler output into the results and odds tables, and write the crawl frontier."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.sources import odds, race_pages, yearly_csv
from formline.sources.entry_files import HEADERS, parse_cell
from formline.sources.keyed_table import KeyedTable
from formline.sources.tables import create_local_dataframe
from formline.sources.versions import has_version, new_version, publish
from formline.workspace import materialize, map_concurrently

# Number of odds table partitions, assigned by race id. A prime avoids skew, as race ids share a few suffix patterns.
ODDS_PARTITIONS = 31

_RESULT_COLUMNS = (
    "race_id",
    "row_no",
    "crawl_year",
    *race_pages.RUNNER_COLUMNS,
    "last_race_date",
    "days_since_last_race",
    "is_debut",
)


def results_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the results table written by ``collect_results``: CSV with a header, partitioned by crawl year."""
    return KeyedTable(
        spark, f"{output}/results", ["crawl_year"], "csv", partition_by=["crawl_year"]
    )


def failures_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of races for which ``collect_results`` found no usable page, with the failure reason."""
    return KeyedTable(spark, f"{output}/failed_pages", ["crawl_year"])


def materialize_latest_pages(
    pages_df: DataFrame, years: Sequence[int], *, for_entries: bool = False
) -> DataFrame:
    """Parse the pages crawled in ``years``, deduplicate to one per race and materialize the result for reuse."""
    parsed_df = race_pages.parse_pages(
        pages_df.where(F.col("crawl_year").isin(*years)), for_entries=for_entries
    )
    return materialize(race_pages.get_latest_pages(parsed_df))


def collect_results(
    pages_df: DataFrame, years: Sequence[int], output: str
) -> DataFrame:
    """Overwrite the stored results and ``failed_pages`` for the given years, and return those results."""
    spark = pages_df.sparkSession
    latest_df = materialize_latest_pages(pages_df, years)
    years_df = create_local_dataframe(
        spark, [(year,) for year in years], "crawl_year int"
    )
    failures_table(spark, output).update(
        race_pages.get_failed_pages(latest_df), years_df
    )
    results = results_table(spark, output)
    results.update(
        race_pages.with_previous_race(race_pages.result_rows(latest_df)).select(
            *_RESULT_COLUMNS
        ),
        years_df,
    )
    return results.read().where(F.col("crawl_year").isin(*years))


def export_entry_files(
    pages_df: DataFrame, years: Sequence[int], output: str
) -> DataFrame:
    """Overwrite the entry files and ``failed_pages`` for the given years, and return the rows with typed columns.

    Each year with runners gets a directory of Shift-JIS CSV files. ``entry_files.read_folder`` can read ``output``.
    """
    spark = pages_df.sparkSession
    latest_df = materialize_latest_pages(pages_df, years, for_entries=True)
    years_df = create_local_dataframe(
        spark, [(year,) for year in years], "crawl_year int"
    )
    failures_table(spark, output).update(
        race_pages.get_failed_pages(latest_df), years_df
    )
    entries_df = race_pages.extract_entry_cells(latest_df)
    years_with_entries = {
        row.file_year for row in entries_df.select("file_year").distinct().collect()
    }

    def overwrite_year(year: int) -> None:
        if year in years_with_entries or has_version(spark, f"{output}/{year}"):
            with new_version(spark, f"{output}/{year}") as path:
                if year in years_with_entries:
                    yearly_csv.write_entry_file_parts(
                        entries_df.where(F.col("file_year") == year), path
                    )

    with yearly_csv.allow_shift_jis(spark):
        map_concurrently(spark, overwrite_year, years)
    typed_columns = [
        parse_cell(name, F.col(name))
        for name in HEADERS
        if name not in ("race_id", "horse_no")
    ]
    return entries_df.select(
        "race_id", "row_no", "file_year", "horse_no", *typed_columns
    )


def collect_odds(snapshots_df: DataFrame, output: str) -> DataFrame:
    """Overwrite the odds of each race in ``snapshots_df`` with its latest snapshot, and return all stored odds."""
    latest_df = odds.get_latest_snapshots(snapshots_df).drop("collected_at")
    table = _odds_table(snapshots_df.sparkSession, output)
    table.update(
        odds.explode_odds(latest_df).withColumn(
            "race_group", F.pmod("race_id", F.lit(ODDS_PARTITIONS))
        ),
        snapshots_df,
    )
    return table.read().drop("race_group")


def read_race_odds(spark: SparkSession, output: str, race_id: int) -> DataFrame:
    """Read one race's odds as written by ``collect_odds``. Partition pruning limits the scan to one partition."""
    predicate = (F.col("race_group") == race_id % ODDS_PARTITIONS) & (
        F.col("race_id") == race_id
    )
    return _odds_table(spark, output).read().where(predicate).drop("race_group")


def write_frontier(pages_df: DataFrame, output: str) -> DataFrame:
    """Write the race ids that remain to be crawled, partitioned by crawl year."""
    return publish(
        race_pages.build_frontier(pages_df), output, "frontier", "crawl_year"
    )


def _odds_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output}/odds", ["race_id"], "csv", partition_by=["race_group"]
    )
