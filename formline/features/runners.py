"""Join other tables to the entries on the runner key: race ID and horse number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.operators.joins import lookup, semi_join
from formline.operators.ranking import get_latest_records

RUNNER_KEY = ("race_id", "horse_no")

# Placeholder for a missing horse name.
UNKNOWN_HORSE = "(不明)"


def get_latest_entries(entries: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate entries by runner key, keeping ``columns`` from the row with the highest ``entry_id``."""
    return get_latest_records(
        entries.dropna(subset=list(RUNNER_KEY)).select(
            *RUNNER_KEY, "entry_id", *columns
        ),
        RUNNER_KEY,
        ["entry_id"],
    )


def with_horse_name(runners: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``horse`` to a small DataFrame of runners."""
    horse_names = get_latest_entries(
        semi_join(entries, runners.select(*RUNNER_KEY)), "horse"
    ).drop("entry_id")
    return lookup(runners, horse_names, RUNNER_KEY).fillna(UNKNOWN_HORSE, "horse")


def with_entry(predictions: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each prediction to its runner's latest entry and flag whether the logged outcome matches the finish."""
    joined_df = lookup(
        predictions,
        get_latest_entries(entries, "horse", "race_date", "finish", "odds"),
        RUNNER_KEY,
    )
    outcome = F.col("outcome")
    return joined_df.withColumn(
        "outcome_agrees",
        F.when(outcome.isin(0, 1), (outcome == 1) == (F.col("finish") <= 3)),
    )


def reconcile(page_results: DataFrame, entries: DataFrame) -> DataFrame:
    """Compare each runner's finish and odds for races present in both the result pages and the entries."""
    matched_results = semi_join(page_results, entries.select("race_id"))
    matched_entries = semi_join(entries, page_results.select("race_id"))
    combined_df = matched_results.select(
        *RUNNER_KEY, "finish", "odds", "row_no"
    ).unionByName(
        matched_entries.select(*RUNNER_KEY, "finish", "odds", "entry_id"),
        allowMissingColumns=True,
    )
    latest_values = [
        F.max_by(column, order_by).alias(f"{source}_{column}")
        for source, order_by in (("page", "row_no"), ("entry", "entry_id"))
        for column in ("finish", "odds")
    ]
    match_state = (
        F.when(F.col("entry_finish").isNull(), "only_page")
        .when(F.col("page_finish").isNull(), "only_entry")
        .when(
            (F.col("page_finish") == F.col("entry_finish"))
            & (F.col("page_odds") == F.col("entry_odds")),
            "same",
        )
        .otherwise("differs")
    )
    return (
        combined_df.dropna(subset="horse_no")
        .groupBy(*RUNNER_KEY)
        .agg(*latest_values)
        .withColumn("match_state", match_state)
    )
