"""Snapshots of a race's win odds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.functions.text import finite
from formline.operators.joins import as_of_join
from formline.operators.ranking import get_latest_records


def get_latest_snapshots(snapshots: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each race's latest snapshot, plus ``aggregates`` over all its snapshots. Supports streaming DataFrames."""
    return get_latest_records(
        snapshots, ["race_id"], ["collected_at", "snapshot_id"], *aggregates
    )


def explode_odds(snapshots: DataFrame) -> DataFrame:
    """Explode prices into one row per snapshot and horse number, keeping the last price for duplicate numbers."""
    other_columns = [
        name for name in snapshots.columns if name not in ("race_id", "prices")
    ]
    prices = snapshots.select(
        "race_id", *other_columns, F.posexplode("prices").alias("position", "price")
    )
    return (
        prices.where(F.col("price.horse_no").isNotNull())
        .groupBy("race_id", F.col("price.horse_no").alias("horse_no"), *other_columns)
        .agg(F.max_by("price.win_odds", "position").alias("win_odds"))
        .select("race_id", "horse_no", "win_odds", *other_columns)
    )


def join_odds_as_of_prediction(
    predictions: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Join the runner's odds from the latest snapshot at or before each prediction, to avoid data leakage."""
    joined = as_of_join(
        predictions.select("prediction_id", "race_id", "horse_no", "scored_at"),
        snapshots,
        ["race_id"],
        points=("scored_at", "collected_at"),
        row_ids=("prediction_id", "snapshot_id"),
    )
    runner_prices = F.filter(
        "prices", lambda price: price["horse_no"] == F.col("horse_no")
    )
    win_odds = F.try_element_at(runner_prices, F.lit(-1))["win_odds"]
    prediction_odds = joined.select(
        "prediction_id", "snapshot_id", win_odds.alias("win_odds")
    )
    return prediction_odds.withColumn("log_odds", F.log(finite(F.col("win_odds"))))
