"""Filtering, ranking and daily metrics for the forecasters' prediction log."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.evaluation.races import pick_order
from formline.features.runners import with_horse_name
from formline.functions.metrics import DEFAULT_THRESHOLD, confusion_counts, row_metrics
from formline.functions.times import utc_date
from formline.operators.checks import require_columns
from formline.operators.ranking import top_k

BY_MODEL = ("model_name",)


def has_valid_score() -> Column:
    """Check that the score is in [0, 1]. NaN is invalid."""
    return F.col("score").between(0, 1)


@cache
def is_usable() -> Column:
    """Check that the prediction has a valid score and a settled outcome (not void or pending)."""
    return has_valid_score() & F.col("outcome").isin(0, 1)


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Return valid, settled predictions with their outcome as ``label``. Repeated runners are not deduplicated."""
    require_columns(predictions, ("model_name", "score", "outcome"), "predictions")
    return predictions.where(is_usable()).withColumn("label", F.col("outcome"))


def first_picks(predictions: DataFrame, k: int) -> DataFrame:
    """Return each forecaster's top ``k`` predictions per race, settled or not, ranked by ``pick_rank``."""
    scored = predictions.where(has_valid_score() & F.col("race_id").isNotNull())
    return top_k(
        scored, [*BY_MODEL, "race_id"], pick_order("prediction_id"), k, "pick_rank"
    )


def top_predictions_per_model(
    valid_df: DataFrame, entries: DataFrame, k: int = 10
) -> DataFrame:
    """Return each forecaster's top ``k`` predictions by score, with ``list_rank``, horse name and outcome."""
    ranked = with_horse_name(
        top_k(valid_df, BY_MODEL, [F.desc("score"), "prediction_id"], k, "list_rank"),
        entries,
    )
    return ranked.select(
        *BY_MODEL,
        "list_rank",
        "prediction_id",
        "race_id",
        "horse_no",
        "horse",
        "score",
        "outcome",
    )


def daily_metrics(predictions: DataFrame) -> DataFrame:
    """Compute volume, calibration and row metrics per forecaster and UTC day. Supports streaming DataFrames."""
    score = F.when(is_usable(), F.col("score"))
    label = F.when(is_usable(), F.col("outcome"))
    daily_stats = predictions.groupBy(
        *BY_MODEL, utc_date(F.col("scored_at")).alias("score_day")
    ).agg(
        F.count("*").alias("row_count"),
        F.count(label).alias("usable_rows"),
        F.avg(score).alias("mean_score"),
        F.avg(label).alias("observed_rate"),
        *confusion_counts(score > DEFAULT_THRESHOLD, label),
    )
    return daily_stats.withColumns(row_metrics()).drop(
        "tp", "fp", "fn", "tn", "accuracy"
    )
