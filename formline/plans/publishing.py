"""Publish the built-in model's scores to the prediction log alongside those of other models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formline.evaluation import cuts, races
from formline.evaluation.predictions import (
    BY_MODEL,
    top_predictions_per_model,
    filter_valid_predictions,
)
from formline.features.matrix import split
from formline.features.runners import with_horse_name
from formline.models.boosting import BoostedModel
from formline.operators.checks import InputError
from formline.operators.running import with_row_number
from formline.sources.tables import SCHEMAS
from formline.sources.versions import new_version
from formline.workspace import materialize, map_concurrently, write_and_read

OWN_MODEL = "own_model"

_SECONDS_PER_DAY = 86_400
_LARGEST_ID = 2**63 - 1


def publish_scores(
    model: BoostedModel,
    matrix: DataFrame,
    entries: DataFrame,
    predictions: DataFrame,
    output: str,
    model_name: str,
) -> DataFrame:
    """Publish test split scores under ``model_name`` and return the logged rows with horse name and top-ten rank.

    Writes ``predictions.parquet``, replacing existing rows for that model, and builds ``top_predictions``,
    ``threshold_grid`` and ``race_metrics_by_segment`` from it. ``entries`` must be cleaned and materialized.
    """
    spark = matrix.sparkSession
    columns = StructType.fromDDL(SCHEMAS["predictions"]).names
    other_df = predictions.where(F.col("model_name") != model_name).select(*columns)
    new_df = _assign_unused_ids(
        _to_predictions(model.score(split(matrix, "test")), model_name), other_df
    )
    with new_version(spark, output) as path:
        log_df = write_and_read(
            other_df.unionByName(new_df.select(*columns)), f"{path}/predictions.parquet"
        )
        valid_df = filter_valid_predictions(log_df)
        race_metrics = races.compute_race_metrics(
            valid_df, BY_MODEL, races.pick_order("prediction_id")
        )
        reports = {
            "top_predictions": top_predictions_per_model(valid_df, entries),
            "threshold_grid": cuts.metrics_on_grid(valid_df, BY_MODEL),
            "race_metrics_by_segment": races.mean_by_segment(
                race_metrics, BY_MODEL, entries
            ),
        }
        top_df, *_ = map_concurrently(
            spark, lambda name: write_and_read(reports[name], f"{path}/{name}"), reports
        )
    logged = log_df.where(F.col("model_name") == model_name).join(
        new_df.select("prediction_id", "entry_id"), "prediction_id"
    )
    ranked = with_horse_name(logged, entries).join(
        top_df.select("prediction_id", "list_rank"), "prediction_id", "left"
    )
    return ranked.select("entry_id", *columns, "horse", "list_rank")


def _to_predictions(scored: DataFrame, model_name: str) -> DataFrame:
    midnight = F.timestamp_seconds(
        F.unix_date("race_date").cast("bigint") * _SECONDS_PER_DAY
    )
    enriched = scored.withColumns(
        {
            "model_name": F.lit(model_name),
            "scored_at": midnight,
            "outcome": F.col("label"),
        }
    )
    return materialize(
        enriched.select(
            "entry_id",
            *BY_MODEL,
            "race_id",
            "horse_no",
            "scored_at",
            "score",
            "outcome",
        )
    )


def _assign_unused_ids(new_df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Assign sequential ids above the maximum id in ``other_df``, or below its minimum if that would overflow."""
    row_count, (min_id, max_id) = (
        new_df.count(),
        other_df.agg(F.min("prediction_id"), F.max("prediction_id")).fillna(0).first(),
    )
    offset = max_id if max_id + row_count <= _LARGEST_ID else min_id - row_count - 1
    if offset < -_LARGEST_ID:
        raise InputError("the ids of the prediction log leave no room at either end")
    numbered = with_row_number(new_df, BY_MODEL, ["entry_id"], "prediction_id")
    return materialize(
        numbered.withColumn("prediction_id", F.col("prediction_id") + offset)
    )
