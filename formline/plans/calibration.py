"""Save each forecaster's calibration maps and apply them to scores for upcoming races."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.evaluation.curves import count_labels_by_score
from formline.evaluation.predictions import BY_MODEL, has_valid_score
from formline.models.calibration import ScoreMaps
from formline.models.isotonic import fit_isotonic, with_isotonic_score
from formline.models.sigmoid import fit_sigmoid
from formline.sources.versions import get_latest_version_path, publish
from formline.workspace import materialize

_ISOTONIC_MAPS = "isotonic_maps"
_SIGMOID_MAPS = "sigmoid_maps"


def write_isotonic_maps(scored_df: DataFrame, output: str) -> DataFrame:
    """Fit and write ``isotonic_maps``, and return the calibrated value and row count for each training score."""
    counts_df = materialize(count_labels_by_score(scored_df, BY_MODEL))
    steps_df = publish(fit_isotonic(counts_df, BY_MODEL), output, _ISOTONIC_MAPS)
    scores_df = counts_df.select(
        *BY_MODEL, "score", (F.col("positives") + F.col("negatives")).alias("row_count")
    )
    return with_isotonic_score(scores_df, steps_df, BY_MODEL).withColumnRenamed(
        "isotonic_score", "calibrated"
    )


def write_sigmoid_maps(scored_df: DataFrame, output: str) -> DataFrame:
    """Fit and write ``sigmoid_maps``, one row per forecaster."""
    return publish(
        fit_sigmoid(materialize(count_labels_by_score(scored_df, BY_MODEL)), BY_MODEL),
        output,
        _SIGMOID_MAPS,
    )


def load_maps(
    spark: SparkSession, isotonic_output: str, sigmoid_output: str
) -> ScoreMaps:
    """Load the latest maps written by ``write_isotonic_maps`` and ``write_sigmoid_maps``."""
    isotonic_df = spark.read.parquet(
        f"{get_latest_version_path(spark, isotonic_output)}/{_ISOTONIC_MAPS}"
    )
    sigmoid_df = spark.read.parquet(
        f"{get_latest_version_path(spark, sigmoid_output)}/{_SIGMOID_MAPS}"
    )
    return ScoreMaps(BY_MODEL, isotonic_df, sigmoid_df)


def write_pending_scores(
    predictions_df: DataFrame, maps: ScoreMaps, output: str
) -> DataFrame:
    """Write isotonic and sigmoid ``scores`` for predictions with no outcome. Forecasters without maps get nulls."""
    pending_df = predictions_df.where(has_valid_score() & F.col("outcome").isNull())
    scores_df = pending_df.select(
        "prediction_id", *BY_MODEL, "race_id", "horse_no", "score"
    )
    return publish(maps.apply(scores_df, "prediction_id"), output, "scores")
