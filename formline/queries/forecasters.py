"""Queries that evaluate and calibrate each model's logged predictions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.config import DEFAULT_CONFIG, FeatureConfig
from formline.evaluation import curves, cuts, races
from formline.evaluation.betting import monthly_win_returns
from formline.evaluation.head_to_head import compare_models, compare_with_champion
from formline.evaluation.predictions import (
    BY_MODEL,
    first_picks,
    top_predictions_per_model,
)
from formline.features import runners
from formline.functions.metrics import ROW_METRICS
from formline.models.calibration import ScoreMaps, compare_calibrations
from formline.plans import calibration
from formline.queries import inputs
from formline.sources.tables import read_table


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and row-level metrics, where a score above 0.5 predicts a place."""
    return cuts.metrics_at_cut(
        inputs.read_scored_predictions(spark, data_dir), BY_MODEL
    )


def threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's row-level metrics on a grid of thresholds from 0.05 to 0.95."""
    return cuts.metrics_on_grid(
        inputs.read_scored_predictions(spark, data_dir), BY_MODEL
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's mean score with the observed positive rate in ten score bins."""
    return cuts.calibration_table(
        inputs.read_scored_predictions(spark, data_dir), BY_MODEL
    )


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point on each model's precision-recall and ROC curves."""
    return curves.compute_curve_points(
        inputs.read_scored_predictions(spark, data_dir), BY_MODEL
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximizes each model's F1, with the row-level metrics at that threshold."""
    thresholds = curves.find_best_threshold(
        inputs.read_scored_predictions(spark, data_dir), BY_MODEL
    )
    return thresholds.select(*BY_MODEL, "best_threshold", *ROW_METRICS)


def approx_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a histogram to find a threshold whose F1 is within 0.002 of each model's best."""
    thresholds = curves.near_best_cut(
        inputs.read_scored_predictions(spark, data_dir), BY_MODEL
    )
    return thresholds.select(
        *BY_MODEL, "row_count", F.col("best_threshold").alias("threshold"), "f1_score"
    )


def held_out_threshold(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each model's row-level metrics from July of the test year on, at a threshold tuned on earlier data."""
    return cuts.metrics_at_earlier_best_cut(
        *_split_at_midyear(spark, data_dir, config), BY_MODEL
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC, average precision and log loss."""
    return curves.compute_threshold_free_metrics(
        inputs.read_scored_predictions(spark, data_dir), BY_MODEL
    )


def race_metrics_per_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, hit and NDCG at k=3 for each model and race."""
    column_renames = {name: f"{name}_at_3" for name in ("precision", "recall", "ndcg")}
    return (
        _compute_race_metrics(spark, data_dir)
        .drop("k")
        .withColumnsRenamed(column_renames)
    )


def race_metrics_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each model's per-race metrics at k=1, 3 and 5."""
    return races.average_race_metrics(
        _compute_race_metrics(spark, data_dir, (1, 3, 5)), [*BY_MODEL, "k"], at="k"
    )


def race_metrics_by_segment(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Average each model's per-race metrics by surface, going, class and distance."""
    return races.mean_by_segment(
        _compute_race_metrics(spark, data_dir),
        BY_MODEL,
        inputs.entries(spark, data_dir, config),
    )


def market_baseline_metrics(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute yearly per-race metrics for picking the three favourites, the baseline a model has to beat."""
    return races.evaluate_market_baseline(inputs.entries(spark, data_dir, config))


def model_pair_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models pairwise on their shared races, including the standard error of the difference."""
    return compare_models(_compute_race_metrics(spark, data_dir))


def champion_comparison(
    spark: SparkSession, data_dir: str, champion: str | None = None
) -> DataFrame:
    """Compare each model with ``champion`` on shared races. Defaults to the model that scored the most races."""
    return compare_with_champion(_compute_race_metrics(spark, data_dir), champion)


def win_bet_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly returns of a one-unit win bet on each model's top pick in every race."""
    picks = first_picks(read_table(spark, data_dir, "predictions"), 1)
    return monthly_win_returns(picks, inputs.raw_entries(spark, data_dir))


def top_picks_per_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's three highest-scored runners per race, including races not yet run."""
    picks = first_picks(read_table(spark, data_dir, "predictions"), races.DEFAULT_TOP_K)
    return picks.select(
        *BY_MODEL, "race_id", "pick_rank", "prediction_id", "horse_no", "score"
    )


def top_predictions(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each model's ten highest-scored predictions, with the horse and the outcome."""
    return top_predictions_per_model(
        inputs.read_scored_predictions(spark, data_dir),
        inputs.entries(spark, data_dir, config),
    )


def predictions_with_entries(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Join each prediction to its runner's entry and flag whether the logged outcome matches the finish."""
    joined = runners.with_entry(
        read_table(spark, data_dir, "predictions"),
        inputs.entries(spark, data_dir, config),
    )
    columns = (
        "prediction_id",
        *BY_MODEL,
        "entry_id",
        "horse",
        "race_date",
        "finish",
        "odds",
        "outcome_agrees",
    )
    return joined.select(*columns)


def isotonic_calibration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each model's isotonic calibration map and return its value at every logged score."""
    scored = inputs.read_scored_predictions(spark, data_dir)
    return calibration.write_isotonic_maps(
        scored, inputs.resolve_output_folder(spark, output)
    )


def sigmoid_calibration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the intercept and slope of each model's sigmoid calibration map."""
    scored = inputs.read_scored_predictions(spark, data_dir)
    return calibration.write_sigmoid_maps(
        scored, inputs.resolve_output_folder(spark, output)
    )


def calibrate_pending_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    map_dirs: tuple[str, str] | None = None,
) -> DataFrame:
    """Write calibrated probabilities for the predictions that have no outcome yet.

    ``map_dirs`` are the output folders of ``isotonic_calibration`` and ``sigmoid_calibration``. If omitted, both
    maps are fitted on the predictions with known outcomes.
    """
    if map_dirs:
        maps = calibration.load_maps(spark, *map_dirs)
    else:
        maps = ScoreMaps.fit(inputs.read_scored_predictions(spark, data_dir), BY_MODEL)
    predictions = read_table(spark, data_dir, "predictions")
    return calibration.write_pending_scores(
        predictions, maps, inputs.resolve_output_folder(spark, output)
    )


def calibration_comparison(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare raw, isotonic and sigmoid scores from July of the test year on, using maps fitted on earlier data."""
    return compare_calibrations(*_split_at_midyear(spark, data_dir, config), BY_MODEL)


def _compute_race_metrics(
    spark: SparkSession,
    data_dir: str,
    pick_counts: tuple[int, ...] = (races.DEFAULT_TOP_K,),
) -> DataFrame:
    scored = inputs.read_scored_predictions(spark, data_dir)
    return races.compute_race_metrics(
        scored, BY_MODEL, races.pick_order("prediction_id"), pick_counts
    )


def _split_at_midyear(
    spark: SparkSession, data_dir: str, config: FeatureConfig
) -> tuple[DataFrame, DataFrame]:
    scored = inputs.read_scored_predictions(spark, data_dir)
    is_before_cutoff = F.col("scored_at") < datetime(config.test_year, 7, 1, tzinfo=UTC)
    return scored.where(is_before_cutoff), scored.where(~is_before_cutoff)
