"""Queries that train, evaluate and explain models.

They read the raw entries or, if ``matrix_dir`` is given, the output of ``build_model_matrix`` or
``files_to_evaluation``.
"""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.config import DEFAULT_CONFIG, FeatureConfig
from formline.evaluation.races import with_top_pick
from formline.features.matrix import split
from formline.models import explain, linear
from formline.models.boosting import (
    BASE_SETTINGS,
    TUNED_SETTINGS,
    BoostedModel,
    BoostingSettings,
)
from formline.models.shapley import BACKGROUND_ROWS
from formline.models.tuning import DEFAULT_SPACE, SearchSpace
from formline.operators.checks import InputError
from formline.plans import (
    assessment,
    explanation,
    feature_tables,
    publishing,
    tracking,
    training,
)
from formline.queries import inputs
from formline.sources.run_documents import RunName
from formline.sources.tables import read_table
from formline.sources.versions import publish
from formline.workspace import materialize

# Maps each evaluation name to its job and default settings.
EVALUATIONS = {
    "calibrated": (assessment.evaluate_calibrated, BASE_SETTINGS),
    "fixed": (assessment.evaluate_settings, TUNED_SETTINGS),
}


def train_and_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
    settings: BoostingSettings = BASE_SETTINGS,
    matrix_dir: str | None = None,
) -> DataFrame:
    """Fit and save the boosted model, and write a probability and predicted label for every test entry."""
    matrix = _load_or_build_matrix(spark, data_dir, config, matrix_dir)
    return training.train_and_score(
        matrix, inputs.resolve_output_folder(spark, output), settings
    )


def odds_weighted_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
    settings: BoostingSettings = BASE_SETTINGS,
    matrix_dir: str | None = None,
) -> DataFrame:
    """Score the test year with a model trained using higher sample weights for runners with long odds."""
    matrix = _load_or_build_matrix(spark, data_dir, config, matrix_dir, "sample_weight")
    output = inputs.resolve_output_folder(spark, output)
    return training.train_and_score(
        matrix, output, settings, weight="sample_weight"
    ).drop("horse_no", "predicted")


def winner_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
    settings: BoostingSettings = BASE_SETTINGS,
    matrix_dir: str | None = None,
) -> DataFrame:
    """Predict win probabilities for the test year and flag each race's most likely winner."""
    scores = train_and_score(
        spark, data_dir, output, replace(config, target="win"), settings, matrix_dir
    )
    return with_top_pick(scores.drop("predicted"), "entry_id")


def score_race_cards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
    settings: BoostingSettings = BASE_SETTINGS,
    model_dir: str | None = None,
    matrix_dir: str | None = None,
) -> DataFrame:
    """Score and rank the declared runners with the model in ``model_dir``, or fit and save one if omitted."""
    output = inputs.resolve_output_folder(spark, output)
    if model_dir is None:
        model_dir = f"{output}/trained"
        entries, matrix = _prepare_entries_and_matrix(
            spark, data_dir, config, matrix_dir
        )
        training.save_model(spark, training.fit_model(matrix, settings), model_dir)
    else:
        entries = inputs.entries(spark, data_dir, config)
    cards = read_table(spark, data_dir, "race_cards")
    return training.score_cards(
        training.load_model(spark, model_dir), cards, entries, output, config.bad_goings
    )


def cross_calibrated_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
    settings: BoostingSettings = BASE_SETTINGS,
    matrix_dir: str | None = None,
) -> DataFrame:
    """Write isotonic- and sigmoid-calibrated probabilities for every test entry."""
    scores = assessment.calibrated_test_scores(
        _load_or_build_matrix(spark, data_dir, config, matrix_dir, "horse"), settings
    )
    return publish(scores, inputs.resolve_output_folder(spark, output), "scores")


def evaluate_calibrated_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
    settings: BoostingSettings = BASE_SETTINGS,
    matrix_dir: str | None = None,
) -> DataFrame:
    """Run the full evaluation: features, both calibrated models, best thresholds, and row- and race-level metrics."""
    matrix = _load_or_build_matrix(spark, data_dir, config, matrix_dir, "horse")
    return assessment.evaluate_calibrated(
        matrix, inputs.resolve_output_folder(spark, output), settings
    )


def evaluate_fixed_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
    settings: BoostingSettings = TUNED_SETTINGS,
    matrix_dir: str | None = None,
) -> DataFrame:
    """Fit and save a model with the given hyperparameters, and evaluate it at the default and best thresholds."""
    matrix = _load_or_build_matrix(spark, data_dir, config, matrix_dir)
    return assessment.evaluate_settings(
        matrix, inputs.resolve_output_folder(spark, output), settings
    )


def files_to_evaluation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
    settings: BoostingSettings = BASE_SETTINGS,
    from_files: bool = False,
) -> DataFrame:
    """Run the pipeline from the raw yearly files to both calibrated models and their row- and race-level metrics."""
    files = inputs.read_file_contents(spark, data_dir, "entry_files", from_files)
    return tracking.evaluate_files(
        files,
        inputs.resolve_output_folder(spark, output),
        config,
        settings,
        RunName("calibrated"),
    )


def evaluation_to_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
    settings: BoostingSettings | None = None,
    evaluation: str = "calibrated",
    experiment: str = "nightly",
    run_time: datetime = datetime(2024, 1, 1, tzinfo=UTC),
    matrix_dir: str | None = None,
) -> DataFrame:
    """Evaluate the model, log the result as an experiment run, and compare its metrics with the previous run.

    Runs are identified by experiment and time, so each new run needs a unique ``run_time``.
    """
    (evaluate, default_settings), run = EVALUATIONS[evaluation], RunName(
        experiment, run_time
    )
    matrix = _load_or_build_matrix(spark, data_dir, config, matrix_dir, "horse")
    output = inputs.resolve_output_folder(spark, output)
    evaluate(matrix, f"{output}/evaluation", settings or default_settings, run)
    return tracking.add_to_history(
        read_table(spark, data_dir, "evaluation_runs"),
        f"{output}/evaluation",
        run,
        output,
    )


def publish_model_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
    settings: BoostingSettings = BASE_SETTINGS,
    model_dir: str | None = None,
    model_name: str = publishing.OWN_MODEL,
    matrix_dir: str | None = None,
) -> DataFrame:
    """Add a model's test scores to the prediction log as ``model_name`` and write the per-model reports from it."""
    entries, matrix = _prepare_entries_and_matrix(spark, data_dir, config, matrix_dir)
    output = inputs.resolve_output_folder(spark, output)
    model = _load_or_fit_model(matrix, settings, model_dir)
    predictions = read_table(spark, data_dir, "predictions")
    return publishing.publish_scores(
        model, matrix, entries, predictions, output, model_name
    )


def tune_hyperparameters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
    trials: int = assessment.DEFAULT_TRIALS,
    space: SearchSpace = DEFAULT_SPACE,
    matrix_dir: str | None = None,
) -> DataFrame:
    """Run a random hyperparameter search on a holdout from the training years and save the best settings."""
    matrix = _load_or_build_matrix(spark, data_dir, config, matrix_dir)
    return assessment.tune(
        matrix, inputs.resolve_output_folder(spark, output), trials, space
    )


def feature_ablation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
    settings: BoostingSettings = BASE_SETTINGS,
    run_time: datetime | None = None,
    matrix_dir: str | None = None,
) -> DataFrame:
    """Evaluate the model with the odds added and with each group of history features removed."""
    matrix = _load_or_build_matrix(spark, data_dir, config, matrix_dir, "log_odds")
    output = inputs.resolve_output_folder(spark, output)
    return assessment.compare_feature_sets(
        matrix, output, run_time or datetime.now(UTC), settings
    )


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
    settings: BoostingSettings = BASE_SETTINGS,
    matrix_dir: str | None = None,
) -> DataFrame:
    """Evaluate the model on each year after the first, training only on the preceding years."""
    matrix = _load_or_build_matrix(spark, data_dir, config, matrix_dir)
    return assessment.walk_forward(
        matrix, inputs.resolve_output_folder(spark, output), config.years[1:], settings
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    config: FeatureConfig = DEFAULT_CONFIG,
    settings: BoostingSettings = BASE_SETTINGS,
    matrix_dir: str | None = None,
) -> DataFrame:
    """Compute each feature's share of the boosted model's total split gain."""
    matrix = _load_or_build_matrix(spark, data_dir, config, matrix_dir)
    train_rows = (
        F.lit(split(matrix, "train").count()).cast("bigint").alias("train_rows")
    )
    importances = training.fit_model(matrix, settings).importances()
    return importances.select("feature", train_rows, "importance", "feature_rank")


def shuffled_feature_importance(
    spark: SparkSession,
    data_dir: str,
    config: FeatureConfig = DEFAULT_CONFIG,
    settings: BoostingSettings = BASE_SETTINGS,
    model_dir: str | None = None,
    matrix_dir: str | None = None,
) -> DataFrame:
    """Compute permutation importance: the increase in test-year log loss when each feature is permuted."""
    matrix = _load_or_build_matrix(spark, data_dir, config, matrix_dir)
    return explain.shuffled_importance(
        _load_or_fit_model(matrix, settings, model_dir), split(matrix, "test")
    )


def shapley_contributions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
    settings: BoostingSettings = TUNED_SETTINGS,
    model_dir: str | None = None,
    matrix_dir: str | None = None,
    background_rows: int = BACKGROUND_ROWS,
) -> DataFrame:
    """Write each feature's Shapley contribution to the log odds of every test entry."""
    matrix = _load_or_build_matrix(spark, data_dir, config, matrix_dir)
    output = inputs.resolve_output_folder(spark, output)
    model = _load_or_fit_model(matrix, settings, model_dir)
    return explanation.write_contributions(model, matrix, output, background_rows)


def training_curve(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
    settings: BoostingSettings = BASE_SETTINGS,
    model_dir: str | None = None,
    matrix_dir: str | None = None,
) -> DataFrame:
    """Write the F1 and log loss of the training and test splits after every boosting round."""
    matrix = _load_or_build_matrix(spark, data_dir, config, matrix_dir)
    output = inputs.resolve_output_folder(spark, output)
    return explanation.write_training_curve(
        _load_or_fit_model(matrix, settings, model_dir), matrix, output
    )


def baseline_log_odds(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Fit a logistic regression on log odds alone for each target and evaluate it on the test year."""
    return linear.evaluate_odds_baseline(
        inputs.entries(spark, data_dir, config), config
    )


def linear_attribution(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return logistic regression coefficients for the numeric features and their contributions on the test set."""
    return linear.compute_linear_contributions(inputs.matrix(spark, data_dir, config))


def _load_or_build_matrix(
    spark: SparkSession,
    data_dir: str,
    config: FeatureConfig,
    matrix_dir: str | None,
    *extra: str,
) -> DataFrame:
    if matrix_dir is None:
        return training.prepare_matrix(
            inputs.raw_entries(spark, data_dir), config, extra
        )
    matrix, saved_config = feature_tables.read_model_matrix(spark, matrix_dir)
    if saved_config != config:
        raise InputError(
            f"the matrix in {matrix_dir} was built with {saved_config}, but this job needs {config}"
        )
    return matrix


def _prepare_entries_and_matrix(
    spark: SparkSession, data_dir: str, config: FeatureConfig, matrix_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized clean entries and the model matrix, scanning the raw entries only once."""
    entries = materialize(inputs.entries(spark, data_dir, config))
    if matrix_dir is None:
        return entries, training.prepare_matrix_from_entries(entries, config)
    return entries, _load_or_build_matrix(spark, data_dir, config, matrix_dir)


def _load_or_fit_model(
    matrix: DataFrame, settings: BoostingSettings, model_dir: str | None
) -> BoostedModel:
    return (
        training.load_model(matrix.sparkSession, model_dir)
        if model_dir
        else training.fit_model(matrix, settings)
    )
