"""Queries that build and profile features."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.config import BAD_GOINGS, DEFAULT_CONFIG, FeatureConfig
from formline.features import cards, categories, history, matrix
from formline.models.calibration import with_horse_folds
from formline.operators import profile
from formline.operators.splits import assign_holdout_split
from formline.plans import feature_tables
from formline.plans.backfill import backfill_bad_goings
from formline.plans.refresh import MatrixStore
from formline.queries import inputs
from formline.sources.tables import read_table
from formline.sources.versions import has_version, publish
from formline.workspace import materialize

_TRACK_MEANS = (
    "all_tracks_avg_rank",
    "bad_tracks_avg_rank",
    "diff_rank_bad_vs_overall",
)

# Some feeds abbreviate the very heavy going to its first character.
_SHORT_GOING_CONFIG = FeatureConfig(bad_goings=(*BAD_GOINGS, "不"))


def files_to_feature_sets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
    from_files: bool = False,
) -> DataFrame:
    """Build the training and test tables end to end from the raw yearly files."""
    files = inputs.read_file_contents(spark, data_dir, "entry_files", from_files)
    return feature_tables.build_feature_sets_from_files(
        files, inputs.resolve_output_folder(spark, output), config
    )


def build_feature_sets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Clean the raw entries, add history features and the label, and write the training and test tables."""
    raw = inputs.raw_entries(spark, data_dir)
    return feature_tables.write_feature_sets(
        raw, inputs.resolve_output_folder(spark, output), config
    )


def build_model_matrix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
    features: Sequence[str] = matrix.MODEL_FEATURES,
) -> DataFrame:
    """Write the ids, label and typed features for each clean entry."""
    raw = inputs.raw_entries(spark, data_dir)
    return feature_tables.write_model_matrix(
        raw, inputs.resolve_output_folder(spark, output), config, features
    )


def incremental_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Merge the last file year into the stored matrix, first building it from prior years if it does not exist."""
    raw = inputs.raw_entries(spark, data_dir)
    last_year = config.years[-1]
    store = MatrixStore(spark, inputs.resolve_output_folder(spark, output), config)
    if not store.matrix.exists():
        store.build(
            raw.where(F.col("file_year") < last_year), delivery=f"before {last_year}"
        )
    store.refresh(raw.where(F.col("file_year") == last_year), delivery=str(last_year))
    return store.changes(delivery=str(last_year))


def bad_going_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = _SHORT_GOING_CONFIG,
) -> DataFrame:
    """Backfill the matrix in the output folder with a new set of bad goings and return the changes.

    If no stored matrix exists, one is first built with the default goings.
    """
    raw = inputs.raw_entries(spark, data_dir)
    output = inputs.resolve_output_folder(spark, output)
    if not has_version(spark, output):
        feature_tables.write_model_matrix(
            raw, output, replace(config, bad_goings=BAD_GOINGS)
        )
    return backfill_bad_goings(raw, output, config.bad_goings)


def time_features(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each entry's previous-race features, rest days, debut flag and field size."""
    return matrix.with_features(inputs.entries(spark, data_dir, config)).select(
        "entry_id",
        "last_finish_order",
        "last_final_3f",
        "last_class",
        "last_race_date",
        "has_prev_race_data",
        "is_debut",
        "has_last_final_3f",
        "days_since_last_race",
        "interval_category",
        "field_size",
    )


def track_features(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each entry's model features comparing the horse's performance on bad tracks and on all tracks."""
    features = history.with_track_features(
        _read_entries_with_history(spark, data_dir, config)
    )
    columns = (
        "entry_id",
        "is_bad_track",
        "bad_tracks_count",
        "has_bad_track_exp",
        *_TRACK_MEANS,
    )
    return history.fill_track_means(materialize(features.select(*columns)))


def track_features_leak_free(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return bad-track means regardless of going, imputing nulls from the training years only to avoid leakage."""
    entries = _read_entries_with_history(spark, data_dir, config)
    features = history.with_track_features(entries, on_any_going=True).select(
        "entry_id", "race_date", *_TRACK_MEANS
    )
    return history.fill_track_means(
        materialize(features), before_year=config.test_year
    ).drop("race_date")


def performance_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the horse's best prior closing time for each entry and report its coverage."""
    entries = inputs.entries(spark, data_dir, config)
    return feature_tables.write_closing_times(
        entries, inputs.resolve_output_folder(spark, output)
    )


def odds_weight_features(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each entry's log odds, sample weight and scaled carried weight."""
    features = matrix.with_odds_features(inputs.entries(spark, data_dir, config))
    return features.select("entry_id", "log_odds", "sample_weight", "weight_scaled")


def horse_state(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write one row per horse summarizing its history to date."""
    horses = history.horse_state(
        inputs.entries(spark, data_dir, config), config.bad_goings
    )
    return publish(horses, inputs.resolve_output_folder(spark, output), "horses")


def race_card_features(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build model features for the declared runners from results before race day."""
    race_cards = read_table(spark, data_dir, "race_cards")
    return cards.build_card_features(
        race_cards, inputs.entries(spark, data_dir, config), config.bad_goings
    ).drop("horse")


def feature_summary(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize the coverage and range of each numeric feature, per split and overall."""
    return profile.summarize_numeric_columns(
        inputs.matrix(spark, data_dir, config), matrix.NUMERIC_FEATURES, "split_name"
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return approximate percentiles of each numeric feature in the training split."""
    train = matrix.split(inputs.matrix(spark, data_dir, config), "train")
    return profile.approx_percentiles(train, matrix.NUMERIC_FEATURES)


def category_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write each category's code with its training and test row counts."""
    index = categories.build_category_index(inputs.matrix(spark, data_dir, config))
    return publish(index, inputs.resolve_output_folder(spark, output), "categories")


def numeric_model_input(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Encode the matrix numerically for estimators that do not accept strings or nulls."""
    matrix_df = materialize(inputs.matrix(spark, data_dir, config))
    return categories.encode_matrix(
        matrix_df, materialize(categories.build_category_index(matrix_df))
    )


def ordered_target_encoding(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Target-encode each categorical feature using label rates from training races before the row's own race."""
    entries = inputs.entries(spark, data_dir, config)
    return categories.ordered_target_encode(
        matrix.model_matrix(entries, config, matrix.CATEGORICAL_FEATURES)
    )


def label_rate_by_category(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the label rate and lift per category and year."""
    return categories.yearly_label_rates(inputs.matrix(spark, data_dir, config))


def holdout_split(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Assign each training row to the fit or validation set for hyperparameter tuning."""
    split_column = assign_holdout_split("entry_id").alias("side")
    return _read_training_entries(spark, data_dir, config).select(
        "entry_id", "label", split_column
    )


def calibration_folds(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the fold in which each training row is held out for calibration."""
    return with_horse_folds(_read_training_entries(spark, data_dir, config)).select(
        "entry_id", "label", "fold"
    )


def _read_entries_with_history(
    spark: SparkSession, data_dir: str, config: FeatureConfig
) -> DataFrame:
    return history.with_history(
        inputs.entries(spark, data_dir, config), bad_goings=config.bad_goings
    )


def _read_training_entries(
    spark: SparkSession, data_dir: str, config: FeatureConfig
) -> DataFrame:
    entries = inputs.entries(spark, data_dir, config)
    return entries.where(config.split_name() == "train").withColumn(
        "label", config.label()
    )
