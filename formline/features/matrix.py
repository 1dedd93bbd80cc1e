"""Build the model feature matrix, including the label and split."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.config import BAD_GOINGS, DEFAULT_CONFIG, FeatureConfig
from formline.features.history import (
    ENTRY_ID,
    with_history,
    with_rest_features,
    with_track_features,
)
from formline.functions.bins import age_category
from formline.functions.text import to_category_string
from formline.operators.checks import get_existing_columns, require_columns
from formline.operators.joins import with_group_size

# Model features and their descriptions.
FEATURE_DESCRIPTIONS = {
    "carried_weight": "weight carried, in kilograms",
    "interval_category": "class of the rest since the previous start",
    "diff_rank_bad_vs_overall": "mean earlier finish on bad tracks minus that on all tracks",
    "has_bad_track_exp": "1 after at least two starts on bad tracks",
    "going": "state of the track",
    "best_final_3f": "fastest earlier time over the last three furlongs",
    "jockey": "rider",
    "race_class": "class of the race",
    "meeting": "meeting and day",
    "surface": "turf or dirt",
    "distance": "length of the race, in metres",
    "sex": "sex of the horse",
    "age_category": "class of the horse's age",
    "last_finish_order": "place in the previous start",
    "has_prev_race_data": "1 when the horse has run before",
    "last_class": "class of the previous start",
    "field_size": "number of runners in the race",
}
MODEL_FEATURES = tuple(FEATURE_DESCRIPTIONS)
RUNNER_FEATURES = tuple(name for name in MODEL_FEATURES if name != "field_size")

CATEGORICAL_FEATURES = (
    "interval_category",
    "going",
    "jockey",
    "has_bad_track_exp",
    "race_class",
    "meeting",
    "surface",
    "distance",
    "sex",
    "age_category",
    "last_class",
)
NUMERIC_FEATURES = tuple(
    name for name in MODEL_FEATURES if name not in CATEGORICAL_FEATURES
)

# The training and test tables keep the features in their native types and exclude the horse's sex and age.
FEATURE_SET_FEATURES = tuple(
    name for name in MODEL_FEATURES if name not in ("sex", "age_category")
)

# Non-feature columns needed for calibration, weighted training and comparison against the odds.
AUXILIARY_COLUMNS = ("horse", "sample_weight", "log_odds")

# Carried weight is scaled to half-kilogram units above this baseline.
BASE_WEIGHT = 48


def with_features(
    entries: DataFrame,
    row_id: Sequence[str] = ENTRY_ID,
    bad_goings: Sequence[str] = BAD_GOINGS,
) -> DataFrame:
    """Add all features to clean entries, which must contain complete careers and complete races."""
    require_columns(entries, ["race_id"], "clean entries")
    # Compute field sizes first: the history pass widens the rows and shuffles each race's runners across partitions.
    return _with_derived_features(
        with_history(with_field_size(entries), row_id, bad_goings, unjoined=entries)
    )


def with_runner_features(
    entries: DataFrame,
    row_id: Sequence[str] = ENTRY_ID,
    bad_goings: Sequence[str] = BAD_GOINGS,
) -> DataFrame:
    """Add the features that do not depend on the other runners in the race."""
    return _with_derived_features(with_history(entries, row_id, bad_goings))


def with_field_size(df: DataFrame, runners: DataFrame | None = None) -> DataFrame:
    """Add ``field_size``: the row count per race in ``runners``, which defaults to ``df``."""
    return with_group_size(df, ["race_id"], "field_size", runners)


def with_odds_features(entries: DataFrame) -> DataFrame:
    """Add log odds, a sample weight that favours long shots, and the scaled carried weight."""
    return entries.withColumns(_odds_features())


def typed_features(names: Sequence[str] = MODEL_FEATURES) -> list[Column]:
    """Return the named features as model inputs: categoricals as non-null strings and numerics unchanged."""
    return [_cast_feature(name) for name in names]


def feature_sets(
    entries: DataFrame,
    config: FeatureConfig = DEFAULT_CONFIG,
    row_id: Sequence[str] = ENTRY_ID,
) -> DataFrame:
    """Build the labelled training and test rows, including only features whose source columns exist."""
    features = with_features(entries, row_id, config.bad_goings)
    return features.where(F.year("race_date") <= config.test_year).select(
        *row_id,
        "race_id",
        *_split_and_label(config),
        *get_existing_columns(features, FEATURE_SET_FEATURES)
    )


def model_matrix(
    entries: DataFrame,
    config: FeatureConfig = DEFAULT_CONFIG,
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Return the runner IDs, split, label and typed features for every clean entry.

    ``features`` may name any entry column or derived feature, including odds features. Unknown names raise an error.
    """
    add_features = with_features if "field_size" in features else with_runner_features
    features_df = with_odds_features(
        add_features(entries, bad_goings=config.bad_goings)
    )
    require_columns(features_df, features, "the feature table")
    id_columns = get_existing_columns(
        features_df, ("entry_id", "race_id", "horse_no", "race_date")
    )
    return features_df.select(
        *id_columns,
        *_split_and_label(config),
        *typed_features([name for name in features if name not in id_columns])
    )


def split(matrix: DataFrame, split_name: str) -> DataFrame:
    """Filter the matrix to one split: ``train``, ``test`` or ``later``."""
    return matrix.where(F.col("split_name") == split_name)


def _with_derived_features(history: DataFrame) -> DataFrame:
    features = with_track_features(with_rest_features(history))
    return (
        features.withColumn("age_category", _age_category())
        if "age" in history.columns
        else features
    )


@cache
def _split_and_label(config: FeatureConfig) -> list[Column]:
    return [config.split_name().alias("split_name"), config.label().alias("label")]


@cache
def _cast_feature(name: str) -> Column:
    return (
        to_category_string(F.col(name)).alias(name)
        if name in CATEGORICAL_FEATURES
        else F.col(name)
    )


@cache
def _age_category() -> Column:
    return age_category(F.col("age"))


@cache
def _odds_features() -> dict[str, Column]:
    return {
        "log_odds": F.log("odds"),
        "sample_weight": F.log1p("odds"),
        "weight_scaled": (F.col("carried_weight") - BASE_WEIGHT) * 2,
    }
