"""Point-in-time features for declared runners, using only results known before race day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.config import BAD_GOINGS
from formline.features.cleaning import KEPT, is_jump
from formline.features.matrix import (
    MODEL_FEATURES,
    RUNNER_FEATURES,
    typed_features,
    with_field_size,
    with_runner_features,
)
from formline.functions.text import finite
from formline.operators.checks import require_columns
from formline.operators.joins import semi_join

CARD_IDS = ("card_id", "race_id", "horse_no", "horse")
CARD_COLUMNS = (
    *CARD_IDS,
    "race_date",
    "going",
    "surface",
    "jockey",
    "race_class",
    "meeting",
    "sex",
    "age",
    "distance",
    "carried_weight",
)

# Result columns needed to compute a card's history features.
RESULT_COLUMNS = (
    "entry_id",
    "race_id",
    "horse",
    "race_date",
    "finish",
    "final_3f",
    "going",
    "race_class",
)


def with_card_drop_reason(cards: DataFrame) -> DataFrame:
    """Add ``reason``: ``no_race``, ``no_date`` or ``jump`` for a card that cannot be scored, else ``kept``."""
    require_columns(cards, CARD_COLUMNS, "race cards")
    reason = (
        F.when(F.col("race_id").isNull(), "no_race")
        .when(F.col("race_date").isNull(), "no_date")
        .when(is_jump(), "jump")
        .otherwise(KEPT)
    )
    return cards.withColumn("reason", reason)


def filter_valid_cards(cards: DataFrame) -> DataFrame:
    """Return flat-race cards with a non-null race id and date."""
    valid_cards = (
        with_card_drop_reason(cards)
        .where(F.col("reason") == KEPT)
        .select(*CARD_COLUMNS)
    )
    return valid_cards.withColumn("carried_weight", finite(F.col("carried_weight")))


def build_card_runner_features(
    valid_cards: DataFrame, results: DataFrame, bad_goings: Sequence[str] = BAD_GOINGS
) -> DataFrame:
    """Return ids and typed features for valid cards, excluding ``field_size``.

    The cards are unioned with their horses' results and go through the same code as the training rows, which prevents
    training-serving skew.
    """
    combined = valid_cards.unionByName(
        results.select(*RESULT_COLUMNS), allowMissingColumns=True
    )
    features = with_runner_features(
        combined, ("entry_id", "card_id"), bad_goings
    ).where(F.col("finish").isNull())
    return features.select(*CARD_IDS, *typed_features(RUNNER_FEATURES))


def build_card_features(
    cards: DataFrame, entries: DataFrame, bad_goings: Sequence[str] = BAD_GOINGS
) -> DataFrame:
    """Return ids and all model features for valid cards. ``field_size`` counts the valid cards in each race."""
    valid_cards = filter_valid_cards(cards)
    features = build_card_runner_features(
        valid_cards, semi_join(entries, valid_cards.select("horse")), bad_goings
    )
    return with_field_size(features, valid_cards).select(*CARD_IDS, *MODEL_FEATURES)
