"""Train the boosted model and use it to score test entries and race cards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.config import BAD_GOINGS, DEFAULT_CONFIG, FeatureConfig
from formline.features.cards import CARD_IDS, build_card_features, with_card_drop_reason
from formline.features.cleaning import KEPT, clean_entries
from formline.features.matrix import MODEL_FEATURES, model_matrix, split
from formline.models.boosting import (
    BASE_SETTINGS,
    BoostedModel,
    BoostingSettings,
    TrainingSet,
)
from formline.operators.checks import require_non_empty
from formline.operators.running import with_row_number
from formline.sources.keyed_table import KeyedTable
from formline.sources.versions import get_latest_version_path, new_version
from formline.workspace import materialize, write_and_read

# Columns written alongside each score.
SCORE_ID_COLUMNS = ("entry_id", "race_id", "horse_no", "label")


def prepare_matrix(
    raw: DataFrame, config: FeatureConfig = DEFAULT_CONFIG, extra: Sequence[str] = ()
) -> DataFrame:
    """Build the model matrix from raw entries, with ``extra`` non-feature columns, and materialize it for reuse."""
    return prepare_matrix_from_entries(
        materialize(clean_entries(raw, config)), config, extra
    )


def prepare_matrix_from_entries(
    entries: DataFrame, config: FeatureConfig, extra: Sequence[str] = ()
) -> DataFrame:
    """Like ``prepare_matrix``, but for jobs that have already materialized the clean ``entries`` for reuse."""
    matrix = materialize(model_matrix(entries, config, [*MODEL_FEATURES, *extra]))
    require_non_empty(
        matrix,
        f"there is no data: no usable entry for {config.start_year} to {config.end_year - 1}",
    )
    return matrix


def fit_model(
    matrix: DataFrame,
    settings: BoostingSettings = BASE_SETTINGS,
    weight: str | None = None,
) -> BoostedModel:
    """Fit the boosted model on the training split."""
    return TrainingSet.of(split(matrix, "train"), weight=weight).fit(settings)


def save_model(spark: SparkSession, model: BoostedModel, output: str) -> None:
    """Save the model as a new version of ``output``."""
    with new_version(spark, output) as path:
        model.save(f"{path}/model")


def load_model(spark: SparkSession, output: str) -> BoostedModel:
    """Load the latest model from the output folder of any job that saves one."""
    return BoostedModel.load(spark, f"{get_latest_version_path(spark, output)}/model")


def train_and_score(
    matrix: DataFrame,
    output: str,
    settings: BoostingSettings = BASE_SETTINGS,
    weight: str | None = None,
) -> DataFrame:
    """Fit and save the ``model``, and write the ``scores`` of the test split.

    The model is reloaded before scoring, so the scores match what downstream users of the saved model get.
    """
    spark = matrix.sparkSession
    with new_version(spark, output) as path:
        fit_model(matrix, settings, weight).save(f"{path}/model")
        scored = BoostedModel.load(spark, f"{path}/model").score(split(matrix, "test"))
        columns = [
            *SCORE_ID_COLUMNS,
            *([weight] if weight else []),
            "score",
            "predicted",
        ]
        return write_and_read(scored.select(*columns), f"{path}/scores")


def score_cards(
    model: BoostedModel,
    cards: DataFrame,
    entries: DataFrame,
    output: str,
    bad_goings: Sequence[str] = BAD_GOINGS,
) -> DataFrame:
    """Score and rank the declared runners, overwrite their races in the ``picks`` table, and return that table.

    ``cards`` must contain complete races, and ``entries`` must be cleaned. Cards that cannot be scored are quarantined
    in ``set_aside``.
    """
    spark = cards.sparkSession
    invalid_cards = with_card_drop_reason(cards).where(F.col("reason") != KEPT)
    KeyedTable(spark, f"{output}/set_aside", ["card_id"]).update(
        invalid_cards, replacing=cards
    )

    scored = materialize(
        model.score(build_card_features(cards, entries, bad_goings)).select(
            *CARD_IDS, "score"
        )
    )
    sort_keys = [-F.col("score"), F.col("horse_no").isNull(), "horse_no", "card_id"]
    ranked = with_row_number(scored, ["race_id"], sort_keys, "pick_rank")
    ranked = ranked.withColumn("pick_rank", F.col("pick_rank").cast("int"))
    picks = KeyedTable(spark, f"{output}/picks", ["race_id"])
    picks.update(ranked, replacing=cards.dropna(subset="race_id"))
    return picks.read()
