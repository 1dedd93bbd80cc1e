"""Streaming job that scores declared runners from race cards."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from formline.config import DEFAULT_CONFIG, FeatureConfig
from formline.features.cards import (
    RESULT_COLUMNS,
    build_card_runner_features,
    filter_valid_cards,
)
from formline.features.careers import prepare_incremental_history
from formline.features.cleaning import clean_entries
from formline.features.history import career_totals
from formline.features.matrix import with_field_size
from formline.models.boosting import BASE_SETTINGS, BoostedModel, BoostingSettings
from formline.operators.joins import semi_join
from formline.plans.training import fit_model, load_model, prepare_matrix_from_entries
from formline.sources.versions import iter_complete_versions, has_version, new_version
from formline.streaming.base import StreamingJob
from formline.workspace import materialize, write_and_read


@dataclass(frozen=True)
class CardScoresJob(StreamingJob):
    """Maintains the ``scores`` table for all declared runners.

    History features are computed on arrival from the horse's saved career totals and stored in ``runners``. Only the
    field size depends on later cards, so each micro-batch rescores the stored runners of the affected races.
    """

    @property
    def basis(self) -> str:
        """The folder containing the saved model, past results and career totals. Can be passed to ``load_model``."""
        return f"{self.output}/basis"

    def prepare(
        self,
        raw_entries: DataFrame,
        config: FeatureConfig = DEFAULT_CONFIG,
        settings: BoostingSettings = BASE_SETTINGS,
    ) -> None:
        """Fit the model on raw entries and save it with results and career totals, unless a version already exists."""
        if has_version(self.spark, self.basis):
            return
        with new_version(self.spark, self.basis, bad_goings=config.bad_goings) as path:
            entries = materialize(clean_entries(raw_entries, config))
            fit_model(prepare_matrix_from_entries(entries, config), settings).save(
                f"{path}/model"
            )
            results = write_and_read(entries.select(*RESULT_COLUMNS), f"{path}/results")
            career_totals(results, config.bad_goings).write.parquet(f"{path}/horses")

    def read(self) -> DataFrame:
        return self._table("scores", "race_id").read()

    @cached_property
    def _model(self) -> BoostedModel:
        return load_model(self.spark, self.basis)

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"scores": stream.writeStream.foreachBatch(self._score)}

    def _score(self, cards: DataFrame, batch_id: int) -> None:
        version = next(iter_complete_versions(self.spark, self.basis))
        valid_cards = materialize(filter_valid_cards(cards))
        totals, results = (
            self.spark.read.parquet(f"{version.path}/{name}")
            for name in ("horses", "results")
        )
        runners_table = self._table("runners", "card_id")
        runners_table.update(
            build_card_runner_features(
                *prepare_incremental_history(valid_cards, totals, results),
                version.notes["bad_goings"],
            )
        )
        # Races are declared roughly in order, so this range filter lets the scan skip most older runner files.
        min_race_id, max_race_id = valid_cards.agg(
            F.min("race_id"), F.max("race_id")
        ).first()
        runners_in_range = runners_table.read().where(
            F.col("race_id").between(min_race_id, max_race_id)
        )
        affected_runners = with_field_size(
            materialize(semi_join(runners_in_range, valid_cards.select("race_id")))
        )
        columns = (
            "card_id",
            "race_id",
            "horse_no",
            "last_finish_order",
            "field_size",
            "score",
        )
        self._table("scores", "race_id").update(
            self._model.score(affected_runners).select(*columns)
        )
