"""Incrementally refresh a stored model matrix with new deliveries."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.config import DEFAULT_CONFIG, FeatureConfig
from formline.features.careers import prepare_incremental_history
from formline.features.cleaning import clean_entries
from formline.features.history import career_totals
from formline.features.matrix import (
    CATEGORICAL_FEATURES,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    RUNNER_FEATURES,
    model_matrix,
)
from formline.operators.joins import lookup, semi_join
from formline.operators.layout import with_barrier_columns
from formline.sources.keyed_table import KeyedTable
from formline.workspace import materialize, run_parallel_jobs

# A numeric feature counts as unchanged if its absolute difference is at most this value.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class MatrixStore:
    """Stores clean ``entries``, career totals (``horses``) and the ``matrix``, which tracks each row's last change."""

    spark: SparkSession
    folder: str
    config: FeatureConfig = DEFAULT_CONFIG

    @property
    def entries(self) -> KeyedTable:
        """The stored clean entries."""
        return KeyedTable(self.spark, f"{self.folder}/entries", ["entry_id"])

    @property
    def matrix(self) -> KeyedTable:
        """The stored model matrix."""
        return KeyedTable(self.spark, f"{self.folder}/matrix", ["entry_id"])

    @property
    def horses(self) -> KeyedTable:
        """The stored career totals."""
        return KeyedTable(self.spark, f"{self.folder}/horses", ["horse"])

    def build(self, raw: DataFrame, delivery: str) -> None:
        """Build and store the full matrix from ``raw``."""
        self.entries.write(clean_entries(raw, self.config))
        self.horses.write(career_totals(self.entries.read(), self.config.bad_goings))
        df = model_matrix(self.entries.read(), self.config)
        self.matrix.write(
            df.withColumns(
                {"delivery": F.lit(delivery), "change_kind": F.lit("inserted")}
            )
        )

    def refresh(self, raw: DataFrame, delivery: str) -> None:
        """Ingest new raw records and upsert only the matrix rows that are new or whose features changed.

        A horse's new starts are computed incrementally from its career totals. Only horses with late-arriving records
        have their history replayed; other runners in an affected race only get an updated field size. The totals are
        written last, so a refresh is idempotent even after a partial failure.
        """
        incoming = materialize(clean_entries(raw, self.config))
        stored = self.matrix.read()
        totals = self.horses.read()
        stored_entries = self.entries.read()
        history, (race_rows, field_sizes), _ = run_parallel_jobs(
            self.spark,
            lambda: _get_affected_horse_history(incoming, totals, stored_entries),
            lambda: _get_affected_races(incoming, stored),
            lambda: self.entries.update(incoming),
        )
        _, new_totals = run_parallel_jobs(
            self.spark,
            lambda: self.matrix.update(
                self._changed_rows(history, race_rows, field_sizes, stored, delivery)
            ),
            lambda: materialize(career_totals(history, self.config.bad_goings)),
        )
        self.horses.update(new_totals)

    def changes(self, delivery: str) -> DataFrame:
        """Return all matrix rows, marked ``inserted``, ``updated`` or ``unchanged`` by the latest ``delivery``."""
        kind = F.when(F.col("delivery") == delivery, F.col("change_kind")).otherwise(
            "unchanged"
        )
        return self.matrix.read().select(
            "entry_id", kind.alias("change_kind"), "label", *MODEL_FEATURES
        )

    def _changed_rows(
        self,
        history: DataFrame,
        race_rows: DataFrame,
        field_sizes: DataFrame,
        stored: DataFrame,
        delivery: str,
    ) -> DataFrame:
        recomputed = model_matrix(history, self.config, RUNNER_FEATURES)
        replayed_ids = history.where("is_replayed").select("entry_id")
        existing = stored.join(replayed_ids, "entry_id", "left_semi").union(
            race_rows.join(replayed_ids, "entry_id", "anti")
        )
        df = recomputed.unionByName(
            race_rows.join(history, "entry_id", "anti").select(*recomputed.columns)
        )
        df = df.join(
            existing.select(
                "entry_id", "field_size", _feature_struct().alias("stored")
            ),
            "entry_id",
            "left",
        )
        refreshed = lookup(df, field_sizes, ["race_id"]).withColumn(
            "field_size", F.coalesce("runners", "field_size")
        )
        audit_columns = F.lit(delivery).alias("delivery"), _classify_change().alias(
            "change_kind"
        )
        classified = with_barrier_columns(refreshed, fresh=_feature_struct()).select(
            *recomputed.columns, "field_size", *audit_columns
        )
        return classified.dropna(subset="change_kind")


def _get_affected_horse_history(
    incoming: DataFrame, totals: DataFrame, stored_entries: DataFrame
) -> DataFrame:
    """Return incoming entries with career totals, plus the stored entries of horses with late-arriving records."""
    resumed, replayed = prepare_incremental_history(incoming, totals, stored_entries)
    prior_entries = replayed.join(incoming, "entry_id", "anti").withColumn(
        "is_replayed", F.lit(True)
    )
    return materialize(resumed.unionByName(prior_entries, allowMissingColumns=True))


def _get_affected_races(
    incoming: DataFrame, stored: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stored matrix rows of races with incoming entries, and each race's updated ``runners`` count."""
    race_rows = materialize(semi_join(stored, incoming.select("race_id")))
    entry_keys = race_rows.select("race_id", "entry_id").union(
        incoming.select("race_id", "entry_id")
    )
    return race_rows, materialize(
        entry_keys.groupBy("race_id").agg(F.count_distinct("entry_id").alias("runners"))
    )


def _feature_struct() -> Column:
    return F.struct(
        F.array(*CATEGORICAL_FEATURES).alias("texts"),
        F.array(*NUMERIC_FEATURES).alias("numbers"),
    )


def _classify_change() -> Column:
    """Compare a row's ``fresh`` and ``stored`` features and return ``inserted``, ``updated``, or null if unchanged."""

    def has_changed(new_value: Column, old_value: Column) -> Column:
        return ~new_value.eqNullSafe(old_value) & F.coalesce(
            F.abs(new_value - old_value) > TOLERANCE, F.lit(True)
        )

    numeric_changed = F.array_contains(
        F.zip_with("fresh.numbers", "stored.numbers", has_changed), True
    )
    categorical_changed = F.col("fresh.texts") != F.col("stored.texts")
    return F.when(F.col("stored").isNull(), "inserted").when(
        categorical_changed | numeric_changed, "updated"
    )
