"""Backfill a stored model matrix after a change to the goings (track conditions) classified as bad."""

from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.features.cleaning import clean_entries
from formline.features.history import with_history, with_track_features
from formline.features.matrix import typed_features
from formline.operators.checks import require_columns
from formline.operators.joins import bloom_semi_join, bloom_left_join
from formline.plans.feature_tables import read_model_matrix
from formline.plans.refresh import TOLERANCE
from formline.sources.versions import new_version
from formline.workspace import materialize, write_and_read

# The features that depend on the bad goings, mapped to their short names in the report.
_AFFECTED_FEATURES = {
    "diff_rank_bad_vs_overall": "diff_rank",
    "has_bad_track_exp": "bad_track_exp",
}


def backfill_bad_goings(
    raw_df: DataFrame, matrix_dir: str, bad_goings: Sequence[str]
) -> DataFrame:
    """Write a new version of the matrix that was built from ``raw_df``, and return each row's old and new features.

    Features are recomputed only for horses that have run on a reclassified going. Rows with unchanged features
    are copied without a shuffle.
    """
    old_df, old_config = read_model_matrix(raw_df.sparkSession, matrix_dir)
    require_columns(old_df, _AFFECTED_FEATURES, "the stored matrix")
    config = replace(old_config, bad_goings=bad_goings)
    entries_df = clean_entries(raw_df, config).select(
        "entry_id", "race_id", "horse", "race_date", "finish", "going"
    )
    horses_df = raw_df.where(
        F.col("going").isin(list(set(bad_goings) ^ set(old_config.bad_goings)))
    ).select("horse")
    history_df = with_history(
        materialize(bloom_semi_join(entries_df, horses_df)), bad_goings=bad_goings
    )
    recomputed_df = with_track_features(history_df).select(
        "entry_id", F.struct(*typed_features(list(_AFFECTED_FEATURES))).alias("fresh")
    )
    changed_df = materialize(_exclude_stored_rows(materialize(recomputed_df), old_df))
    updates = {name: F.coalesce(f"fresh.{name}", name) for name in _AFFECTED_FEATURES}
    updated_df = (
        bloom_left_join(old_df, changed_df, ["entry_id"])
        .withColumns(updates)
        .drop("fresh")
    )
    with new_version(raw_df.sparkSession, matrix_dir, config=asdict(config)) as path:
        return _compare_features(
            old_df, write_and_read(updated_df, f"{path}/matrix", "split_name")
        )


def _exclude_stored_rows(recomputed_df: DataFrame, old_df: DataFrame) -> DataFrame:
    stored_df = bloom_semi_join(
        old_df.select("entry_id", F.struct(*_AFFECTED_FEATURES).alias("fresh")),
        recomputed_df.select("entry_id"),
    )
    return recomputed_df.join(stored_df, recomputed_df.columns, "left_anti")


def _compare_features(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    columns = [
        F.col(f"{side}.{name}").alias(f"{side}_{alias}")
        for name, alias in _AFFECTED_FEATURES.items()
        for side in ("old", "new")
    ]
    rank_changed = F.abs(F.col("new_diff_rank") - F.col("old_diff_rank")) > TOLERANCE
    joined_df = (
        old_df.alias("old")
        .join(new_df.alias("new"), "entry_id")
        .select("entry_id", *columns)
    )
    return joined_df.withColumn(
        "is_changed",
        rank_changed | (F.col("old_bad_track_exp") != F.col("new_bad_track_exp")),
    )
