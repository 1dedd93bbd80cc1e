"""Incrementally updated features must match a full rebuild."""

from pathlib import Path

from formline.config import FeatureConfig
from formline.features.careers import prepare_incremental_history
from formline.features.cleaning import clean_entries
from formline.features.history import career_totals
from formline.features.matrix import model_matrix
from formline.plans.backfill import backfill_bad_goings
from formline.plans.feature_tables import write_model_matrix
from formline.plans.refresh import MatrixStore
from formline.queries import features
from formline.session import session_setting
from formline.sources.tables import read_table
from formline.workspace import materialize
from tests.support import (
    assert_same_rows,
    validate_and_collect,
    collect_column,
    get_executed_plan,
    raw_entries,
    read_output,
    shuffled_rows,
)


def test_replays_only_horses_with_late_arriving_entries(spark):
    results = materialize(
        clean_entries(raw_entries(spark, [{"horse": "A"}, {"horse": "B"}]))
    )
    totals = materialize(career_totals(results))
    incoming_df = clean_entries(
        raw_entries(
            spark, [{"horse": "A", "race_date": "2020年1月6日"}, {"horse": "B"}]
        )
    )

    incremental_df, replayed_df = prepare_incremental_history(
        incoming_df, totals, results
    )
    assert collect_column(
        incremental_df.select("entry_id", "career.start_count"), "start_count"
    ) == [1, None]
    assert collect_column(replayed_df, "horse") == ["B"]
    assert "Scan parquet" not in get_executed_plan(
        prepare_incremental_history(incoming_df.where("horse = 'A'"), totals, results)[
            1
        ]
    )


def test_out_of_order_batches_match_full_rebuild(
    spark, tiny_dir, output, short_segments
):
    raw = read_table(spark, tiny_dir, "race_entries")
    config = FeatureConfig(bad_goings=["稍", "不"])
    store = MatrixStore(spark, output, config)
    store.build(raw.where("file_year < 2020"), "first")
    for year in (2021, 2020, 2022):
        store.refresh(raw.where(f"file_year = {year}"), str(year))

    rebuilt = model_matrix(clean_entries(raw), config)
    assert_same_rows(store.matrix.read().select(*rebuilt.columns), rebuilt)


def test_backfill_matches_full_rebuild_and_is_idempotent(spark, tiny_dir, output):
    values_ddl = "old_diff_rank double, new_diff_rank double, old_bad_track_exp string, new_bad_track_exp string"
    changes = features.bad_going_backfill(spark, tiny_dir, output)
    actual = validate_and_collect(
        changes, f"entry_id bigint, {values_ddl}, is_changed boolean", "entry_id"
    )
    features.build_model_matrix(
        spark, tiny_dir, f"{output}2", FeatureConfig(bad_goings=["重", "不良", "不"])
    )
    old = features.build_model_matrix(spark, tiny_dir).orderBy("entry_id").toPandas()
    new = (
        read_output(spark, f"{output}2", "matrix")
        .select(*old.columns)
        .orderBy("entry_id")
        .toPandas()
    )

    assert_same_rows(
        read_output(spark, output, "matrix"), read_output(spark, f"{output}2", "matrix")
    )
    assert actual["old_diff_rank"].equals(old["diff_rank_bad_vs_overall"])
    assert actual["new_bad_track_exp"].equals(new["has_bad_track_exp"])
    assert (
        list(actual.index[actual["is_changed"]])
        == list(old.round(9).compare(new.round(9)).index)
        != []
    )
    assert (
        features.bad_going_backfill(spark, tiny_dir, output)
        .where("is_changed")
        .isEmpty()
    )
    assert Path(output, "v00000001", "_COMPLETE").exists()


def test_backfill_shuffles_unaffected_rows_only_for_change_report(spark, output):
    records = [
        {"horse": f"H{i % 500}", "race_id": i // 10, "going": "良" if i % 500 else "不"}
        for i in range(2000)
    ]
    raw = raw_entries(spark, records)
    write_model_matrix(raw, output)

    with session_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ), shuffled_rows(spark) as shuffles:
        changes = backfill_bad_goings(raw, output, ["重", "不良", "不"])

    assert 0 < max(row_count for row_count, _ in shuffles) < 100
    assert collect_column(changes.where("is_changed"), "entry_id") == [1001, 1501]
