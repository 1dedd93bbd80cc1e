import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from formline.config import FeatureConfig
from formline.features.cleaning import clean_entries
from formline.features.history import (
    fill_track_means,
    with_history,
    with_track_features,
)
from formline.features.matrix import (
    FEATURE_SET_FEATURES,
    MODEL_FEATURES,
    feature_sets,
    model_matrix,
)
from formline.operators.checks import InputError
from formline.plans import feature_tables, loading
from formline.plans.refresh import MatrixStore
from formline.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_column,
    get_executed_plan,
    raw_entries,
    read_output,
    read_report,
    run_sql,
    read_arrow_table,
)


def make_horse_history(spark, **columns):
    """Build cleaned race entries for one horse on consecutive days from a sequence of values per column."""
    entries = [
        dict(zip(columns, values, strict=True))
        for values in zip(*columns.values(), strict=True)
    ]
    dated_entries = [
        entry | {"race_id": day, "race_date": f"2020年1月{day}日"}
        for day, entry in enumerate(entries, start=1)
    ]
    return clean_entries(raw_entries(spark, dated_entries))


def test_track_means_for_single_horse(spark):
    history_df = with_history(
        make_horse_history(
            spark, finish="153729", going=["良", "重", "不", "不良", None, "重"]
        )
    )
    filled_df = fill_track_means(with_track_features(history_df))

    assert collect_column(filled_df, "all_tracks_avg_rank") == pytest.approx(
        [2.92, 1, 3, 3, 4, 3.6]
    )
    assert collect_column(filled_df, "bad_tracks_avg_rank") == pytest.approx(
        [2.92, 1, 3, 5, 4, 6]
    )
    assert collect_column(filled_df, "diff_rank_bad_vs_overall") == pytest.approx(
        [0, 0, 0, 2, 0, 2.4]
    )
    assert collect_column(filled_df, "has_bad_track_exp") == [0, 0, 0, 0, 1, 1]
    assert collect_column(
        with_track_features(history_df, on_any_going=True), "bad_tracks_avg_rank"
    ) == [None, None, 5, 5, 6, 6]


def test_best_time_ignores_nulls_but_previous_time_does_not(spark):
    history_df = with_history(
        make_horse_history(spark, final_3f=["35.0", None, "34.0", "計不", "36.0"])
    )

    assert collect_column(history_df, "best_final_3f") == [None, 35, 35, 34, 34]
    assert collect_column(history_df, "last_final_3f") == [None, 35, None, 34, None]


def test_features_do_not_leak_future_data_or_depend_on_partitioning(spark, tiny_dir):
    entries_df = clean_entries(read_table(spark, tiny_dir, "race_entries"))
    is_future = F.year("race_date") >= 2021
    modified_df = entries_df.withColumns(
        {
            name: F.when(is_future, 1).otherwise(F.col(name))
            for name in ("finish", "final_3f")
        }
    )

    assert_same_rows(
        model_matrix(modified_df.repartition(7)).where(~is_future),
        model_matrix(entries_df).where(~is_future),
    )


def test_history_plan_has_one_shuffle_pruned_columns_and_no_python_udfs(
    spark, tiny_dir
):
    history_df = with_history(
        clean_entries(read_table(spark, tiny_dir, "race_entries"))
    )
    plan = get_executed_plan(
        history_df.select("last_class", "best_final_3f", "bad_tracks_count")
    )

    assert (plan.count("Exchange "), plan.count("Window ")) == (1, 1)
    assert "jockey" not in plan
    assert "Python" not in plan


def test_omits_features_for_missing_optional_columns(spark):
    entries_df = clean_entries(
        raw_entries(spark, [{}]).drop("final_3f", "race_class", "sex", "age")
    )
    omitted_features = set(FEATURE_SET_FEATURES) - set(feature_sets(entries_df).columns)

    assert omitted_features == {"best_final_3f", "race_class", "last_class"}
    with pytest.raises(
        InputError, match="best_final_3f, race_class, sex, age_category, last_class"
    ):
        model_matrix(entries_df)


def test_error_lists_missing_required_columns(spark):
    with pytest.raises(InputError, match="horse, odds"):
        clean_entries(raw_entries(spark, [{}]).drop("odds", "horse"))


def test_matrix_uses_custom_features_and_target(spark):
    matrix_df = model_matrix(
        make_horse_history(spark, finish="12"),
        FeatureConfig(target="win"),
        ["is_debut", "distance"],
    )

    assert matrix_df.orderBy("entry_id").select(matrix_df.columns[-3:]).collect() == [
        (1, 1, "1600"),
        (0, 0, "1600"),
    ]


def test_feature_job_reports_counts_and_quarantines_invalid_rows(spark, output):
    valid_entries = [
        {"race_date": f"{year}年1月5日"} for year in (2019, 2019, 2020, 2021)
    ]
    raw_df = raw_entries(
        spark,
        [
            *valid_entries,
            {"odds": "1,024.5"},
            {"race_id": None},
            {"finish": "中止"},
            {"file_year": 2021},
        ],
    )
    feature_tables.write_feature_sets(
        raw_df, output, FeatureConfig(2019, 2021, test_year=2020)
    )

    expected_counts = {
        "loaded_rows": 7,
        "clean_rows": 4,
        "quarantined_rows": 2,
        "train_rows": 2,
        "test_rows": 1,
    }
    assert read_report(spark, output) == expected_counts
    quarantine_df = read_output(spark, output, "quarantine").orderBy("entry_id")
    assert quarantine_df.select("odds", "reason").collect() == [
        ("1,024.5", "bad_odds"),
        ("2.5", "no_race"),
    ]
    assert collect_column(
        read_output(spark, output, "feature_sets/split_name=test"), "entry_id"
    ) == [3]


def test_feature_job_writes_empty_tables_for_empty_input(spark, output):
    assert (
        feature_tables.write_feature_sets(raw_entries(spark, []), output).count() == 0
    )


def test_closing_time_job_reports_coverage(spark, output):
    feature_tables.write_closing_times(
        make_horse_history(spark, final_3f=["35.0", "33.5", None, None]), output
    )

    assert read_report(spark, output) == {
        "coverage_pct": 75.0,
        "minimum": 33.5,
        "mean": 34.0,
        "maximum": 35.0,
    }


def test_restart_merges_only_unprocessed_and_changed_batches(spark, output):
    overrides = [
        {"file_year": 2019},
        {"file_year": 2020},
        {"file_year": 2021, "horse_no": 2},
    ]
    loading.merge_new_deliveries(
        clean_entries(raw_entries(spark, overrides)), [2019, 2020], output
    )
    overrides[1]["jockey"] = "corrected"
    merged_years = loading.merge_new_deliveries(
        clean_entries(raw_entries(spark, overrides)), range(2019, 2022), output
    )

    assert merged_years == [2020, 2021]
    assert collect_column(loading.read_current_runners(spark, output), "jockey") == [
        "corrected",
        "J",
    ]


def test_incremental_refresh_matches_full_rebuild_after_interruption(
    spark, tiny_dir, output
):
    raw_df = read_table(spark, tiny_dir, "race_entries")
    batch_df = raw_df.where("file_year = 2022")
    store = MatrixStore(spark, output)
    store.build(raw_df.where("file_year < 2022"), "first")
    # Simulate a refresh that was interrupted between its two writes.
    store.entries.update(clean_entries(batch_df))
    store.refresh(batch_df, "second")
    store.refresh(batch_df, "second")

    def compute_features_by_id(entries):
        matrix = run_sql("build_model_matrix", race_entries=entries).select(
            ["entry_id", "label", *MODEL_FEATURES]
        )
        return {row["entry_id"]: row for row in matrix.to_pylist()}

    entries = read_arrow_table(tiny_dir, "race_entries")
    before = compute_features_by_id(entries.filter(pc.field("file_year") < 2022))
    after = compute_features_by_id(entries)
    change_kinds = dict.fromkeys(after, "inserted")
    for key, row in before.items():
        change_kinds[key] = (
            "unchanged" if row == pytest.approx(after[key], abs=1e-9) else "updated"
        )
    assert set(change_kinds.values()) == {"inserted", "updated", "unchanged"}
    assert_same_rows(
        store.changes("second"),
        [row | {"change_kind": change_kinds[key]} for key, row in after.items()],
    )
