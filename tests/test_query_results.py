"""Check the schemas, keys and invariants of queries that cannot be expressed in SQL."""

import numpy as np
import pytest

from formline.features.matrix import NUMERIC_FEATURES
from formline.queries import collection, entries, features, forecasters, models, streams
from tests.support import (
    assert_same_rows,
    validate_and_collect,
    run_sql,
    read_arrow_table,
)


@pytest.fixture(scope="module")
def matrix(tiny_dir):
    return run_sql("build_model_matrix", tiny_dir).to_pandas().sort_values("entry_id")


@pytest.fixture(scope="module")
def train(matrix):
    return matrix[matrix["split_name"] == "train"]


def test_reconciles_pages_and_entries_per_runner(spark, tiny_dir):
    values_ddl = (
        "page_finish int, page_odds double, entry_finish int, entry_odds double"
    )
    schema = f"race_id bigint, horse_no int, {values_ddl}, match_state string"
    actual = validate_and_collect(
        collection.reconcile_results(spark, tiny_dir), schema, "race_id", "horse_no"
    )
    is_match = (actual["page_finish"] == actual["entry_finish"]) & (
        actual["page_odds"] == actual["entry_odds"]
    )

    assert is_match.mean() > 0.5
    assert (actual["match_state"] == "same").equals(is_match)
    assert (actual["match_state"] == "only_page").equals(actual["entry_finish"].isna())


def test_feature_quantiles_match_training_split(spark, tiny_dir, train):
    schema = (
        "feature string, percent_no int, filled_count bigint, quantile_value double"
    )
    actual = validate_and_collect(
        features.approx_feature_quantiles(spark, tiny_dir),
        schema,
        "feature",
        "percent_no",
    )

    assert len(actual) == 99 * len(NUMERIC_FEATURES)
    for name, percentile, non_null_count, value in actual.itertuples(index=False):
        assert non_null_count == train[name].count()
        assert (
            (train[name] < value).sum() - 1
            <= percentile / 100 * non_null_count
            <= (train[name] <= value).sum() + 1
        )


def test_approx_distinct_counts_are_within_tolerance_for_each_year(spark, tiny_dir):
    schema = "year_name string, row_count bigint, horses bigint, jockeys bigint, meetings bigint, races bigint"
    actual = validate_and_collect(
        entries.approx_distinct_counts(spark, tiny_dir), schema, "year_name"
    )
    clean = run_sql("entries_clean", tiny_dir).to_pandas(date_as_object=False)

    for year, row_count, *estimates in actual.itertuples(index=False):
        year_entries = (
            clean if year == "all" else clean[clean["race_date"].dt.year == int(year)]
        )
        assert row_count == len(year_entries)
        assert estimates == pytest.approx(
            list(year_entries[["horse", "jockey", "meeting", "race_id"]].nunique()),
            rel=0.03,
        )


def test_approx_frequent_values_cover_raw_string_columns(spark, tiny_dir):
    schema = "column_name string, cell_value string, estimated_rows bigint, total_rows bigint"
    actual = validate_and_collect(
        entries.approx_frequent_values(spark, tiny_dir),
        schema,
        "column_name",
        "cell_value",
    )
    raw = read_arrow_table(tiny_dir, "race_entries").to_pandas()

    assert set(actual["total_rows"]) == {len(raw)}
    for name in ("horse", "jockey", "meeting", "finish"):
        frequencies = raw[name].value_counts() / len(raw)
        reported_values = set(actual[actual["column_name"] == name]["cell_value"])
        assert (
            set(frequencies.index[frequencies >= 0.002])
            <= reported_values
            <= set(frequencies.index[frequencies >= 0.001])
        )


def test_holdout_split_reserves_20_percent_for_validation(spark, tiny_dir, train):
    actual = validate_and_collect(
        features.holdout_split(spark, tiny_dir),
        "entry_id bigint, label int, side string",
        "entry_id",
    )

    assert np.array_equal(actual[["entry_id", "label"]], train[["entry_id", "label"]])
    assert dict(actual["side"].value_counts(normalize=True)) == pytest.approx(
        {"fit": 0.8, "valid": 0.2}, abs=0.03
    )


def test_longer_odds_predict_lower_probability_for_both_targets(spark, tiny_dir):
    stats_ddl = ", ".join(
        f"{name} double"
        for name in ("intercept", "slope", "accuracy", "precision", "recall", "f1")
    )
    schema = f"target_name string, train_rows bigint, test_rows bigint, {stats_ddl}"
    actual = validate_and_collect(
        models.baseline_log_odds(spark, tiny_dir), schema, "target_name"
    )

    assert list(actual["target_name"]) == ["top3", "win"]
    assert (actual["slope"] < 0).all() and actual["intercept"].is_monotonic_decreasing


def test_linear_contributions_are_centered_on_training_means(spark, tiny_dir, train):
    stats_ddl = "train_mean double, coefficient double, mean_contribution double, mean_abs_contribution double"
    actual = validate_and_collect(
        models.linear_attribution(spark, tiny_dir),
        f"feature string, {stats_ddl}",
        "feature",
    )

    np.testing.assert_allclose(
        actual["train_mean"], train[sorted(NUMERIC_FEATURES)].mean()
    )
    assert (
        actual["mean_abs_contribution"] >= actual["mean_contribution"].abs() - 1e-12
    ).all()


def test_calibration_methods_use_same_temporal_split(spark, tiny_dir):
    metrics_ddl = "fit_rows bigint, test_rows bigint, mean_score double, observed_rate double, log_loss double"
    schema = f"model_name string, calibration string, {metrics_ddl}"
    actual = validate_and_collect(
        forecasters.calibration_comparison(spark, tiny_dir),
        schema,
        "model_name",
        "calibration",
    )
    compared_columns = ["model_name", "fit_rows", "test_rows"]
    expected = (
        run_sql("held_out_threshold", tiny_dir)
        .sort_by("model_name")
        .to_pandas()[compared_columns]
    )

    for calibration in ("raw", "isotonic", "sigmoid"):
        assert np.array_equal(
            actual[actual["calibration"] == calibration][compared_columns], expected
        )


def test_streaming_cleaning_matches_batch(spark, tiny_dir):
    assert_same_rows(
        streams.stream_entries_clean(spark, tiny_dir),
        run_sql("entries_clean", tiny_dir),
    )
