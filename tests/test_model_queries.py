"""Test the tree-training queries through the public API with few boosting iterations. Most share one stored matrix."""

import shutil
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from formline.cli import main
from formline.evaluation.races import RACE_METRICS, STANDARD_METRICS
from formline.features.matrix import MODEL_FEATURES, NUMERIC_FEATURES
from formline.functions.metrics import ROW_METRICS
from formline.models.boosting import BoostingSettings
from formline.operators.checks import InputError
from formline.plans import training
from formline.queries import (
    entries,
    experiments,
    features,
    forecasters,
    inputs,
    models,
    streams,
)
from formline.sources.versions import get_latest_version_path
from tests.support import (
    append_to_table,
    assert_same_rows,
    validate_and_collect,
    read_output,
    run_sql,
    read_arrow_table,
    table,
)

FAST_BOOSTING_SETTINGS = BoostingSettings(learning_rate=0.3, tree_depth=2, iterations=3)
SCORE_ID_SCHEMA = "entry_id bigint, race_id bigint, horse_no int, label int"


def build_double_columns_ddl(*names):
    return ", ".join(f"{name} double" for name in names)


@pytest.fixture(scope="module")
def matrix_dir(spark, tiny_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("matrix"))
    features.build_model_matrix(spark, tiny_dir, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def call(spark, tiny_dir, matrix_dir):
    return lambda query, **options: query(
        spark,
        tiny_dir,
        settings=FAST_BOOSTING_SETTINGS,
        matrix_dir=matrix_dir,
        **options,
    )


@pytest.fixture(scope="module")
def clean(tiny_dir):
    entries_pdf = (
        run_sql("entries_clean", tiny_dir)
        .to_pandas(date_as_object=False)
        .sort_values("entry_id")
    )
    return entries_pdf.assign(year=entries_pdf["race_date"].dt.year)


@pytest.fixture(scope="module")
def held_out(clean):
    return clean[clean["year"] == 2022].reset_index(drop=True)


@pytest.fixture(scope="module")
def model_dir(spark, tiny_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("model"))
    models.train_and_score(spark, tiny_dir, output_dir, settings=FAST_BOOSTING_SETTINGS)
    return output_dir


def test_training_from_stored_matrix_matches_training_from_raw_entries(
    spark, call, model_dir, held_out
):
    scores = call(models.train_and_score)
    actual = validate_and_collect(
        scores, f"{SCORE_ID_SCHEMA}, score double, predicted int", "entry_id"
    )

    assert list(actual["label"]) == list(held_out["finish"] <= 3)
    assert_same_rows(scores, read_output(spark, model_dir, "scores"), tolerance=1e-12)


def test_winner_scores_use_win_target(spark, tiny_dir, call, held_out):
    scores = models.winner_scores(spark, tiny_dir, settings=FAST_BOOSTING_SETTINGS)
    actual = validate_and_collect(
        scores, f"{SCORE_ID_SCHEMA}, score double, is_top_pick boolean", "entry_id"
    )
    top_pick_scores = (
        actual[actual["is_top_pick"]].set_index("race_id")["score"].sort_index()
    )

    assert list(actual["label"]) == list(held_out["finish"] == 1)
    assert top_pick_scores.equals(actual.groupby("race_id")["score"].max())
    with pytest.raises(InputError, match="target='top3'"):
        call(models.winner_scores)


def test_odds_weighted_scores_include_sample_weights(call, held_out):
    schema = (
        "entry_id bigint, race_id bigint, label int, sample_weight double, score double"
    )
    actual = validate_and_collect(call(models.odds_weighted_scores), schema, "entry_id")

    np.testing.assert_allclose(actual["sample_weight"], np.log1p(held_out["odds"]))


def test_cross_calibrated_scores_are_probabilities(call, held_out):
    score_columns = ["isotonic_score", "sigmoid_score"]
    actual = validate_and_collect(
        call(models.cross_calibrated_scores),
        f"{SCORE_ID_SCHEMA}, {build_double_columns_ddl(*score_columns)}",
        "entry_id",
    )

    assert actual["entry_id"].equals(held_out["entry_id"])
    assert all(actual[name].between(0, 1).all() for name in score_columns)


def test_feature_importances_are_ranked_in_descending_order(
    spark, call, model_dir, clean
):
    schema = "feature string, train_rows bigint, importance double, feature_rank int"
    actual = validate_and_collect(
        call(models.feature_importance), schema, "feature_rank"
    )
    importances = training.load_model(spark, model_dir).importance_shares()

    assert list(actual["feature"]) == sorted(
        MODEL_FEATURES, key=lambda name: (-importances[name], name)
    )
    assert list(actual["feature_rank"]) == list(range(1, 18))
    assert set(actual["train_rows"]) == {(clean["year"] < 2022).sum()}


def test_saved_model_explanations_agree_on_log_loss(call, model_dir, held_out):
    loss_schema = f"feature string, test_rows bigint, {build_double_columns_ddl('base_loss', 'shuffled_loss', 'loss_increase')}"
    curve_schema = f"iteration int, train_rows bigint, {build_double_columns_ddl('train_f1', 'train_log_loss', 'test_f1')}"
    shapley_schema = f"entry_id bigint, feature string, {build_double_columns_ddl('contribution', 'base_value', 'margin')}"
    explain = partial(call, model_dir=model_dir)
    permutation_importance = validate_and_collect(
        explain(models.shuffled_feature_importance), loss_schema, "feature"
    )
    curve = validate_and_collect(
        explain(models.training_curve),
        f"{curve_schema}, test_log_loss double",
        "iteration",
    )
    shapley_values = validate_and_collect(
        explain(models.shapley_contributions, background_rows=50),
        shapley_schema,
        "entry_id",
        "feature",
    )

    margins = (
        shapley_values.groupby("entry_id")["contribution"].sum().to_numpy()
        + shapley_values["base_value"][0]
    )
    loss = np.logaddexp(0, np.where(held_out["finish"] <= 3, -margins, margins)).mean()
    assert [
        permutation_importance["base_loss"][0],
        curve["test_log_loss"].iloc[-1],
    ] == pytest.approx([loss, loss])


def test_batch_and_streaming_card_scores_match(spark, tiny_dir, call):
    schema = "card_id bigint, race_id bigint, horse_no int, horse string, score double, pick_rank int"
    batch_scores = validate_and_collect(
        call(models.score_race_cards), schema, "card_id"
    )
    schema = "card_id bigint, race_id bigint, horse_no int, last_finish_order int, field_size bigint, score double"
    stream_scores = validate_and_collect(
        streams.stream_card_scores(spark, tiny_dir, settings=FAST_BOOSTING_SETTINGS),
        schema,
        "card_id",
    )

    assert batch_scores[["card_id", "score"]].equals(
        stream_scores[["card_id", "score"]]
    )


@pytest.mark.parametrize(
    "query",
    [models.publish_model_scores, models.score_race_cards, streams.stream_card_scores],
)
def test_job_that_reuses_entries_parses_them_once(spark, tiny_dir, monkeypatch, query):
    raw = inputs.raw_entries(spark, tiny_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        inputs, "raw_entries", lambda *_: raw.mapInArrow(count_rows, raw.schema)
    )

    assert query(spark, tiny_dir, settings=FAST_BOOSTING_SETTINGS).collect()
    assert rows_read.value == raw.count()


def test_ablation_and_backtest_agree_on_base_model(call, clean):
    metrics_ddl = build_double_columns_ddl(
        "roc_auc", "f1_score", "precision_at_3", "ndcg_at_3"
    )
    schema = f"feature_set string, feature_count int, test_rows bigint, {metrics_ddl}"
    ablation = validate_and_collect(
        call(models.feature_ablation), schema, "feature_set"
    ).set_index("feature_set")
    schema = f"test_year int, train_rows long, test_rows long, positives long, {build_double_columns_ddl('roc_auc', *RACE_METRICS)}"
    backtest = validate_and_collect(
        call(models.walk_forward_backtest), schema, "test_year"
    ).set_index("test_year")

    expected_feature_counts = {
        "base": 17,
        "no_performance": 16,
        "no_time": 13,
        "no_track": 15,
        "with_odds": 18,
    }
    assert dict(ablation["feature_count"]) == expected_feature_counts
    assert dict(backtest["train_rows"]) == {
        year: (clean["year"] < year).sum() for year in range(2019, 2023)
    }
    assert backtest["roc_auc"][2022] == pytest.approx(ablation["roc_auc"]["base"])


def test_evaluation_is_deduplicated_across_paths_and_included_in_report(
    spark, call, tmp_path, output
):
    metrics_ddl = build_double_columns_ddl("threshold", *ROW_METRICS, *RACE_METRICS)
    metrics = call(models.evaluate_fixed_model, output=str(tmp_path / "here"))
    best_threshold_metrics = validate_and_collect(
        metrics,
        f"cut_name string, test_rows bigint, positives bigint, {metrics_ddl}",
        "cut_name",
    ).iloc[0]
    shutil.copytree(tmp_path / "here", tmp_path / "there")
    for dir_name in ("here", "there"):
        history = experiments.load_run_history(
            spark, str(tmp_path / dir_name), output, from_files=True
        )
    report = experiments.model_report(spark, str(tmp_path / "here"), from_files=True)

    assert history.count() == len(STANDARD_METRICS) + len(MODEL_FEATURES)
    assert (
        history.where("item_name = 'f1_score'").first().item_value
        == best_threshold_metrics["f1_score"]
    )
    assert f"f1_score: {best_threshold_metrics['f1_score']:.3f}" in str(
        report.collect()
    )


def test_recorded_run_is_compared_with_previous_run(spark, tiny_dir, call, output):
    schema = "section_name string, item_name string, item_value double, run_count bigint, previous_run_id bigint"
    schema = f"{schema}, previous_value double, value_change double"
    key_columns = ["section_name", "item_name"]
    record_run = partial(
        call, models.evaluation_to_history, output=output, experiment="trial run"
    )
    first_run = validate_and_collect(record_run(), schema, *key_columns).set_index(
        "item_name"
    )
    isotonic_metrics = (
        read_output(spark, f"{output}/evaluation", "metrics")
        .where("calibration = 'isotonic'")
        .first()
    )
    for _ in range(2):
        second_run = record_run(
            evaluation="fixed", run_time=datetime(2024, 1, 2, tzinfo=UTC)
        )
    second_run = validate_and_collect(second_run, schema, *key_columns).set_index(
        "item_name"
    )
    prior_run_counts = (
        run_sql("load_run_history", tiny_dir).to_pandas().groupby(key_columns).size()
    )

    assert sorted(first_run.index) == sorted(STANDARD_METRICS + MODEL_FEATURES)
    assert all(
        first_run["item_value"][name] == isotonic_metrics[name]
        for name in STANDARD_METRICS
    )
    assert first_run["previous_run_id"].isna().all()
    assert second_run["value_change"].equals(
        second_run["item_value"] - first_run["item_value"]
    )
    assert (
        second_run["run_count"]["f1_score"]
        == prior_run_counts["metrics", "f1_score"] + 2
    )
    assert "Runs recorded: 2." in str(
        read_output(spark, f"{output}/report", "blocks").collect()
    )


@pytest.mark.parametrize("highest_id", [10**9, 2**63 - 1])
def test_publishing_replaces_same_model_scores_and_updates_reports(
    spark, tiny_dir, model_dir, tmp_path, highest_id
):
    late_prediction = {
        "model_name": "other",
        "scored_at": datetime(2023, 1, 1, tzinfo=UTC),
        "prediction_id": highest_id,
    }
    extra_predictions = table(
        spark,
        "predictions",
        [
            late_prediction,
            late_prediction | {"model_name": "own_model", "prediction_id": -5},
        ],
    )
    append_to_table(tmp_path, "predictions", read_arrow_table(tiny_dir, "predictions"))
    append_to_table(tmp_path, "predictions", extra_predictions)
    append_to_table(
        tmp_path, "race_entries", read_arrow_table(tiny_dir, "race_entries")
    )
    output = str(tmp_path / "output")
    published = models.publish_model_scores(
        spark, str(tmp_path), output, model_dir=model_dir
    )
    prediction_ddl = "prediction_id long, model_name string, race_id long, horse_no int, scored_at timestamp, score double"
    actual = validate_and_collect(
        published,
        f"entry_id bigint, {prediction_ddl}, outcome int, horse string, list_rank int",
        "entry_id",
    )
    prediction_log = read_output(spark, output, "predictions.parquet")
    log_dir = get_latest_version_path(spark, output)

    expected = (
        read_output(spark, model_dir, "scores")
        .withColumnRenamed("label", "outcome")
        .drop("predicted")
    )
    assert_same_rows(published.select(*expected.columns), expected, tolerance=0)
    assert published.where(
        "unix_seconds(scored_at) % 86400 != 0 OR year(scored_at) != 2022"
    ).isEmpty()
    ranks = actual.sort_values(["score", "prediction_id"], ascending=[False, True])[
        "list_rank"
    ]
    assert list(ranks[:10]) == list(range(1, 11)) and ranks[10:].isna().all()
    expected_count = (
        read_arrow_table(tiny_dir, "predictions").num_rows + 1 + len(actual)
    )
    assert prediction_log.agg(
        F.count("*"), F.count_distinct("prediction_id")
    ).first() == (expected_count, expected_count)
    append_to_table(log_dir, "race_entries", read_arrow_table(tiny_dir, "race_entries"))
    for report in (
        forecasters.top_predictions,
        forecasters.threshold_grid,
        forecasters.race_metrics_by_segment,
    ):
        assert_same_rows(
            read_output(spark, output, report.__name__), report(spark, log_dir)
        )


def test_cli_runs_end_to_end_from_raw_files_to_calibrated_metrics(
    spark, tiny_dir, tmp_path, output
):
    for file in read_arrow_table(tiny_dir, "entry_files").to_pylist():
        feed_dir = Path(tmp_path, "raw", f"feed {file['file_id']}")
        feed_dir.mkdir(parents=True)
        (feed_dir / f"{file['file_year']}.csv").write_bytes(file["file_bytes"])
    shutil.copytree(tmp_path / "raw", tmp_path / "moved here")
    options = [
        "--from-files",
        "--learning-rate",
        "0.3",
        "--tree-depth",
        "2",
        "--iterations",
        "3",
    ]
    assert (
        main(
            [
                "files_to_evaluation",
                "--data",
                f"{tmp_path}/raw",
                "--output",
                output,
                *options,
            ]
        )
        == 0
    )
    metrics = models.files_to_evaluation(
        spark,
        f"{tmp_path}/moved here",
        f"{output}2",
        settings=FAST_BOOSTING_SETTINGS,
        from_files=True,
    )

    counts_ddl = "loaded_rows long, clean_rows long, train_rows long, test_rows long, positives long, races long"
    actual = validate_and_collect(
        metrics,
        f"calibration string, {counts_ddl}, {build_double_columns_ddl(*STANDARD_METRICS)}",
        "calibration",
    )
    assert set(actual["loaded_rows"]) == {
        entries.load_entry_files(spark, tiny_dir).count()
    }
    assert_same_rows(
        read_output(spark, output, "scores"), read_output(spark, f"{output}2", "scores")
    )
    compared_columns = ["file_id", "record_no", "label", *NUMERIC_FEATURES]
    assert_same_rows(
        read_output(spark, output, "matrix")
        .where("split_name != 'later'")
        .select(*compared_columns),
        features.files_to_feature_sets(
            spark, f"{tmp_path}/raw", from_files=True
        ).select(*compared_columns),
    )
    recomputed_metrics = models.evaluate_calibrated_models(
        spark, "unused", settings=FAST_BOOSTING_SETTINGS, matrix_dir=output
    )
    assert_same_rows(recomputed_metrics, metrics.drop("loaded_rows", "clean_rows"))


def test_rejects_directory_without_model_matrix(spark, tiny_dir, model_dir):
    with pytest.raises(InputError, match="no model matrix"):
        models.train_and_score(
            spark,
            tiny_dir,
            settings=replace(FAST_BOOSTING_SETTINGS, iterations=1),
            matrix_dir=model_dir,
        )
