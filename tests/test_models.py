"""Model tests use few boosting iterations, which exercises the same code as the defaults in a fraction of the time."""

import math
import threading
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from formline.evaluation.curves import compute_threshold_free_metrics
from formline.evaluation.races import with_top_pick
from formline.features.cleaning import clean_entries
from formline.features.matrix import MODEL_FEATURES, NUMERIC_FEATURES, split
from formline.models import linear
from formline.models.boosting import (
    CACHED_ROWS_SETTING,
    TUNED_SETTINGS,
    BoostingSettings,
    TrainingSet,
    task_count,
)
from formline.models.encoder import FeatureEncoder
from formline.operators.checks import InputError
from formline.plans import training
from formline.session import session_setting
from formline.sources.tables import read_table, create_local_dataframe
from formline.workspace import map_concurrently
from tests.support import (
    assert_same_rows,
    collect_column,
    raw_entries,
    read_output,
    run_sql,
)

FAST_BOOSTING_SETTINGS = BoostingSettings(learning_rate=0.3, tree_depth=2, iterations=6)


@pytest.fixture(scope="module")
def matrix(spark, small_dir):
    raw = read_table(spark, small_dir, "race_entries")
    return training.prepare_matrix(raw, extra=["horse", "sample_weight", "log_odds"])


@pytest.fixture(scope="module")
def trained(matrix, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("trained"))
    training.train_and_score(matrix, output_dir, FAST_BOOSTING_SETTINGS)
    return output_dir


@pytest.fixture(scope="module")
def model(spark, trained):
    return training.load_model(spark, trained)


@pytest.fixture(scope="module")
def scores(spark, trained):
    return read_output(spark, trained, "scores")


def quality(scores, score_column="score"):
    return compute_threshold_free_metrics(
        scores.select(
            F.lit(0).alias("all"), F.col(score_column).alias("score"), "label"
        ),
        ["all"],
    ).first()


def recompute_metrics_with_sql(scores, model_name, score_column="score"):
    """Compute the standard metrics for saved scores using the reference SQL for logged predictions."""
    id_columns = [
        F.col("entry_id").alias("prediction_id"),
        F.lit(model_name).alias("model_name"),
        "race_id",
        "horse_no",
    ]
    predictions = scores.select(
        *id_columns, F.col(score_column).alias("score"), F.col("label").alias("outcome")
    )
    return (
        run_sql("record_evaluations", predictions=predictions.toArrow())
        .drop_columns("model_name")
        .to_pylist()[0]
    )


def test_model_exceeds_minimum_auc_on_test_split(matrix, scores):
    metrics = quality(scores)

    assert metrics.row_count == split(matrix, "test").count()
    assert metrics.roc_auc > 0.65
    assert scores.where(
        "score not between 0 and 1 or predicted != int(score > 0.5)"
    ).isEmpty()


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        (TUNED_SETTINGS, (0.1817321323824161, 10, 688)),
    ],
)
def test_learner_uses_configured_hyperparameters_without_extra_constraints(
    spark, settings, expected
):
    learner = settings.learner()

    assert (
        learner.getStepSize(),
        learner.getMaxDepth(),
        learner.getMaxIter(),
        learner.getSeed(),
    ) == (*expected, 42)
    assert (learner.getMinInfoGain(), learner.getMinWeightFractionPerNode()) == (0, 0)
    assert (learner.getMinInstancesPerNode(), learner.getSubsamplingRate()) == (1, 1)


def test_tuned_settings_grow_deep_trees_in_every_iteration(matrix):
    deep_model = training.fit_model(matrix, replace(TUNED_SETTINGS, iterations=33))

    assert [len(tree.leaves) > 100 for tree in deep_model.node_arrays] == [True] * 33


def test_fit_is_independent_of_partitioning_and_test_labels(matrix, scores):
    masked_df = matrix.withColumn(
        "label", F.when(F.col("split_name") == "train", F.col("label")).otherwise(0)
    )
    refit_scores = training.fit_model(
        masked_df.repartition(5), FAST_BOOSTING_SETTINGS
    ).score(split(matrix, "test"))

    assert_same_rows(refit_scores.select(*scores.columns), scores, tolerance=1e-12)


@pytest.mark.parametrize("rows", [1_800_000, 18_000_001, 108_000_000])
def test_task_count_bounds_partition_size_and_is_multiple_of_cores(rows):
    num_tasks = task_count(rows, cores=12)

    assert 50_000 <= rows / num_tasks <= 500_000
    assert num_tasks % 12 == 0


@pytest.mark.parametrize(("rows_per_core", "expected"), [(25, 4), (40, 2), (500, 1)])
def test_cache_budget_limits_concurrent_fits(
    spark, monkeypatch, rows_per_core, expected
):
    active_fits = []
    concurrency_samples = []
    condition = threading.Condition()

    def fake_fit(df):
        with condition:
            active_fits.append(df)
            concurrency_samples.append(len(active_fits))
            condition.notify_all()
            condition.wait_for(lambda: max(concurrency_samples) > expected, timeout=0.5)
            active_fits.pop()

    monkeypatch.setattr(
        BoostingSettings, "learner", lambda _: SimpleNamespace(fit=fake_fit)
    )
    training_set = TrainingSet(
        None,
        spark.range(1),
        rows_per_core * spark.sparkContext.defaultParallelism,
        is_laid_out=True,
    )
    with session_setting(spark, CACHED_ROWS_SETTING, "100"):
        map_concurrently(spark, training_set.fit, [FAST_BOOSTING_SETTINGS] * 4)

    assert (len(concurrency_samples), max(concurrency_samples)) == (4, expected)


def test_upweighting_long_shots_lowers_mean_score(matrix, scores, output):
    weighted_scores = training.train_and_score(
        matrix, output, FAST_BOOSTING_SETTINGS, weight="sample_weight"
    )

    assert weighted_scores.count() == scores.count()
    assert (
        weighted_scores.agg(F.avg("score")).first()[0]
        < scores.agg(F.avg("score")).first()[0] - 0.03
    )


def test_empty_training_data_raises_input_error(spark, matrix):
    with pytest.raises(InputError, match="no training rows"):
        training.fit_model(split(matrix, "test"))
    with pytest.raises(InputError, match="no data"):
        training.prepare_matrix(raw_entries(spark, [{"finish": "中止"}]))


def test_target_encoding_does_not_leak_own_label(spark):
    rows = [(1, 1, "once", None), (2, 0, "other", 5.0)]
    train = create_local_dataframe(
        spark, rows, "race_id bigint, label int, jockey string, time double"
    )
    encoder = FeatureEncoder.fit(train, ["jockey", "time"])

    assert collect_column(
        encoder.encode(train, for_training=True), "encoded", "race_id"
    ) == [[0.5, 4.0], [0.5, 5.0]]
    assert collect_column(encoder.encode(train), "encoded", "race_id") == [
        [11 / 21, 4.0],
        [10 / 21, 5.0],
    ]
    assert (
        encoder.encode(train.withColumn("jockey", F.lit("new"))).first().encoded[0]
        == 0.5
    )


def test_each_race_has_one_top_pick(scores):
    actual = with_top_pick(scores, "entry_id").toPandas()
    ordered = actual.sort_values(
        ["score", "horse_no", "entry_id"], ascending=[False, True, True]
    )

    assert set(actual[actual["is_top_pick"]]["entry_id"]) == set(
        ordered.groupby("race_id").head(1)["entry_id"]
    )


def test_score_cards_ranks_runners_and_overwrites_rescored_races(
    spark, small_dir, model, output
):
    cards = read_table(spark, small_dir, "race_cards")
    entries = clean_entries(read_table(spark, small_dir, "race_entries"))
    picks = training.score_cards(model, cards, entries, output).toPandas()
    ordered = picks.sort_values(
        ["score", "horse_no", "card_id"], ascending=[False, True, True]
    )

    assert sorted(picks["card_id"]) == sorted(
        run_sql("race_card_features", small_dir)["card_id"].to_pylist()
    )
    assert list(ordered["pick_rank"]) == list(ordered.groupby("race_id").cumcount() + 1)

    pick_to_rescore = picks[picks["pick_rank"] == 5].iloc[0]
    single_card_df = cards.where(F.col("card_id") == int(pick_to_rescore["card_id"]))
    updated_picks = training.score_cards(
        model, single_card_df, entries, output
    ).toPandas()
    assert list(
        updated_picks[updated_picks["race_id"] == pick_to_rescore["race_id"]][
            "pick_rank"
        ]
    ) == [1]
    assert (
        len(updated_picks) == (picks["race_id"] != pick_to_rescore["race_id"]).sum() + 1
    )
    with pytest.raises(InputError, match="jockey"):
        training.score_cards(model, cards.drop("jockey"), entries, output)


def fit_newton_logistic_regression(features, labels):
    design = np.column_stack([np.ones(len(labels)), features])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ weights))
        weights += np.linalg.solve(
            (design.T * (probs * (1 - probs))) @ design, design.T @ (labels - probs)
        )
    return weights


def test_odds_baseline_matches_numpy_reference(spark, tiny_dir):
    entries_pdf = (
        run_sql("entries_clean", tiny_dir)
        .to_pandas(date_as_object=False)
        .query("odds > 0")
    )
    train = entries_pdf[entries_pdf["race_date"].dt.year < 2022]
    test = entries_pdf[entries_pdf["race_date"].dt.year == 2022]

    actual = linear.evaluate_odds_baseline(
        clean_entries(read_table(spark, tiny_dir, "race_entries"))
    ).orderBy("target_name")
    for row, max_finish in zip(actual.collect(), (3, 1), strict=True):
        intercept, slope = fit_newton_logistic_regression(
            np.log(train["odds"]), (train["finish"] <= max_finish).to_numpy()
        )
        is_correct = (intercept + slope * np.log(test["odds"]) > 0) == (
            test["finish"] <= max_finish
        )
        assert row[1:6] == pytest.approx(
            (len(train), len(test), intercept, slope, is_correct.mean()), abs=1e-9
        )


def test_linear_attribution_matches_numpy_reference(matrix):
    with_constant = matrix.withColumn(
        "constant", F.when(F.col("entry_id") % 2 == 0, 55.1)
    )
    matrix_pdf = matrix.toPandas()
    feature_names = list(NUMERIC_FEATURES)
    is_train = matrix_pdf["split_name"] == "train"
    means = matrix_pdf[is_train][feature_names].mean()
    centered = (matrix_pdf[feature_names] - means).fillna(0)
    weights = dict(
        zip(
            feature_names,
            fit_newton_logistic_regression(
                centered[is_train], matrix_pdf[is_train]["label"].to_numpy()
            )[1:],
            strict=True,
        )
    )

    actual = {
        row.feature: row[1:]
        for row in linear.compute_linear_contributions(
            with_constant, [*feature_names, "constant"]
        ).collect()
    }
    assert actual.pop("constant") == (55.1, 0, 0, 0)
    for name, stats in actual.items():
        contributions = (
            weights[name] * centered[matrix_pdf["split_name"] == "test"][name]
        )
        assert stats == pytest.approx(
            (
                means[name],
                weights[name],
                contributions.mean(),
                contributions.abs().mean(),
            ),
            abs=1e-9,
        )


@pytest.mark.parametrize(
    "rows", [[], [(1.0, 1), (1.0, 0)], [(1.0, 0), (2.0, 0)], [(1.0, 0), (2.0, 1)]]
)
def test_logistic_fit_returns_finite_coefficients_for_degenerate_data(spark, rows):
    fitted = linear.LogisticModel.fit(
        create_local_dataframe(spark, rows, "x double, label int"), ["x"]
    )

    assert math.isfinite(fitted.intercept) and math.isfinite(fitted.coefficients["x"])
