import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from formline.evaluation import curves, races
from formline.evaluation.head_to_head import compare_models
from formline.evaluation.predictions import BY_MODEL, filter_valid_predictions
from tests.support import assert_same_rows, run_sql, make_scored_df, table


def test_race_metrics_match_hand_computed_values(spark):
    labels_by_race = {
        1: [1, 0, 1, 1, 0],
        2: [1, 1, 1, 1],
        3: [0, 0, 0],
        4: [1, 0],
        None: [1, 1, 1],
    }
    records = [
        {
            "model_name": "m",
            "race_id": race_id,
            "score": 0.9 - rank / 10,
            "outcome": label,
        }
        for race_id, labels in labels_by_race.items()
        for rank, label in enumerate(labels)
    ]
    scored_df = filter_valid_predictions(table(spark, "predictions", records))

    metrics = (
        races.evaluate_ranking(scored_df, BY_MODEL, "prediction_id")
        .drop(*BY_MODEL)
        .first()
    )
    assert tuple(metrics) == pytest.approx(
        (3, 0.555556, 0.472222, 0.666667, 0.567973), abs=1e-6
    )


def test_f1_ties_resolve_to_lowest_threshold(spark):
    scored_df = make_scored_df(
        spark,
        clear=([0.1, 0.35, 0.4, 0.8], [0, 1, 0, 1]),
        tied=([0.9, 0.8, 0.7, 0.6], [1, 0, 0, 1]),
    )

    thresholds_df = (
        curves.find_best_threshold(scored_df, ["group"])
        .orderBy("group")
        .select("best_threshold", "f1_score")
    )
    assert thresholds_df.collect() == [(0.35, 0.8), (0.6, 2 / 3)]


def test_bin_pruning_matches_brute_force_threshold_search(spark, short_segments):
    rng = random.Random(10)
    groups = {}
    for i in range(150):
        scores = [
            rng.choice([0.0, 0.25, 0.5]) + rng.randrange(9) / 1e6
            for _ in range(rng.randint(1, 30))
        ]
        positive_rate = rng.choice([0, 0.2, 0.5, 1])
        groups[f"group {i}"] = (
            scores,
            [int(rng.random() < positive_rate) for _ in scores],
        )

    def find_threshold_brute_force(scores, labels):
        def compute_f1(threshold):
            selected_labels = [
                label
                for score, label in zip(scores, labels, strict=True)
                if score >= threshold
            ]
            return Fraction(
                2 * sum(selected_labels), len(selected_labels) + sum(labels)
            )

        return max(sorted(scores), key=compute_f1)

    thresholds_df = curves.find_best_threshold(
        make_scored_df(spark, **groups), ["group"]
    ).select("group", "best_threshold")
    assert dict(thresholds_df.collect()) == {
        name: find_threshold_brute_force(*pair) for name, pair in groups.items()
    }


def test_approximate_threshold_is_within_tolerance_when_scores_fall_in_one_bin(spark):
    rng = random.Random(6)
    probabilities = [rng.random() for _ in range(20_000)]
    labels = [int(rng.random() < p**3) for p in probabilities]
    groups = {
        "even": (probabilities, labels),
        "crowded": ([0.5 + p / 1e9 for p in probabilities], labels),
    }
    scored_df = make_scored_df(spark, **groups)

    exact_f1 = {
        row.group: row.f1_score
        for row in curves.find_best_threshold(scored_df, ["group"]).collect()
    }
    for row in curves.near_best_cut(scored_df, ["group"]).collect():
        selected_labels = [
            label
            for score, label in zip(*groups[row.group], strict=True)
            if score >= row.best_threshold
        ]
        assert row.f1_score == 2 * sum(selected_labels) / (
            len(selected_labels) + sum(labels)
        )
        assert 0 <= exact_f1.pop(row.group) - row.f1_score <= 0.002
    assert not exact_f1


def test_batched_comparison_matches_sql_for_races_with_many_models(spark):
    rng = random.Random(7)
    records = [
        {
            "model_name": f"m{model_id}",
            "race_id": race_id,
            "score": rng.random(),
            "outcome": rng.randint(0, 1),
        }
        for race_id in range(12)
        for model_id in rng.sample(range(25), rng.choice([1, 2, 20]))
        for _ in range(4)
    ]
    predictions_df = table(spark, "predictions", records)
    race_metrics_df = races.compute_race_metrics(
        filter_valid_predictions(predictions_df), BY_MODEL, [F.desc("score")]
    )

    expected = run_sql("model_pair_comparison", predictions=predictions_df.toArrow())
    assert_same_rows(compare_models(race_metrics_df, models_per_panel=3), expected)
