"""Tests for the distributed block learner, using ``GBTClassifier`` as the reference."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from formline.models import histograms, learner
from formline.models.boosting import BoostedModel, BoostingSettings, TrainingSet

ROWS = 60_000
FEATURES = ["form", "age", "flag", "gaps", "constant", "jockey"]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(ROWS).selectExpr(
        "id AS entry_id",
        "id DIV 12 AS race_id",
        "sin(id) AS form",
        "id % 7 - 2 AS age",
        "int(id % 11 = 0) AS flag",
        "if(id % 5 = 0, NULL, round(cos(3 * id), 2)) AS gaps",
        "4.5D AS constant",
        "string(id % 97) AS jockey",
        "1.1D + sin(5 * id) AS stake",
        "int(sin(id) + cos(3 * id) / 2 + id % 7 / 9 + id % 97 / 99 + pmod(xxhash64(id), 100) / 30 > 3) AS label",
    )


def fit_reference_model(training_set, settings):
    params = {
        param.name: value
        for param, value in settings.learner().extractParamMap().items()
    }
    return BoostedModel(
        training_set.encoder,
        GBTClassifier()._set(**params).fit(training_set._laid_out()),
    )


@pytest.mark.parametrize("weight", [None, "stake"])
def test_block_learner_trees_match_gbt_classifier(rows, weight):
    training_set = TrainingSet.of(rows, FEATURES, weight)
    settings = BoostingSettings(iterations=10)
    actual = training_set.fit(settings)
    expected = fit_reference_model(training_set, settings)

    for tree, expected_tree in zip(
        actual.node_arrays, expected.node_arrays, strict=True
    ):
        np.testing.assert_equal(tree[:4], expected_tree[:4])
        np.testing.assert_allclose(
            tree.margin, expected_tree.margin, rtol=0, atol=1e-10
        )
    assert actual.importance_shares() == pytest.approx(expected.importance_shares())


def test_deep_tree_margins_match_gbt_classifier_on_training_data(rows):
    training_set = TrainingSet.of(rows, FEATURES)
    settings = BoostingSettings(tree_depth=7, iterations=2)
    actual, expected = (
        model.with_margin(training_set.rows).toArrow().sort_by("entry_id")["margin"]
        for model in (
            training_set.fit(settings),
            fit_reference_model(training_set, settings),
        )
    )

    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-10)


def test_fit_caches_compact_blocks_and_cleans_up_cache_and_checkpoints(
    spark, rows, monkeypatch
):
    training_set = TrainingSet.of(rows, FEATURES)
    settings = BoostingSettings(tree_depth=1, iterations=5)
    expected = training_set.fit(settings)
    sc = spark.sparkContext
    cache_sizes = []
    checkpoint_dir = Path(sc.getCheckpointDir().removeprefix("file:"))
    cached_before = set(sc._jsc.getPersistentRDDs())
    checkpoints_before = set(checkpoint_dir.iterdir())

    def grow_tree_and_record_size(blocks, *args):
        nodes = histograms.grow_tree(blocks, *args)
        cache_sizes.append(
            blocks.map(
                lambda block: sum(array.nbytes for array in block if array is not None)
            ).sum()
        )
        return nodes

    monkeypatch.setattr(learner, "grow_tree", grow_tree_and_record_size)
    monkeypatch.setattr(learner, "_NODES_PER_REWRITE", 1)
    monkeypatch.setattr(learner, "_REWRITES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(histograms, "_FAN_IN", 1)

    np.testing.assert_equal(
        training_set.fit(settings).node_arrays, expected.node_arrays
    )
    assert max(cache_sizes) == ROWS * (len(FEATURES) + 9)
    assert (
        set(sc._jsc.getPersistentRDDs()) <= cached_before
        and set(checkpoint_dir.iterdir()) <= checkpoints_before
    )


def test_single_class_data_produces_trees_without_splits(rows):
    model = TrainingSet.of(rows.withColumn("label", F.lit(0)), FEATURES).fit(
        BoostingSettings(iterations=2)
    )

    assert [len(tree.left) for tree in model.node_arrays] == [1, 1]
    assert model.score(rows).where("predicted = 1").isEmpty()
