"""Tests for how training data is shuffled and persisted before fitting."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import StorageLevel

from formline.models.boosting import BoostedModel, BoostingSettings, TrainingSet
from tests.support import shuffled_rows

# Use more rows than the learner samples for split candidates, so that row order affects the result.
ROWS = 60_000
SETTINGS = BoostingSettings(tree_depth=2, iterations=2)


@pytest.fixture(scope="module")
def training_set(spark):
    df = spark.range(ROWS).selectExpr(
        "id AS entry_id",
        "id DIV 12 AS race_id",
        "sin(id) AS form",
        "int(sin(id) + cos(7 * id) > 0.5) AS label",
    )
    return TrainingSet.of(df, ["form"])


def test_fit_shuffles_training_data_once(spark, training_set):
    with shuffled_rows(spark) as shuffles:
        training_set.fit(SETTINGS)

    assert [row_count for row_count, _ in shuffles if row_count >= ROWS] == [ROWS]


def test_persisting_to_disk_does_not_change_trees(training_set):
    expected_model = BoostedModel(
        training_set.encoder, SETTINGS.learner().fit(training_set._laid_out())
    )

    np.testing.assert_equal(
        training_set.fit(SETTINGS).node_arrays, expected_model.node_arrays
    )


def test_failed_fit_unpersists_training_data(training_set, monkeypatch):
    captured = []

    def failing_fit(df):
        captured.extend([df, df.storageLevel])
        raise RuntimeError("no trees")

    monkeypatch.setattr(
        BoostingSettings, "learner", lambda _: SimpleNamespace(fit=failing_fit)
    )
    with pytest.raises(RuntimeError, match="no trees"):
        training_set.fit(SETTINGS)

    train_df, level_during_fit = captured
    assert (level_during_fit, train_df.storageLevel) == (
        StorageLevel.DISK_ONLY,
        StorageLevel.NONE,
    )
