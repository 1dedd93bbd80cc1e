"""Tests for concurrent model fitting under the default cache budget."""

import threading
from types import SimpleNamespace

from formline.models.boosting import BoostingSettings, TrainingSet
from formline.workspace import map_concurrently


def test_large_backtest_runs_four_fits_concurrently(spark, monkeypatch):
    start_barrier = threading.Barrier(4, timeout=10)
    rows_per_year = 600_000 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        BoostingSettings,
        "learner",
        lambda _: SimpleNamespace(fit=lambda _: start_barrier.wait()),
    )
    training_sets = [
        TrainingSet(None, spark.range(1), num_years * rows_per_year, is_laid_out=True)
        for num_years in range(1, 5)
    ]

    assert sorted(
        model.trees for model in map_concurrently(spark, TrainingSet.fit, training_sets)
    ) == [0, 1, 2, 3]
