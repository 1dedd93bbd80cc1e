"""Tests for worker overhead from the many short tasks that training a deep tree runs."""

import gc

import numpy as np

from formline.models import histograms


def test_garbage_collection_between_tasks_skips_imported_modules():
    block = (np.array([[0, 1, 1]], np.uint8), np.array([-1, 1, 1], np.int8), None, None)
    root, _ = histograms.to_boosting_step(np.zeros(1, histograms.NODE_DTYPE), 1.0)
    try:
        (sums,) = histograms._compute_partition_histograms(
            (), [2], root, np.array([0]), iter([block])
        )
        is_scanned_by_gc = any(obj is vars(np) for obj in gc.get_objects())
    finally:
        gc.unfreeze()

    assert sums.tolist() == [[[1, 2]], [[-1, 2]]]
    assert not is_scanned_by_gc
