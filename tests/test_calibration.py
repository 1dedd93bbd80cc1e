import numpy as np
import pytest
from formline.queries import forecasters
from tests.support import append_to_table, assert_same_rows, table

GROUP_KEYS = ["group"]


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(8)
    probabilities = rng.random(300)
    labels = (rng.random(300) < probabilities).astype(int)
    return {
        "fine": (probabilities, labels),
        "coarse": (probabilities.round(1), labels),
        "reversed": (1 - probabilities, labels),
        "separated": (probabilities, (probabilities > 0.9).astype(int)),
        "crowded": (0.25 + probabilities / 1e6, (probabilities > 0.97).astype(int)),
        "crowded_with_outlier": (
            np.append(0.25 + probabilities / 1e4, 1.0),
            np.append(labels, 1),
        ),
        "one_score": (np.full(5, 0.3), np.array([1, 0, 0, 1, 0])),
        "one_label": (probabilities[:9], np.zeros(9, dtype=int)),
        "one_row": (np.array([0.0]), np.array([1])),
    }


def compute_reference_isotonic(scores, labels):
    """Fit isotonic regression with the max-min formula: max over start <= i of min over end >= i of the mean label."""
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    sums, counts = (
        np.append(0, np.bincount(inverse, weights).cumsum())
        for weights in (labels, None)
    )
    fitted = [
        max(
            ((sums[i + 1 :] - sums[start]) / (counts[i + 1 :] - counts[start])).min()
            for start in range(i + 1)
        )
        for i in range(len(unique_scores))
    ]
    return unique_scores, fitted


def test_saved_and_refitted_calibrators_agree_on_pending_scores(
    spark, groups, tmp_path, output
):
    scores, labels = groups["fine"]
    pending_scores = [0.0, 0.37, 0.37, 1.0]
    predictions = [("known", score, None) for score in pending_scores] + [
        ("new", 0.5, None)
    ]
    predictions += [("known", score, None) for score in (None, float("nan"), 1.5)] + [
        ("known", 0.5, -1)
    ]
    predictions += [
        ("known", float(score), int(label))
        for score, label in zip(scores, labels, strict=True)
    ]
    records = [
        {
            "prediction_id": prediction_id,
            "model_name": name,
            "score": score,
            "outcome": outcome,
        }
        for prediction_id, (name, score, outcome) in enumerate(predictions)
    ]
    data_dir = str(tmp_path)
    map_dirs = (f"{output}/isotonic", f"{output}/sigmoid")
    append_to_table(data_dir, "predictions", table(spark, "predictions", records))
    forecasters.isotonic_calibration(spark, data_dir, map_dirs[0])
    sigmoid_params = forecasters.sigmoid_calibration(
        spark, data_dir, map_dirs[1]
    ).first()

    expected = records[: len(pending_scores) + 1]
    for record, fitted in zip(
        expected,
        np.interp(pending_scores, *compute_reference_isotonic(scores, labels)),
        strict=False,
    ):
        record["isotonic_score"] = fitted
        record["sigmoid_score"] = 1 / (
            1
            + np.exp(-sigmoid_params.intercept - sigmoid_params.slope * record["score"])
        )
    assert_same_rows(
        forecasters.calibrate_pending_scores(spark, data_dir, map_dirs=map_dirs),
        expected,
    )
    assert_same_rows(forecasters.calibrate_pending_scores(spark, data_dir), expected)
