"""Test sketch estimates against exact statistics."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from formline.operators import profile
from tests.support import get_executed_plan


@pytest.fixture(scope="module")
def rows(spark):
    uniform = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    return spark.range(0, 200_000, 1, 8).select(
        (F.col("id") % 3).cast("string").alias("part"),
        F.when(F.col("id") % 10 > 0, F.floor(F.exp(16 * uniform)).cast("string")).alias(
            "name"
        ),
        F.when(F.col("id") % 7 > 0, F.round(uniform * uniform, 4)).alias("number"),
        F.lit(None).cast("double").alias("no_number"),
        F.lit(None).cast("string").alias("no_name"),
    )


@pytest.fixture(autouse=True)
def merges_in_two_levels(monkeypatch):
    monkeypatch.setattr(profile, "_FAN_IN", 3)


@pytest.fixture(scope="module")
def exact(rows):
    return rows.toPandas()


def test_approx_percentiles_are_input_values_within_rank_tolerance(rows, exact):
    values = np.sort(exact["number"].dropna())
    actual = (
        profile.approx_percentiles(rows, ["number", "no_number"])
        .orderBy("percent_no")
        .collect()
    )

    assert [row[:3] for row in actual] == [
        ("number", percent, len(values)) for percent in range(1, 100)
    ]
    for row in actual:
        min_rank, max_rank = (
            np.searchsorted(values, row.quantile_value, side) / len(values)
            for side in ("left", "right")
        )
        assert min_rank < max_rank
        assert min_rank - 0.001 <= row.percent_no / 100 <= max_rank + 0.001


def test_approx_distinct_counts_are_within_tolerance_per_group_and_overall(rows, exact):
    groups = dict(tuple(exact.groupby("part"))) | {"all": exact}

    for row in profile.approx_distinct_counts(
        rows, {"names": "name", "none": "no_name"}, "part"
    ).collect():
        group = groups.pop(row.part)
        assert (row.row_count, row.none) == (len(group), 0)
        assert row.names == pytest.approx(group["name"].nunique(), rel=0.05)
    assert not groups


def test_approx_frequent_values_are_within_error_bounds(rows, exact):
    counts = exact["name"].value_counts()
    total = len(exact)
    actual = profile.approx_frequent_values(rows, ["name", "no_name"]).collect()

    assert set(counts[counts >= 0.002 * total].index) <= {
        row.cell_value for row in actual
    }
    for row in actual:
        assert (row.column_name, row.total_rows) == ("name", total)
        assert counts[row.cell_value] >= 0.001 * total
        assert row.estimated_rows == pytest.approx(
            counts[row.cell_value], abs=0.001 * total
        )


@pytest.mark.parametrize(
    ("sketch", "name"),
    [(profile.approx_percentiles, "number"), (profile.approx_frequent_values, "name")],
)
def test_sketches_preserve_scan_parallelism(rows, sketch, name):
    assert "Coalesce" not in get_executed_plan(sketch(rows, [name]))
    assert sketch(rows.where("part = 'none'"), [name]).collect() == []
