"""Binning of numeric columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days of rest between races: the inclusive lower bound of each bin after the first, and the bin labels.
REST_EDGES = (8, 15, 35, 91, 182, 365)
REST_NAMES = ("連闘", "中1週", "中2-4週", "1-3ヶ月", "3-6ヶ月", "6ヶ月-1年", "1年以上")

# Age in years: the inclusive upper bound of each bin except the last, and the bin labels.
AGE_EDGES = (2, 3, 4, 5, 6)
AGE_NAMES = ("2以下", "3", "4", "5", "6", "7以上")


def bucketize(
    value: Column,
    edges: Sequence[float],
    labels: Sequence | None = None,
    *,
    right_closed: bool
) -> Column:
    """Return the value's bin label, which defaults to the zero-based bin index. Nulls stay null.

    ``edges`` are the ascending inner edges. A value on an edge belongs to the lower bin when ``right_closed`` is true.
    """
    labels = range(len(edges) + 1) if labels is None else labels
    bin_expr = F.when(value.isNull(), None)
    for edge, label in zip(edges, labels[:-1], strict=True):
        bin_expr = bin_expr.when(value <= edge if right_closed else value < edge, label)
    return bin_expr.otherwise(labels[-1])


def rest_category(days: Column) -> Column:
    """Bin the number of days between races into a rest category."""
    return bucketize(days, REST_EDGES, REST_NAMES, right_closed=False)


def age_category(age: Column) -> Column:
    """Bin an age in years into an age category."""
    return bucketize(age, AGE_EDGES, AGE_NAMES, right_closed=True)
