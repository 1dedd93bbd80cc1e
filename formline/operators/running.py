"""Running sum, min, max and last value over ordered groups of any size.

Each segment of a group is a regular window partition. Segments of large groups are also reduced to one partial
aggregate each, and those of the preceding segments are merged into every row. The rows themselves are shuffled once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from formline.operators.segments import OrderedGroups, plan_ordered_groups

_SEGMENT = "_segment"


class Span(Enum):
    """The upper bound of a running aggregate's window frame."""

    EARLIER = -1
    SO_FAR = Window.currentRow
    WHOLE = Window.unboundedFollowing


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that can be computed by merging partial results from consecutive segments.

    Attributes:
        value: the expression to aggregate; nulls are ignored.
        span: the upper bound of the window frame.
        fold: the aggregate function to apply over an ordered window.
        merge: combines the partial results of an earlier and a later segment, either of which may be null.
        needs_order: whether ``fold`` picks the last value, and so cannot be used in a plain ``groupBy``.
    """

    value: Column
    span: Span
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    needs_order: bool = False


def running_sum(value: Column, span: Span = Span.EARLIER) -> RunningAggregate:
    """Define a running sum, which is 0 when the frame has no values."""
    return RunningAggregate(
        value,
        span,
        F.sum,
        lambda earlier, later: _coalesce_zero(earlier) + _coalesce_zero(later),
    )


def running_min(value: Column, span: Span = Span.EARLIER) -> RunningAggregate:
    """Define a running minimum."""
    return RunningAggregate(value, span, F.min, F.least)


def running_max(value: Column, span: Span = Span.EARLIER) -> RunningAggregate:
    """Define a running maximum."""
    return RunningAggregate(value, span, F.max, F.greatest)


def running_last(value: Column, span: Span = Span.EARLIER) -> RunningAggregate:
    """Define a running last non-null value. Wrap columns in a struct to get the last row's values, including nulls."""
    return RunningAggregate(
        value,
        span,
        lambda column: F.last(column, ignorenulls=True),
        lambda earlier, later: F.coalesce(later, earlier),
        needs_order=True,
    )


def with_running_aggregates(
    rows: DataFrame,
    groups: OrderedGroups,
    detail_df: DataFrame | None = None,
    /,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregate columns. The order of ``groups`` must be unique, as ties give nondeterministic results.

    If ``rows`` is already aggregated, its source rows can be passed as ``detail_df``. Segment totals are then computed
    from those, which avoids shuffling the aggregated data a second time.
    """
    window = Window.partitionBy(
        *groups.keys, *([_SEGMENT] if groups.cuts else [])
    ).orderBy(*groups.order)
    local_aggs = {
        name: _aggregate_over_window(window, agg, agg.value, agg.span)
        for name, agg in aggregates.items()
    }
    if not groups.cuts:
        return rows.withColumns(
            {
                name: agg.merge(F.lit(None), local_aggs[name])
                for name, agg in aggregates.items()
            }
        )

    # Safe to broadcast: one row per segment of a large group, so at most 2 * MAX_CUTS rows.
    prefixes_df = F.broadcast(
        _compute_segment_prefixes(
            rows if detail_df is None else detail_df, groups, aggregates
        )
    )
    return (
        groups.with_segment(rows, _SEGMENT)
        .withColumns(local_aggs)
        .join(
            prefixes_df, F.struct(*groups.keys, _SEGMENT) == F.col("_stretch"), "left"
        )
        .withColumns(
            {
                name: _merge_aggregates(agg, F.col(f"_carried_{name}"), F.col(name))
                for name, agg in aggregates.items()
            }
        )
        .drop(_SEGMENT, *prefixes_df.columns)
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based bigint row number within each group."""
    return with_running_aggregates(
        rows,
        plan_ordered_groups(rows, keys, order),
        **{name: running_sum(F.lit(1), Span.SO_FAR)},
    )


def _coalesce_zero(total: Column) -> Column:
    return F.coalesce(total, F.lit(0))


def _aggregate_over_window(
    window: WindowSpec, agg: RunningAggregate, value: Column, span: Span
) -> Column:
    return agg.fold(value).over(
        window.rowsBetween(Window.unboundedPreceding, span.value)
    )


def _merge_aggregates(agg: RunningAggregate, prefix: Column, local: Column) -> Column:
    if agg.span is Span.WHOLE:
        return agg.merge(F.lit(None), F.coalesce(prefix, local))
    return agg.merge(prefix, local)


def _compute_segment_prefixes(
    rows: DataFrame, groups: OrderedGroups, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """For each segment of a large group, aggregate the preceding segments, or all segments for ``Span.WHOLE``."""
    sort_key = F.struct(*groups.order)
    window = Window.partitionBy(*groups.keys).orderBy(_SEGMENT)
    totals, prefixes = [], []
    for name, agg in aggregates.items():
        last_value = F.max_by(agg.value, F.when(agg.value.isNotNull(), sort_key))
        totals.append(
            (last_value if agg.needs_order else agg.fold(agg.value)).alias(name)
        )
        span = Span.WHOLE if agg.span is Span.WHOLE else Span.EARLIER
        prefixes.append(
            _aggregate_over_window(window, agg, F.col(name), span).alias(
                f"_carried_{name}"
            )
        )
    return (
        groups.with_segment(rows.where(groups.is_long()), _SEGMENT)
        .groupBy(*groups.keys, _SEGMENT)
        .agg(*totals)
        .select(F.struct(*groups.keys, _SEGMENT).alias("_stretch"), *prefixes)
    )
