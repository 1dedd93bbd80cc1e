"""Point-in-time features computed from each horse's prior starts.

``with_history`` makes the only pass over each horse's starts. The feature groups are column expressions on its result,
and Catalyst prunes the running aggregates that a query does not use.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.config import BAD_GOINGS
from formline.functions.bins import rest_category
from formline.operators.checks import get_existing_columns, require_columns
from formline.operators.running import (
    RunningAggregate,
    running_last,
    running_min,
    running_sum,
    with_running_aggregates,
)
from formline.operators.segments import plan_ordered_groups

# Minimum number of prior bad-track starts for a horse to count as experienced on bad tracks.
MIN_BAD_TRACK_STARTS = 2

ENTRY_ID = ("entry_id",)

# Struct column holding a horse's aggregates over prior starts that are not in the input rows.
CAREER = "career"

# Columns carried forward from the previous start, mapped to their lag feature names.
_LAG_COLUMNS = {
    "race_date": "last_race_date",
    "finish": "last_finish_order",
    "race_class": "last_class",
    "final_3f": "last_final_3f",
}


def is_bad_track(bad_goings: Sequence[str] = BAD_GOINGS) -> Column:
    """Return whether the row's going is in ``bad_goings``, or false if it is null."""
    return F.coalesce(F.col("going").isin(list(bad_goings)), F.lit(False))


def with_history(
    entries: DataFrame,
    row_id: Sequence[str] = ENTRY_ID,
    bad_goings: Sequence[str] = BAD_GOINGS,
    unjoined: DataFrame | None = None,
) -> DataFrame:
    """Add each horse's lag features, running totals over prior starts and best prior closing time.

    Starts are ordered by date, race and ``row_id``. A row with a null horse has no history. A row with a null
    ``finish`` is a declared runner: it only uses starts from earlier days and does not contribute to any history.
    Features based on the optional columns ``race_class`` and ``final_3f`` are omitted when those are absent. If the
    input has a ``CAREER`` column, it is merged into the running aggregates.

    When ``entries`` is the result of a lookup join, pass the pre-join rows as ``unjoined``. Long careers are then
    detected and aggregated from those rows, so the join runs only once.
    """
    require_columns(
        entries,
        [*row_id, "horse", "race_date", "race_id", "finish", "going"],
        "clean entries",
    )
    helper_columns = {
        "is_bad_track": is_bad_track(bad_goings).cast("int"),
        "_nameless": F.when(F.col("horse").isNull(), F.concat_ws("/", *row_id)),
    }
    prepared_df = entries.withColumns(helper_columns)
    starts = prepared_df if unjoined is None else unjoined.withColumns(helper_columns)
    order_by = ["race_date", _has_result(), "race_id", *row_id]
    horse_groups = plan_ordered_groups(
        starts, ["horse", "_nameless"], order_by, sample_by=row_id
    )
    aggregates = _career_aggregates(*get_existing_columns(entries, _LAG_COLUMNS))
    history = with_running_aggregates(prepared_df, horse_groups, starts, **aggregates)
    if CAREER in entries.columns:
        history = history.withColumns(_merge_career_totals(aggregates))
    return history.select("*", "_previous.*").drop("_previous", "_nameless", CAREER)


def career_totals(
    entries: DataFrame, bad_goings: Sequence[str] = BAD_GOINGS
) -> DataFrame:
    """Aggregate each horse's entries into ``last_date`` and ``CAREER``, merging any existing ``CAREER`` totals."""
    aggregates = _career_aggregates(*get_existing_columns(entries, _LAG_COLUMNS))
    sort_key = F.struct("race_date", "race_id", "entry_id")
    totals = [
        (
            F.max_by(agg.value, sort_key) if agg.needs_order else agg.fold(agg.value)
        ).alias(name)
        for name, agg in aggregates.items()
    ]
    prior_totals = [
        F.first(name).alias(name) for name in get_existing_columns(entries, [CAREER])
    ]
    starts = entries.dropna(subset="horse").withColumn(
        "is_bad_track", is_bad_track(bad_goings).cast("int")
    )
    horses = starts.groupBy("horse").agg(
        F.max("race_date").alias("last_date"), *totals, *prior_totals
    )
    if prior_totals:
        horses = horses.withColumns(_merge_career_totals(aggregates))
    return horses.select("horse", "last_date", F.struct(*aggregates).alias(CAREER))


def with_rest_features(history: DataFrame) -> DataFrame:
    """Add the days since the previous start, the rest category and flags for available previous-start data."""
    return history.withColumns(
        _rest_features(has_times="last_final_3f" in history.columns)
    )


def with_track_features(history: DataFrame, *, on_any_going: bool = False) -> DataFrame:
    """Add the mean prior finish overall and on bad tracks, and their difference (negative is better on bad tracks).

    The bad-track mean is only set for starts that are themselves on a bad track, unless ``on_any_going`` is true.
    Means are null when there is no history; see ``fill_track_means``.
    """
    return history.withColumns(_track_features(on_any_going=on_any_going))


def fill_track_means(
    features: DataFrame, *, before_year: int | None = None
) -> DataFrame:
    """Impute a null overall mean with the column mean, and a null bad-track mean with the row's overall mean.

    By default the column mean is computed over all rows, which leaks later years into earlier ones. Set
    ``before_year`` to use only the races before that year.
    """
    reference_df = (
        features
        if before_year is None
        else features.where(F.year("race_date") < before_year)
    )
    overall_mean = F.coalesce(
        "all_tracks_avg_rank", reference_df.agg(F.avg("all_tracks_avg_rank")).scalar()
    )
    imputed_df = features.withColumn("all_tracks_avg_rank", overall_mean)
    return imputed_df.withColumn(
        "bad_tracks_avg_rank", F.coalesce("bad_tracks_avg_rank", "all_tracks_avg_rank")
    )


def horse_state(
    entries: DataFrame, bad_goings: Sequence[str] = BAD_GOINGS
) -> DataFrame:
    """Return each horse's state after its latest start. This is a plain aggregation, so it supports streaming."""
    last_start = F.struct(
        *[F.col(source).alias(name) for source, name in _LAG_COLUMNS.items()]
    )
    aggregates = {
        "all_tracks_avg_rank": F.avg("finish"),
        "bad_tracks_count": F.count_if(is_bad_track(bad_goings)),
        "bad_tracks_avg_rank": F.avg(F.when(is_bad_track(bad_goings), F.col("finish"))),
        "best_final_3f": F.min("final_3f"),
    }
    return (
        entries.where(F.col("horse").isNotNull())
        .groupBy("horse")
        .agg(
            F.count("*").alias("start_count"),
            F.max_by(last_start, F.struct("race_date", "race_id", "entry_id")).alias(
                "last_start"
            ),
            *[agg.alias(name) for name, agg in aggregates.items()],
        )
        .select("horse", "start_count", "last_start.*", *aggregates)
    )


def _merge_career_totals(aggregates: dict[str, RunningAggregate]) -> dict[str, Column]:
    return {
        name: agg.merge(F.col(CAREER)[name], F.col(name))
        for name, agg in aggregates.items()
    }


def _has_result() -> Column:
    return F.col("finish").isNotNull()


@cache
def _career_aggregates(*remembered: str) -> dict[str, RunningAggregate]:
    finish = F.col("finish")
    bad_track_flag = F.col("is_bad_track")
    has_result = _has_result()
    lag_values = F.struct(
        *[F.col(name).alias(_LAG_COLUMNS[name]) for name in remembered]
    )
    aggregates = {
        "_previous": running_last(F.when(has_result, lag_values)),
        "start_count": running_sum(has_result.cast("int")),
        "finish_total": running_sum(finish),
        "bad_tracks_count": running_sum(F.when(has_result, bad_track_flag)),
        "bad_finish_total": running_sum(finish * bad_track_flag),
    }
    if "final_3f" in remembered:
        aggregates["best_final_3f"] = running_min(F.col("final_3f"))
    return aggregates


@cache
def _rest_features(*, has_times: bool) -> dict[str, Column]:
    is_debut = F.col("last_race_date").isNull()
    days = F.datediff("race_date", "last_race_date")
    features = {
        "has_prev_race_data": (~is_debut).cast("int"),
        "is_debut": is_debut.cast("int"),
        "days_since_last_race": days,
        "interval_category": rest_category(days),
    }
    if has_times:
        features["has_last_final_3f"] = F.col("last_final_3f").isNotNull().cast("int")
    return features


@cache
def _track_features(*, on_any_going: bool) -> dict[str, Column]:
    overall_mean = F.try_divide("finish_total", "start_count")
    bad_track_mean = F.try_divide("bad_finish_total", "bad_tracks_count")
    if not on_any_going:
        bad_track_mean = F.when(F.col("is_bad_track") == 1, bad_track_mean)
    return {
        "has_bad_track_exp": (F.col("bad_tracks_count") >= MIN_BAD_TRACK_STARTS).cast(
            "int"
        ),
        "all_tracks_avg_rank": overall_mean,
        "bad_tracks_avg_rank": bad_track_mean,
        "diff_rank_bad_vs_overall": F.coalesce(
            bad_track_mean - overall_mean, F.lit(0.0)
        ),
    }
