import random
from contextlib import ExitStack

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from formline.operators import joins, segments
from formline.operators.checks import InputError
from formline.operators.joins import (
    as_of_join,
    lookup,
    bloom_semi_join,
    bloom_left_join,
    with_group_size,
)
from formline.operators.ranking import get_latest_records, top_k
from formline.operators.running import (
    Span,
    running_last,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from formline.operators.segments import SEGMENT_ROWS_SETTING, plan_ordered_groups
from formline.operators.splits import assign_holdout_split, with_stratified_folds
from formline.session import session_setting
from formline.sources.tables import create_local_dataframe
from tests.support import assert_same_rows, collect_column, get_executed_plan


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(1)
    keys = ["hot"] * 5 + [None] * 3 + ["a", "b"]
    rows = [
        (
            index,
            rng.choice([*keys, f"rare {index}"]),
            rng.choice([None, *range(9)]),
            rng.choice([None, index]),
        )
        for index in rng.sample(range(600), 600)
    ]
    return create_local_dataframe(spark, rows, "id int, key string, day int, value int")


@pytest.fixture(scope="module")
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 9973)
    return spark.range(0, 120_000, 1, 8).withColumn("key", key)


@pytest.mark.parametrize("segment_rows", ["8", "40", "1000000"])
def test_running_aggregates_match_native_window_functions(spark, events, segment_rows):
    value = F.col("value")
    window_equivalents = {
        running_sum: lambda window: F.zeroifnull(F.sum(value).over(window)),
        running_min: F.min(value).over,
        running_max: F.max(value).over,
        running_last: F.last(value, ignorenulls=True).over,
    }
    window_spec = Window.partitionBy("key").orderBy("day", "id")
    aggregates, expected = {}, {}
    for running_fn, window_fn in window_equivalents.items():
        for frame_end in Span:
            name = f"{running_fn.__name__}_{frame_end.name}"
            aggregates[name] = running_fn(value, frame_end)
            expected[name] = window_fn(
                window_spec.rowsBetween(Window.unboundedPreceding, frame_end.value)
            )

    with session_setting(spark, SEGMENT_ROWS_SETTING, segment_rows):
        groups = plan_ordered_groups(events, ["key"], ["day", "id"])

    assert bool(groups.cuts) == (segment_rows != "1000000")
    assert_same_rows(
        with_running_aggregates(events, groups, **aggregates),
        events.withColumns(expected),
    )


def test_skewed_key_is_split_into_balanced_segments(spark, skewed):
    with session_setting(spark, SEGMENT_ROWS_SETTING, "2000"):
        groups = plan_ordered_groups(skewed, ["key"], ["id"])
    segment_sizes = (
        groups.with_segment(skewed, "segment").groupBy("key", "segment").count()
    )

    assert segment_sizes.agg(F.max("count")).first()[0] < 6000
    assert collect_column(
        segment_sizes.where("segment is not null").select("key").distinct(),
        "key",
        "key",
    ) == [-1]


def test_segment_boundary_count_is_capped(skewed, short_segments, monkeypatch):
    monkeypatch.setattr(segments, "MAX_CUTS", 20)
    groups = plan_ordered_groups(skewed, ["key"], ["id"])
    running_counts = with_running_aggregates(
        skewed, groups, before=running_sum(F.lit(1))
    ).where("key = -1")

    assert 0 < len(groups.cuts) <= 20
    assert running_counts.where(F.col("before") != F.col("id") / 3).isEmpty()


def test_lookup_allows_aqe_skew_join_optimization(spark, skewed):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with ExitStack() as stack:
        for name, value in skew_join_conf.items():
            stack.enter_context(session_setting(spark, name, value))
        plan = get_executed_plan(with_group_size(skewed, ["key"], "size"))

    assert "skew=true" in plan


def test_lookup_does_not_match_null_keys_and_can_reject_duplicate_keys(spark):
    left = create_local_dataframe(
        spark, [(1, "a"), (2, None), (3, "c")], "id int, key string"
    )
    right = create_local_dataframe(
        spark, [("a", 10), (None, 20), (None, 30)], "key string, value int"
    )

    assert collect_column(
        lookup(left, right, ["key"], check_unique=True), "value", "id"
    ) == [10, None, None]
    with pytest.raises(InputError, match="repeated key.*'a'"):
        lookup(left, right.union(right), ["key"], check_unique=True)


def test_as_of_join_matches_brute_force_search(events, short_segments):
    right = events.where("id % 4 = 0").select(
        "key", F.col("day").alias("since"), F.col("id").alias("match")
    )
    right_rows = right.dropna().collect()

    def find_latest_match(row):
        candidates = [
            (other.since, other.match)
            for other in right_rows
            if other.key == row.key and other.since <= row.day
        ]
        return max(candidates, default=(None, None))[1]

    expected = [
        None if row.day is None else find_latest_match(row)
        for row in events.orderBy("id").collect()
    ]
    assert (
        collect_column(
            as_of_join(events, right, ["key"], ("day", "since"), ("id", "match")),
            "match",
            "id",
        )
        == expected
    )


def test_top_k_applies_group_limit_before_shuffle(skewed):
    top_df = top_k(skewed, ["key"], [F.desc("id")], 2, "place")

    assert collect_column(top_df.where("key = -1"), "id", "place") == [119_997, 119_994]
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_get_latest_records_preserves_nulls(spark):
    df = create_local_dataframe(
        spark,
        [("a", 1, "old"), ("a", 2, None)],
        "key string, version int, value string",
    )

    assert get_latest_records(
        df, ["key"], ["version"], F.count("*").alias("rows")
    ).collect() == [("a", 2, None, 2)]


@pytest.mark.parametrize("folds", [3, 7])
def test_stratified_folds_match_ntile(events, short_segments, folds):
    expected = events.withColumn(
        "fold", F.ntile(folds).over(Window.partitionBy("key").orderBy("id"))
    )

    assert_same_rows(with_stratified_folds(events, ["key"], ["id"], folds), expected)


def test_holdout_split_selects_20_percent_regardless_of_partitioning(spark):
    df = spark.range(40_000)
    validation_df = df.where(assign_holdout_split("id") == "valid")

    assert validation_df.count() == pytest.approx(8000, abs=400)
    assert_same_rows(
        df.repartition(5).where(assign_holdout_split("id") == "valid"), validation_df
    )
    assert not validation_df.where(
        assign_holdout_split("id", seed=7) == "fit"
    ).isEmpty()


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_bloom_joins_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", words)
    left = create_local_dataframe(
        spark, list(enumerate([None, 0, 0, *range(-100, 100)])), "id int, key int"
    )
    right = create_local_dataframe(
        spark,
        [(key, str(key)) for key in (None, 2**40, *range(-99, 300, 3))],
        "key long, text string",
    )

    assert_same_rows(
        bloom_left_join(left, right, ["key"]), lookup(left, right, ["key"])
    )
    assert_same_rows(
        bloom_left_join(left, right.limit(0), ["key"]),
        lookup(left, right.limit(0), ["key"]),
    )
    assert_same_rows(
        bloom_semi_join(left, right.select("key")), left.where("key % 3 = 0")
    )
