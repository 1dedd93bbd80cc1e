"""Exact and sketch-based column profiling. All functions pre-aggregate before shuffling."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from formline.operators.running import with_row_number
from formline.workspace import materialize

# Group label for the grand total over all rows.
ALL_GROUPS = "all"

# 2^14 registers give distinct counts a standard error below 1%.
_DISTINCT_SKETCH_BITS = 14

# A quantile sketch of this size has a rank error of about 0.01%.
_QUANTILE_SKETCH_SIZE = 32_768

# Sketches are first merged in batches of this many partitions, so that no single task has to merge them all.
_FAN_IN = 256


def summarize_numeric_columns(
    rows: DataFrame, columns: Sequence[str], by: str
) -> DataFrame:
    """Compute each column's coverage, minimum, mean and maximum, per value of ``by`` and overall (``all``)."""

    def build_aggregates(value: Column) -> list[Column]:
        return [
            F.count("*").alias("row_count"),
            F.count(value).alias("filled_count"),
            F.min(value).alias("min_value"),
            F.sum(value).alias("total"),
            F.max(value).alias("max_value"),
        ]

    group_stats_df = rows.groupBy(by).agg(
        _build_feature_stats(columns, build_aggregates).alias("features")
    )
    return (
        group_stats_df.select(
            "features", F.explode(F.array(by, F.lit(ALL_GROUPS))).alias(by)
        )
        .select(by, F.inline("features"))
        .groupBy("feature", by)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("filled_count").alias("filled_count"),
            (100 * F.sum("filled_count") / F.sum("row_count")).alias("coverage_pct"),
            F.min("min_value").alias("min_value"),
            F.try_divide(F.sum("total"), F.sum("filled_count")).alias("mean_value"),
            F.max("max_value").alias("max_value"),
        )
    )


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count and rank the values of each string column. Nulls are counted and rank last in ties."""
    unpivoted_df = rows.unpivot([], list(columns), "column_name", "cell_value")
    counts_df = materialize(
        unpivoted_df.groupBy("column_name", "cell_value").agg(
            F.count("*").alias("row_count")
        )
    )
    order = [-F.col("row_count"), F.col("cell_value").isNull(), "cell_value"]
    return with_row_number(counts_df, ["column_name"], order, "value_rank")


def approx_percentiles(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate percentiles 1 to 99 with a rank error of at most about 0.01%. All-null columns are skipped."""

    def build_aggregates(value: Column) -> list[Column]:
        return [
            F.kll_sketch_agg_double(value, _QUANTILE_SKETCH_SIZE).alias("sketch"),
            F.count(value).alias("filled"),
        ]

    percentiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([percent / 100 for percent in range(1, 100)])
    )
    return (
        _group_by_adjacent_partitions(rows)
        .agg(_build_feature_stats(columns, build_aggregates).alias("features"))
        .select(F.inline("features"))
        .where("filled > 0")
        .groupBy("feature")
        .agg(
            F.kll_merge_agg_double("sketch").alias("sketch"),
            F.sum("filled").alias("filled_count"),
        )
        .select("feature", "filled_count", F.posexplode(percentiles))
        .select(
            "feature",
            (F.col("pos") + 1).alias("percent_no"),
            "filled_count",
            F.col("col").alias("quantile_value"),
        )
    )


def approx_distinct_counts(
    rows: DataFrame, column_mapping: Mapping[str, str], by: str
) -> DataFrame:
    """Compute exact row counts and approximate distinct counts, per value of ``by`` and overall (``all``).

    ``column_mapping`` maps each output column to the source column to count. The per-group sketches are merged for
    ``all``, so the input is scanned only once.
    """
    sketches_df = rows.groupBy(by).agg(
        F.count("*").alias("row_count"),
        *[
            F.hll_sketch_agg(source, _DISTINCT_SKETCH_BITS).alias(name)
            for name, source in column_mapping.items()
        ],
    )
    return (
        sketches_df.withColumn(by, F.explode(F.array(by, F.lit(ALL_GROUPS))))
        .groupBy(by)
        .agg(
            F.sum("row_count").alias("row_count"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in column_mapping
            ],
        )
    )


def approx_frequent_values(
    rows: DataFrame, columns: Sequence[str], share: float = 0.002
) -> DataFrame:
    """Find values with a relative frequency of at least ``share``, using one fixed-size sketch per string column.

    Values with a frequency as low as ``share / 2`` may also be returned. The sketch error is below ``share / 4``, so
    filtering the estimates at ``0.75 * share`` satisfies both bounds.
    """
    k = F.lit(math.ceil(2 / share))
    max_tracked = F.lit(math.ceil(16 / share))

    def estimate_top_k(name: str) -> Column:
        items = F.call_function(
            "approx_top_k_estimate",
            F.call_function("approx_top_k_combine", name, max_tracked),
            k,
        )
        return F.struct(F.lit(name).alias("column_name"), items.alias("items"))

    sketches = [
        F.call_function("approx_top_k_accumulate", name, max_tracked).alias(name)
        for name in columns
    ]
    return (
        _group_by_adjacent_partitions(rows)
        .agg(F.count("*").alias("total_rows"), *sketches)
        .groupBy(F.lit(ALL_GROUPS))
        .agg(
            F.sum("total_rows").alias("total_rows"),
            F.array(*map(estimate_top_k, columns)).alias("sketches"),
        )
        .select("total_rows", F.inline("sketches"))
        .select(
            "column_name",
            F.inline("items").alias("cell_value", "estimated_rows"),
            "total_rows",
        )
        .where(
            F.col("cell_value").isNotNull()
            & (F.col("estimated_rows") >= 0.75 * share * F.col("total_rows"))
        )
    )


def _group_by_adjacent_partitions(rows: DataFrame) -> GroupedData:
    return rows.withColumn("_tasks", F.floor(F.spark_partition_id() / _FAN_IN)).groupBy(
        "_tasks"
    )


def _build_feature_stats(
    columns: Sequence[str], build_aggregates: Callable[[Column], list[Column]]
) -> Column:
    """Build an array with one struct of aggregates per numeric column."""
    return F.array(
        *[
            F.struct(
                F.lit(name).alias("feature"),
                *build_aggregates(F.col(name).cast("double")),
            )
            for name in columns
        ]
    )
