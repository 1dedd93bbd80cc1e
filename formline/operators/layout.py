"""Query plan helpers that control where and how often expensive expressions are evaluated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pushdown_barrier(**columns: Column) -> Column:
    """Wrap columns for a ``select`` so they are evaluated once per row, even if a downstream filter uses them.

    Catalyst pushes a filter through ``withColumn`` by inlining the column's expression, which would re-evaluate every
    regular expression in a parser. A generator blocks this predicate pushdown.
    """
    return F.inline(
        F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
    )


def with_barrier_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns wrapped in a ``pushdown_barrier``."""
    return df.select("*", pushdown_barrier(**columns))


def repartition_small_scan(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a scan across all cores if it has fewer partitions than cores. Larger scans are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, *unique_key)
